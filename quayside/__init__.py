"""Spark jobs that turn landed payloads, pages, documents and events into audited tables."""

from quayside.session import build_session, configure

__all__ = ["build_session", "configure"]
