"""Streaming entry points.

Each streams a landing table, writes its results under ``out_dir`` and returns them. Calling it
again with the same ``out_dir`` resumes from the checkpoint.

Late rows must not be dropped, so watermarks are opt-in. Deduplication state and running counts are
kept in Spark's state store; rows needed for later joins are stored in tables. All micro-batch
writes are idempotent.
"""

from quayside.streaming.ads import stream_campaign_spend
from quayside.streaming.audience import stream_audience_metrics
from quayside.streaming.enrichment import stream_event_enrich, stream_event_enrich_fresh
from quayside.streaming.events import (
    serve_event_metrics,
    stream_event_dedup,
    stream_event_metrics,
)
from quayside.streaming.league import stream_current_standings
from quayside.streaming.listings import stream_listings
from quayside.streaming.prices import stream_price_report
from quayside.streaming.telemetry import stream_run_health

__all__ = [
    "serve_event_metrics",
    "stream_audience_metrics",
    "stream_campaign_spend",
    "stream_current_standings",
    "stream_event_dedup",
    "stream_event_enrich",
    "stream_event_enrich_fresh",
    "stream_event_metrics",
    "stream_listings",
    "stream_price_report",
    "stream_run_health",
]
