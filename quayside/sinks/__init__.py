"""Data sinks. Writes are idempotent, so retries do not create duplicate rows."""
