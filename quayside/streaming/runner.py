"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.operators.execution import materialize


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available input in one batch and stops. ``files_per_batch``
    limits the batch size. Setting ``every`` to an interval such as ``"1 minute"`` keeps the query
    running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def build_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per batch. A restart may replay the last batch."""
    return stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))


def build_update_writer(
    aggregated: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's changed groups to ``process_batch``.

    The rows hold running totals rather than deltas, so upserting them is idempotent.
    """
    return build_batch_writer(
        aggregated, lambda groups: process_batch(materialize(groups))
    ).outputMode("update")


def start(
    writer: DataStreamWriter, out_dir: str, name: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query that checkpoints its offsets and state under ``out_dir/progress``."""
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    checkpointed_writer = writer.option(
        "checkpointLocation", f"{out_dir}/progress/{name}"
    )
    return checkpointed_writer.trigger(**trigger_options).start()


def run(
    writers: Mapping[str, DataStreamWriter], out_dir: str, trigger: TriggerConfig
) -> None:
    """Run the named queries concurrently until they terminate. If one fails, stop the others."""
    with ExitStack() as cleanup:
        active_queries = []
        for name, writer in writers.items():
            active_queries.append(start(writer, out_dir, name, trigger))
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    out_dir: str,
    name: str,
    trigger: TriggerConfig,
) -> None:
    """Run a single streaming query, calling ``process_batch`` on each batch."""
    run({name: build_batch_writer(stream, process_batch)}, out_dir, trigger)
