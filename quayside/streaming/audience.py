"""Maintain daily audience metrics by country and plan from the event and profile streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.dedup import keep_latest, filter_newer
from quayside.operators.execution import materialize
from quayside.operators.joins import get_distinct_keys, semi_join
from quayside.plans import audience
from quayside.session import create_scratch_folder
from quayside.sinks.files import filter_partitions, collect_partition_values
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.tables import stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, start
from quayside.streaming.totals import apply_deltas_once, merge_and_update_totals

_USER_KEY = ["user_id"]


def stream_audience_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``audience_metrics``: daily views, clicks and users by user country and plan.

    Each event is counted once and attributed to its user's latest profile, so a profile update
    reattributes the user's earlier counts. Each batch looks up only its own users and checks for
    duplicates only among nearby event IDs in its own day partitions. User names and email
    addresses are never read.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    start_audience_metrics(spark, data_dir, out_dir, pace).awaitTermination()
    return audience_metrics(spark, out_dir).read()


def start_audience_metrics(
    spark: SparkSession, data_dir: str, out_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start the ``stream_audience_metrics`` query without blocking."""
    metrics = audience_metrics(spark, out_dir)
    state_path = f"{out_dir}/state/audience"
    ledger = KeyedTable(
        spark, state_path, audience.LEDGER_SCHEMA, audience.LEDGER_KEY, indexed=True
    )
    profiles = KeyedTable(
        spark,
        f"{state_path}_profiles",
        audience.PROFILE_SCHEMA,
        _USER_KEY,
        indexed=True,
    )
    processed_events = AppendLog(
        spark,
        f"{state_path}_events",
        audience.PROCESSED_EVENTS_SCHEMA,
        ["event_id"],
        "day",
    )

    def apply_profile_updates(versions: DataFrame) -> None:
        existing = profiles.find(get_distinct_keys(versions, _USER_KEY))
        latest = keep_latest(versions, _USER_KEY, audience.PROFILE_ORDER)
        updates = materialize(
            filter_newer(latest, existing, _USER_KEY, audience.PROFILE_ORDER)
        )
        # On a batch retry, an empty write would mask the idempotency label written for its events.
        if not updates.isEmpty():
            ledger_rows = ledger.find(get_distinct_keys(updates, _USER_KEY), _USER_KEY)
            merge_and_update_totals(
                profiles,
                updates,
                metrics,
                materialize(audience.compute_profile_deltas(ledger_rows, updates)),
            )

    def apply_events(events: DataFrame, label: str) -> None:
        totals = materialize(audience.compute_user_totals(events))
        user_keys = get_distinct_keys(
            materialize(totals.select(*_USER_KEY).distinct()), _USER_KEY
        )
        days = collect_partition_values(totals, "day")

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            return semi_join(filter_partitions(df, "day", days), user_keys, _USER_KEY)

        ledger_updates = materialize(
            audience.compute_ledger_updates(
                totals, ledger.read(filter_affected_rows, near=user_keys)
            )
        )
        apply_deltas_once(
            metrics,
            materialize(
                audience.compute_event_deltas(ledger_updates, profiles.find(user_keys))
            ),
            label,
        )
        ledger.merge(ledger_updates, label=label)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events, versions = audience.split_events_and_profiles(batch)
        if not versions.isEmpty():
            apply_profile_updates(versions)
        if not events.isEmpty():
            new_events = materialize(
                processed_events.unseen(events).dropDuplicates(["event_id"])
            )
            # Log the event IDs last. If an interrupted batch is retried, either the ledger's label
            # shows it was already applied, or none of its new events are marked as processed.
            if ledger.last_write().label != (label := f"batch{batch_id}"):
                apply_events(new_events, label)
            processed_events.append_unseen(new_events)

    input_streams = (
        stream_table(spark, data_dir, name, pace.files_per_batch)
        for name in ("chart_events", "site_users")
    )
    writer = audience.union_events_and_profiles(
        *input_streams
    ).writeStream.foreachBatch(process_batch)
    return start(writer, out_dir, "audience", pace)


def audience_metrics(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Open the audience metrics table, which can be read while the stream is running."""
    path = f"{out_dir}/audience_metrics"
    return KeyedTable(spark, path, audience.METRICS_SCHEMA, audience.METRICS_KEY)
