"""Enrich streaming chart events with user, link and product metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.operators.dedup import keep_latest, filter_newer
from quayside.operators.execution import materialize, materialize_with_totals
from quayside.operators.joins import get_distinct_keys
from quayside.plans import events
from quayside.session import create_scratch_folder
from quayside.sinks.files import empty_dataframe
from quayside.sinks.keyed import KeyedTable
from quayside.sources.tables import read_table, stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, run

_PROFILE_SCHEMA = "user_id BIGINT, country STRING, plan STRING, updated_at TIMESTAMP"


def stream_event_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    refresh: bool = False,
) -> DataFrame:
    """Append every incoming event to ``enriched_events`` with its user, link and product metadata.

    Uses a snapshot of the metadata taken when the stream starts. If ``refresh`` is set, delegates
    to ``stream_event_enrich_fresh`` instead.
    """
    if refresh:
        return stream_event_enrich_fresh(spark, data_dir, out_dir, pace)
    out_dir = out_dir or create_scratch_folder(spark)
    output_path = f"{out_dir}/enriched_events"
    enriched = events.with_metadata(
        stream_table(spark, data_dir, "chart_events", pace.files_per_batch),
        materialize(
            events.get_latest_profiles(read_table(spark, data_dir, "site_users"))
        ),
        read_table(spark, data_dir, "affiliate_links"),
    )
    writer = enriched.writeStream.format("parquet").option("path", output_path)
    run({"event_enrich": writer}, out_dir, pace)
    return spark.read.schema(enriched.schema).parquet(output_path)


def stream_event_enrich_fresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append every incoming event to ``freshly_enriched_events`` with the latest metadata.

    Profiles are read as a second stream. Each batch upserts all available profiles, looks up only
    its own users and reloads the links. The output is partitioned by batch, and rows already
    written are never updated.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    output_path = f"{out_dir}/freshly_enriched_events"
    state_path = f"{out_dir}/state/profiles"
    profiles = KeyedTable(spark, state_path, _PROFILE_SCHEMA, ["user_id"], indexed=True)

    def enrich(chart_events: DataFrame, users: DataFrame) -> DataFrame:
        return events.with_metadata(
            chart_events, users, read_table(spark, data_dir, "affiliate_links")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch, totals = materialize_with_totals(
            batch, F.count("profile").alias("n_profiles")
        )
        if totals["n_profiles"]:
            versions = batch.filter("profile IS NOT NULL").select("profile.*")
            existing = profiles.find(get_distinct_keys(versions, profiles.keys))
            latest = keep_latest(versions, profiles.keys, ["updated_at"])
            profiles.merge(
                filter_newer(latest, existing, profiles.keys, ["updated_at"])
            )
        batch_events = batch.filter("event IS NOT NULL").select("event.*")
        enriched = enrich(
            batch_events, profiles.find(get_distinct_keys(batch_events, profiles.keys))
        )
        # A retried batch overwrites its own partition, which keeps the write idempotent.
        writer = enriched.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            output_path, mode="overwrite"
        )

    event_stream = stream_table(spark, data_dir, "chart_events", pace.files_per_batch)
    profile_stream = stream_table(spark, data_dir, "site_users")
    combined_stream = event_stream.select(
        F.struct(*events.ENRICHED_EVENT_COLUMNS).alias("event")
    ).unionByName(
        profile_stream.select(F.struct(*profiles.schema.names).alias("profile")),
        allowMissingColumns=True,
    )
    run(
        {"event_enrich_fresh": combined_stream.writeStream.foreachBatch(process_batch)},
        out_dir,
        pace,
    )
    schema = enrich(event_stream, profiles.read()).schema
    if not storage.exists(spark, output_path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(output_path).drop("batch")
