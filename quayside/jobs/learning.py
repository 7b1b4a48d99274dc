"""Machine learning jobs on the landed tables: listing scores, click propensity, user clusters."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.listing_store import read_listings
from quayside.plans import click_model, match_model
from quayside.plans.event_reports import ATTRIBUTION_MINUTES
from quayside.sources.tables import read_table

SCORES_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)
CLICKS_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def learn_match_score(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORES_CUTOFF
) -> DataFrame:
    """Train on listings before ``cutoff`` and predict each listing's score from its text."""
    return match_model.predict_scores(read_listings(spark, data_dir), cutoff)


def learn_click_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CLICKS_CUTOFF,
    minutes: int = ATTRIBUTION_MINUTES,
) -> DataFrame:
    """Predict which views at or after ``cutoff`` are followed by a click within ``minutes``."""
    labelled_views = click_model.label_views(
        read_table(spark, data_dir, "chart_events"),
        read_table(spark, data_dir, "site_users"),
        timedelta(minutes=minutes),
    )
    return click_model.predict_clicks(labelled_views, cutoff)


def cluster_users(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster users by view and click behaviour, as an alternative to rule-based segments."""
    return click_model.user_clusters(
        read_table(spark, data_dir, "chart_events"), clusters
    )
