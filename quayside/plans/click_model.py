"""Affiliate click prediction for chart views, and user clustering by activity."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import fold
from quayside.operators.clustering import with_clusters
from quayside.operators.execution import materialize
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_nearest
from quayside.plans.events import (
    IS_CLICK,
    IS_COUNTABLE,
    IS_VIEW,
    IS_VIEW_OR_CLICK,
    deduplicate_events,
    get_latest_profiles,
    type_counts,
)
from quayside.session import create_scratch_folder

FEATURES = ("chart", "device", "plan", "country")


def label_views(events: DataFrame, users: DataFrame, within: timedelta) -> DataFrame:
    """Return each user view with its features, and ``clicked_at`` if a click followed in time."""
    eligible = events.filter(
        f"{IS_COUNTABLE} AND user_id IS NOT NULL AND chart IS NOT NULL"
    )
    views = with_nearest(
        deduplicate_events(
            eligible, "event_time", "event_type", "user_id", "chart", "device"
        ),
        ["user_id", "chart"],
        time="event_time",
        identity="event_id",
        seeking=F.expr(IS_VIEW),
        sought=F.expr(IS_CLICK),
        within=within,
        forward=True,
    )
    clicked_at = F.expr(
        "timestamp_micros(unix_micros(event_time) + gap_micros) AS clicked_at"
    )
    enriched = lookup_join(views, get_latest_profiles(users), ["user_id"]).withColumn(
        "device", fold("device")
    )
    return enriched.select("event_id", "user_id", "event_time", clicked_at, *FEATURES)


def predict_clicks(
    views: DataFrame, cutoff: datetime, l2_penalty: float = 100.0
) -> DataFrame:
    """Predict a click ``probability`` for views at or after ``cutoff`` with logistic regression.

    The model is trained only on events before ``cutoff``. Views with the same features and label
    are first aggregated into one weighted row, so training iterations never scan the events.
    """
    views = materialize(views)
    label = (
        F.coalesce(F.col("clicked_at") < cutoff, F.lit(False))
        .cast("double")
        .alias("label")
    )
    train_df = materialize(
        views.filter(F.col("event_time") < cutoff).groupBy(*FEATURES, label).count()
    )
    test_df = views.filter(F.col("event_time") >= cutoff)
    n_views = train_df.agg(F.sum("count")).first()[0]
    if n_views:
        hasher = FeatureHasher(
            numFeatures=1 << 14, inputCols=list(FEATURES), outputCol="features"
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=l2_penalty / n_views, tol=1e-3
        )
        # Save and reload the model to drop its training summary. The summary references the
        # session, which cannot be serialized for tasks once any of its jobs has observed metrics.
        path = f"{create_scratch_folder(views.sparkSession)}/click_model"
        estimator.fit(hasher.transform(train_df)).save(path)
        test_df = LogisticRegressionModel.load(path).transform(
            hasher.transform(test_df)
        )
        # Round off floating-point noise, which depends on the order in which tasks finish.
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    else:
        probability = F.lit(0.5)
    clicked = F.isnotnull("clicked_at").alias("clicked")
    return test_df.select(
        "event_id", "user_id", clicked, probability.alias("probability")
    )


def user_clusters(events: DataFrame, k: int) -> DataFrame:
    """Cluster active users by their log-scaled view and click counts."""
    user_events = events.filter(f"{IS_VIEW_OR_CLICK} AND user_id IS NOT NULL")
    user_counts = (
        deduplicate_events(user_events, "user_id", "event_type")
        .groupBy("user_id")
        .agg(*type_counts())
    )
    features = materialize(user_counts).withColumns(
        {"x": F.log1p("n_views"), "y": F.log1p("n_clicks")}
    )
    renames = {"center_x": "center_views", "center_y": "center_clicks"}
    return with_clusters(features, k).drop("x", "y").withColumnsRenamed(renames)
