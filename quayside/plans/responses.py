"""Validation and reliability metrics for landed HTTP responses from any provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.operators.constraints import first_violation
from quayside.operators.execution import with_expensive_column

# Sort key that orders responses from earliest to latest.
FETCH_ORDER = ("fetched_at", "response_id")

ERROR_ENVELOPE = "STRUCT<errors: VARIANT, error: VARIANT>"


def has_bad_status() -> Column:
    """Return whether the status code is null (no response) or anything other than 200."""
    return F.expr("status_code IS DISTINCT FROM 200")


def successful_body() -> Column:
    """Return the response body if the status code is 200, otherwise null."""
    return F.expr("if(status_code = 200, body, NULL)")


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``: ``bad_status``, ``invalid_json``, ``error_envelope`` or ``accepted``.

    The body must be a single JSON object or array. Endpoint-specific fields are not validated.
    """

    def has_error(envelope: Column) -> Column:
        return js.is_truthy(envelope["errors"]) | js.is_truthy(envelope["error"])

    array_is_error = js.parse(
        successful_body(), "ARRAY<STRUCT<>>", lambda _: F.lit(False)
    )
    object_is_error = js.parse(successful_body(), ERROR_ENVELOPE, has_error)
    is_error = F.when(js.is_array_text("body"), array_is_error).when(
        js.is_object_text("body"), object_is_error
    )
    rejection_reason = first_violation(
        {
            "bad_status": has_bad_status(),
            "invalid_json": F.isnull("is_error"),
            "error_envelope": F.col("is_error"),
        }
    )
    parsed = with_expensive_column(responses, "is_error", is_error)
    return parsed.withColumn(
        "outcome", F.coalesce(rejection_reason, F.lit("accepted"))
    ).drop("is_error")


def compute_reliability(responses: DataFrame) -> DataFrame:
    """Count requests, attempts, throttled calls, failures and recoveries per day and endpoint.

    Each request is attributed to the day of its first attempt.
    """
    attempts = with_outcome(responses).withColumn(
        "good", F.expr("outcome = 'accepted'")
    )
    requests = attempts.groupBy(
        "run_id", "source", "endpoint", "request_key", "request_date"
    ).agg(
        F.min(F.struct(*FETCH_ORDER, "good")).alias("first_attempt"),
        F.expr("count(*) AS attempts"),
        F.expr("count_if(status_code = 429) AS throttled"),
        F.expr("bool_or(good) AS succeeded"),
    )
    day = F.to_date("first_attempt.fetched_at").alias("day")
    return requests.groupBy(day, "source", "endpoint").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("sum(attempts) AS n_attempts"),
        F.expr("sum(throttled) AS n_throttled"),
        F.expr("count_if(NOT succeeded) AS n_failed"),
        F.expr("count_if(succeeded AND NOT first_attempt.good) AS n_recovered"),
    )


def compute_latency_percentiles(
    responses: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate monthly latency percentiles per endpoint using mergeable sketches.

    Calls with no response are excluded. The relative rank error is at most ``1 / accuracy``.
    """
    month = F.trunc(F.to_date("fetched_at"), "month").alias("month")
    monthly_stats = (
        responses.filter("status_code IS NOT NULL")
        .groupBy("source", "endpoint", month)
        .agg(
            F.expr("count(*) AS n_calls"),
            F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
            F.expr("max(latency_ms) AS max_ms"),
        )
    )
    percentiles = ["p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"]
    return monthly_stats.selectExpr(
        "source", "endpoint", "month", "n_calls", *percentiles, "max_ms"
    )
