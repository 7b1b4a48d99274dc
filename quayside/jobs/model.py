"""Hosted language model jobs: render prompts, send requests and parse replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.listing_store import read_listings
from quayside.jobs.model_exchange import REQUESTS_PER_CHUNK, ModelExchange
from quayside.operators.execution import materialize
from quayside.plans import corpus, prompts, replies, tailoring
from quayside.session import create_scratch_folder
from quayside.sinks.files import overwrite_table
from quayside.sources.hosted_model import HttpSender, ReplaySender, Sender
from quayside.sources.tables import read_table


def render_scoring_prompts(
    spark: SparkSession,
    data_dir: str,
    template: str = prompts.SCORING_TEMPLATE,
    profile: str = prompts.PROFILE,
    rule: str = prompts.RULE,
) -> DataFrame:
    """Render the scoring prompt for every queued listing."""
    scoring_prompts = prompts.build_scoring_prompts(
        read_listings(spark, data_dir), template, profile, rule
    )
    return scoring_prompts.selectExpr("subject AS job_id", "prompt")


def render_model_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the scoring, tailoring and review prompts for downstream jobs, split into parts."""
    listings = read_listings(spark, data_dir)
    return _build_prompts(
        listings,
        tailoring.get_tailoring_requests(listings),
        read_table(spark, data_dir, "corpus_files"),
    )


def hosted_model_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    urls: Sequence[str] = (),
    key_header: str = HttpSender.key_header,
    tasks: int = HttpSender.n_tasks,
    chunk_requests: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Send prompts that have no valid reply yet, store the replies, and return all stored replies.

    ``urls`` are the primary and fallback model endpoints; executors need the provider's API key in
    ``MODEL_API_KEY``. If ``urls`` is empty, the recorded ``model_replies`` are replayed instead.
    A replay has no API cost to repeat, so it runs as a single join rather than in chunks.
    """
    exchange = ModelExchange(spark, out_dir or create_scratch_folder(spark))
    senders = _build_senders(spark, data_dir, urls, key_header, tasks)
    exchange.ask(
        render_model_prompts(spark, data_dir), senders, chunk_requests if urls else None
    )
    return exchange.landed.read()


def settle_model_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    urls: Sequence[str] = (),
    key_header: str = HttpSender.key_header,
    tasks: int = HttpSender.n_tasks,
    chunk_requests: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Send each request to the primary model, fall back if needed, and report which one succeeded.

    Takes the same options as ``hosted_model_batch``, but requests tailoring for every listing with
    a description rather than only each company's latest. Reviews have no fallback.
    """
    listings = read_listings(spark, data_dir)
    files = read_table(spark, data_dir, "corpus_files")
    prompt_parts = _build_prompts(
        listings, listings.filter("description IS NOT NULL"), files
    )
    exchange = ModelExchange(spark, out_dir or create_scratch_folder(spark))
    senders = _build_senders(spark, data_dir, urls, key_header, tasks)
    exchange.ask(prompt_parts, senders, chunk_requests if urls else None)
    return exchange.outcomes(prompt_parts)


def parse_model_replies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each landed reply's JSON payload and write invalid replies to ``reply_rejects``."""
    parsed = replies.parse_replies(read_table(spark, data_dir, "model_replies"))
    parsed = materialize(
        parsed.withColumn("body", F.expr("nvl2(broken_rule, body, NULL)"))
    )
    overwrite_table(
        replies.get_rejected_replies(parsed),
        f"{out_dir or create_scratch_folder(spark)}/reply_rejects",
    )
    return parsed.selectExpr(
        "reply_id",
        "task",
        "subject",
        "nvl(broken_rule, 'ok') AS outcome",
        "nvl2(broken_rule, NULL, payload) AS payload",
    )


def _build_prompts(
    listings: DataFrame, tailoring_requests: DataFrame, files: DataFrame
) -> DataFrame:
    return (
        prompts.build_scoring_prompts(listings)
        .union(
            prompts.build_tailoring_prompts(
                tailoring_requests, tailoring.get_master_cv(files)
            )
        )
        .union(
            prompts.build_review_prompts(
                corpus.build_bundle_parts(corpus.texts(corpus.validate_files(files)))
            )
        )
    )


def _build_senders(
    spark: SparkSession,
    data_dir: str,
    urls: Sequence[str],
    key_header: str,
    n_tasks: int,
) -> list[Sender]:
    if urls:
        return [HttpSender(url, key_header=key_header, n_tasks=n_tasks) for url in urls]
    recorded_replies = read_table(spark, data_dir, "model_replies")
    return [ReplaySender(recorded_replies, attempt) for attempt in (1, 2)]
