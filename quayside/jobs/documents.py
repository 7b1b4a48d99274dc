"""Document jobs: tailor CVs and outreach messages, and review submitted code folders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import sections
from quayside.functions.text import decode_text
from quayside.jobs.listing_store import read_listings
from quayside.operators.constraints import filter_valid
from quayside.operators.execution import materialize, run_concurrently
from quayside.plans import corpus, replies, scoring, tailoring
from quayside.session import create_scratch_folder
from quayside.sinks.files import overwrite_table
from quayside.sinks.keyed import KeyedTable
from quayside.sources.folders import read_corpora
from quayside.sources.tables import read_table

WORKSPACE_SCHEMA = """
    corpus STRING, path STRING, origin STRING, n_bytes BIGINT, sha256 STRING, content BINARY"""


def tailor_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    summary: str = tailoring.DEFAULT_TEMPLATES.summary,
    bullets: Sequence[str] = tailoring.DEFAULT_TEMPLATES.bullets,
    message: str = tailoring.DEFAULT_TEMPLATES.message,
    cv_folder: str = "cvs",
    message_folder: str = "messages",
) -> DataFrame:
    """Generate a CV and an outreach message for each hiring company from its latest listing.

    Uses the hosted model's reply when it is valid and falls back to the three templates otherwise.
    Documents are upserted by company slug into ``cv_folder`` and ``message_folder`` under
    ``out_dir``.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    tailoring_replies = replies.tailorings(read_table(spark, data_dir, "model_replies"))
    documents = materialize(
        tailoring.tailor(
            tailoring.get_tailoring_requests(read_listings(spark, data_dir)),
            replies.get_latest_answers(tailoring_replies, "job_id", "answer"),
            tailoring.get_master_cv(read_table(spark, data_dir, "corpus_files")),
            tailoring.Templates(summary, tuple(bullets), message),
        )
    )

    def upsert(column: str, folder: str) -> None:
        schema = f"file_slug STRING, job_id STRING, {column} STRING"
        KeyedTable(spark, f"{out_dir}/{folder}", schema, ["file_slug"]).merge(documents)

    run_concurrently(
        spark,
        lambda: upsert("cv", cv_folder),
        lambda: upsert("message", message_folder),
    )
    return documents


def build_review_workspaces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree: str | None = None,
    corpora: Sequence[str] = (),
) -> DataFrame:
    """Build a reviewed copy of each submitted folder from its files and the hosted model's reply.

    Rebuilding a corpus replaces all its rows in ``workspaces`` and ``review_summaries``. Rejected
    paths and corpora that failed to build are written to ``review_problems``. Files are read from
    the subfolders of ``tree`` if provided, otherwise from the landed table. A non-empty
    ``corpora`` restricts the read to those corpora.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    files = _read_corpus_files(spark, data_dir, tree, corpora, ~corpus.is_ignored())
    text_files = _read_corpus_files(
        spark, data_dir, tree, corpora, corpus.is_text_candidate()
    )
    review_replies = replies.reviews(read_table(spark, data_dir, "model_replies"))
    reviews = replies.get_latest_answers(review_replies, "corpus", "review")
    states = materialize(corpus.build_review_states(text_files, reviews))
    workspaces = KeyedTable(
        spark, f"{out_dir}/workspaces", WORKSPACE_SCHEMA, ["corpus"]
    )
    summaries = KeyedTable(
        spark,
        f"{out_dir}/review_summaries",
        "corpus STRING, summary STRING",
        ["corpus"],
    )
    run_concurrently(
        spark,
        lambda: workspaces.merge(corpus.build_workspaces(files, states)),
        lambda: summaries.merge(
            filter_valid(states).select("corpus", "review.summary")
        ),
        lambda: overwrite_table(
            corpus.find_review_errors(states), f"{out_dir}/review_problems"
        ),
    )
    return workspaces.read().drop("content")


def scan_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree: str | None = None,
    max_bytes: int = corpus.MAX_BYTES,
    corpora: Sequence[str] = (),
) -> DataFrame:
    """Return the decoded code and text files from the submitted folders.

    Unsupported, oversized and unreadable files are listed in ``skipped_files``. Files are read from
    the subfolders of ``tree`` if provided, otherwise from the landed table. A non-empty
    ``corpora`` restricts the read to those corpora.
    """
    validated = _read_validated_files(spark, data_dir, tree, max_bytes, corpora)
    overwrite_table(
        corpus.get_skipped_files(validated),
        f"{out_dir or create_scratch_folder(spark)}/skipped_files",
    )
    return corpus.texts(validated)


def bundle_corpus(
    spark: SparkSession, data_dir: str, tree: str | None = None
) -> DataFrame:
    """Concatenate each submission's readable files into a single text bundle for review."""
    return corpus.build_bundles(
        corpus.texts(_read_validated_files(spark, data_dir, tree))
    )


def bundle_corpus_parts(
    spark: SparkSession,
    data_dir: str,
    tree: str | None = None,
    files_per_part: int = corpus.FILES_PER_PART,
) -> DataFrame:
    """Bundle files into numbered, size-limited parts for submissions too large for one bundle."""
    files = corpus.texts(_read_validated_files(spark, data_dir, tree))
    return corpus.build_bundle_parts(files, files_per_part)


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract vocabulary terms, top three technologies and main theme from each job description."""
    with_description = read_listings(spark, data_dir).filter("description IS NOT NULL")
    return scoring.with_keywords(with_description).select(
        "job_id", "keywords", "top_stack", "theme"
    )


def tailoring_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's keywords, stack and pain points from the model or fallback rules."""
    tailoring_replies = replies.tailorings(read_table(spark, data_dir, "model_replies"))
    return tailoring.analyse(
        read_listings(spark, data_dir),
        replies.get_latest_answers(tailoring_replies, "job_id", "answer"),
    )


def replace_sections(
    spark: SparkSession,
    data_dir: str,
    summary: str = "New summary.",
    bullets: Sequence[str] = ("First point", "Second point"),
) -> DataFrame:
    """Replace the summary and experience bullets in every submitted Markdown document."""
    files = read_table(spark, data_dir, "corpus_files")
    documents = files.filter("content IS NOT NULL AND endswith(lower(path), '.md')")
    bullet_array = F.array(*map(F.lit, bullets)).cast("array<string>")
    updated_text = sections.replace_sections(
        F.col("decoded"), F.lit(summary), bullet_array
    )
    decoded = documents.withColumn("decoded", decode_text(F.col("content")))
    return decoded.select("file_id", "corpus", "path", updated_text.alias("text"))


def _read_corpus_files(
    spark: SparkSession,
    data_dir: str,
    tree: str | None,
    corpora: Sequence[str],
    predicate: Column,
) -> DataFrame:
    if tree:
        return read_corpora(spark, tree, predicate, corpus.IGNORED_FOLDERS, corpora)
    files = read_table(spark, data_dir, "corpus_files")
    return files.filter(F.col("corpus").isin(*corpora)) if corpora else files


def _read_validated_files(
    spark: SparkSession,
    data_dir: str,
    tree: str | None,
    max_bytes: int = corpus.MAX_BYTES,
    corpora: Sequence[str] = (),
) -> DataFrame:
    files = _read_corpus_files(
        spark, data_dir, tree, corpora, corpus.is_text_candidate(max_bytes)
    )
    return corpus.validate_files(files, max_bytes)
