"""Validate and bundle submitted code folders, and build the reviewed copy of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.templates import render_template
from quayside.functions.text import decode_text
from quayside.operators.constraints import (
    Rules,
    violates_any,
    filter_invalid,
    validate,
    filter_valid,
)
from quayside.operators.joins import lookup_join
from quayside.operators.merge import merge_layers
from quayside.operators.ordering import with_row_number

# Tooling and environment paths to ignore, supported file extensions, and the size limit.
IGNORED_FOLDERS = r"\.git/|__pycache__|\.DS_Store|env|\.idea|\.vscode|\.egg-info"
IGNORED_PATHS = rf"\.git\z|{IGNORED_FOLDERS}"
TEXT_EXTENSIONS = (
    "py",
    "sql",
    "json",
    "yaml",
    "yml",
    "md",
    "txt",
    "sh",
    "ini",
    "cfg",
    "ipynb",
)
MAX_BYTES = 102_400
FILES_PER_PART = 50

FILE_TEMPLATE = "\n--- START FILE: {path} ---\n{text}\n--- END FILE: {path} ---\n"

README_PATH = "README.md"
UNSAFE_PATH_PATTERN = r"^\z|^/|(?:^|/)\.\.(?:/|\z)"


def is_ignored() -> Column:
    """Return whether ``path`` matches an ignored tooling or environment pattern."""
    return F.col("path").rlike(IGNORED_PATHS)


def _extension() -> Column:
    """Extract the lowercase file extension. Leading dots do not start an extension."""
    filename = F.substring_index("path", "/", -1)
    return F.lower(F.regexp_extract(filename, r"[^.]\.+([^.]*+)\z", 1))


def _file_metadata_rules(max_bytes: int) -> Rules:
    return {
        "type": ~_extension().isin(*TEXT_EXTENSIONS),
        "size": F.col("n_bytes") > max_bytes,
    }


def is_text_candidate(max_bytes: int = MAX_BYTES) -> Column:
    """Return whether a file should be read as text, based on its ``path`` and ``n_bytes``."""
    return ~is_ignored() & ~violates_any(_file_metadata_rules(max_bytes))


def validate_files(files: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Drop ignored files and validate the rest as readable text, adding ``n_bytes`` if missing."""
    if "n_bytes" not in files.columns:
        files = files.withColumn("n_bytes", F.octet_length("content").cast("bigint"))
    rules = _file_metadata_rules(max_bytes) | {"unreadable": F.isnull("content")}
    return validate(files.filter(~is_ignored()), rules)


def texts(validated: DataFrame) -> DataFrame:
    """Return the decoded text of each valid file."""
    text = decode_text(F.col("content")).alias("text")
    return filter_valid(validated).select("corpus", "path", "n_bytes", text)


def get_skipped_files(validated: DataFrame) -> DataFrame:
    """Return the invalid files with the reason: ``type``, ``size`` or ``unreadable``."""
    return filter_invalid(validated).selectExpr(
        "corpus", "path", "n_bytes", "broken_rule AS reason"
    )


def _bundle_files(files: DataFrame, *keys: str) -> DataFrame:
    delimited_text = render_template(
        FILE_TEMPLATE, path=F.col("path"), text=F.col("text")
    )
    return (
        files.withColumn("framed", delimited_text)
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("listagg(framed) WITHIN GROUP (ORDER BY path) AS bundle"),
        )
    )


def build_bundles(files: DataFrame) -> DataFrame:
    """Concatenate each corpus's files in path order, with start and end markers.

    A bundle is a single value, so it must fit in one task's memory. ``build_bundle_parts`` has no
    such limit.
    """
    return _bundle_files(files, "corpus")


def build_bundle_parts(
    files: DataFrame, files_per_part: int = FILES_PER_PART
) -> DataFrame:
    """Build each bundle as consecutive parts of at most ``files_per_part`` files."""
    numbered = with_row_number(files, ["corpus"], ["path"], "number")
    part = F.expr(f"(number - 1) DIV {files_per_part:d} + 1")
    return _bundle_files(numbered.withColumn("part", part), "corpus", "part")


def build_review_states(files: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each corpus to its ``review`` and check that it has readable code and a usable reply."""
    readable = (
        filter_valid(validate_files(files))
        .selectExpr("corpus", "true AS has_code")
        .distinct()
    )
    corpora = files.select("corpus").distinct().join(readable, "corpus", "left")
    rules = {
        "no_readable_code": F.isnull("has_code"),
        "no_usable_reply": F.isnull("review"),
    }
    return validate(corpora.join(reviews, "corpus", "left"), rules)


def _validate_rewritten_files(states: DataFrame) -> DataFrame:
    """Extract the files supplied by reviews and flag empty, absolute or traversal paths."""
    entries = filter_valid(states).selectExpr(
        "corpus", "inline(review.files) AS (path, text)"
    )
    rules = {"refused_path": F.col("path").rlike(UNSAFE_PATH_PATTERN)}
    return validate(entries.filter("text IS NOT NULL"), rules)


def build_workspaces(files: DataFrame, states: DataFrame) -> DataFrame:
    """Overlay each valid corpus's source files with the review's files, then its README."""
    valid_states = filter_valid(states)
    source_files = files.filter(~is_ignored() & F.isnotnull("content")).select(
        "corpus", "path", "content"
    )
    rewritten = filter_valid(_validate_rewritten_files(states))
    layers = {
        "source": lookup_join(
            source_files, valid_states.select("corpus"), ["corpus"], "left_semi"
        ),
        "optimized": rewritten.selectExpr("corpus", "path", "binary(text) AS content"),
        "readme": valid_states.select(
            "corpus",
            F.lit(README_PATH).alias("path"),
            F.expr("binary(review.readme) AS content"),
        ),
    }
    return merge_layers(layers, ["corpus", "path"]).withColumns(
        {
            "n_bytes": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )


def find_review_errors(states: DataFrame) -> DataFrame:
    """Return the invalid corpora and rejected paths, each with the reason."""
    invalid_paths = filter_invalid(_validate_rewritten_files(states)).select(
        "corpus", "path", "broken_rule"
    )
    invalid_corpora = filter_invalid(states).select("corpus", "broken_rule")
    errors = invalid_paths.unionByName(invalid_corpora, allowMissingColumns=True)
    return errors.withColumnRenamed("broken_rule", "reason")
