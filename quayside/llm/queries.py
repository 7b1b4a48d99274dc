"""Queries that run each operator with production settings on the corpus tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import recipe
from quayside.llm.decontamination import find_leaks
from quayside.llm.jaccard import jaccard_join
from quayside.llm.language import Vocabulary, identify_language, train_language_models
from quayside.llm.line_dedup import drop_common_lines
from quayside.llm.mixing import word_count
from quayside.llm.nn_descent import find_near_duplicates
from quayside.llm.repeats import remove_repeats
from quayside.llm.resampling import fit_importance_model, with_ranks, with_weights
from quayside.llm.rows import assign_fold
from quayside.llm.sharding import interleave
from quayside.llm.tables import read_corpus_table
from quayside.llm.toxicity import score_toxicity, train_toxicity_model
from quayside.operators.joins import broadcast_if_small


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component at cosine >= 0.95, with audited recall."""
    result = find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.95
    )
    return result.classes.select(
        "*",
        F.lit(result.recall).cast("double").alias("audited_recall"),
        F.lit(result.n_audited_links).cast("long").alias("audited_links"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and checksum.

    Shards are balanced by row count. A null text counts as zero bytes.
    """
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (_byte_length("text") + recipe.RECORD_HEADER_BYTES).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
    )
    return interleave(records, recipe.N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and toxic passages, excluding held-out labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~recipe.is_label_held_out()
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select(*_prediction_columns(recipe.MIN_TOXICITY), "passages")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in the mixture with its epoch, leaf group and token count."""
    mixture = recipe.build_training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_tokens = F.coalesce(word_count(), F.lit(0)).cast("long").alias("n_tokens")
    return mixture.select("doc_id", "epoch", "domain", "lang", "source", n_tokens)


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings and report each document's removed bytes and output hash."""
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"), 200)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - _byte_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity and benchmark matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_leaks = find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return docs_with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = recipe.with_quality_score(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select(*_prediction_columns(recipe.MIN_QUALITY))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word-trigram Jaccard similarity threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    joined = jaccard_join(docs, 3, 0.9, count_links=False)
    return joined.select("doc_id", "n_shingles", "component_id")


def predicted_languages(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(3).eqNullSafe(1)
    models = train_language_models(
        docs.filter(~held_out), Vocabulary.load(vocabulary_path)
    )
    predicted = identify_language(docs, models)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def line_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents and report line counts and output hashes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs, min_documents=5, min_length=40).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark and its rank in a 25% sample."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_importance_model(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return with_ranks(with_weights(docs, model).drop("text")).drop("n_words")


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", recipe.is_label_held_out().alias("held_out"), "score", predicted]


def _byte_length(column: str) -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
