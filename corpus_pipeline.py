"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other corpus tables. When run as a script, this module takes that directory and an output directory.

All stages drop columns outside the ``documents`` schema regardless of name, process texts without
truncation, and return empty output for empty input. Other edge cases are documented per stage.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.llm import recipe
from quayside.llm.decontamination import decontaminate
from quayside.llm.jaccard import drop_near_duplicates
from quayside.llm.sharding import interleave, write_shards
from quayside.llm.tables import read_corpus_table
from quayside.session import build_session, create_scratch_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the positive-unlabelled classifier, including those with no words.

    If there are no trusted labels, all other documents are kept. Duplicates get the same result.
    """
    scored = recipe.with_quality_score(docs, read_corpus_table(spark, sf_dir, "labels"))
    return scored.filter(F.col("score") >= recipe.MIN_QUALITY).select(DOCUMENT_COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Duplicate rows are kept once. Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), n_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited benchmark item. Keep null and empty texts."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(DOCUMENT_COLUMNS), benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by the recipe's mixture weights, returning one row per sampled occurrence.

    A null language or source forms its own group with the default weight. Duplicates are sampled
    together, and a document with no words is only sampled along with others from its source.
    """
    return recipe.build_training_mixture(docs.select(DOCUMENT_COLUMNS)).select(
        DOCUMENT_COLUMNS
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a stratified ``shard`` and a ``slot`` within it."""
    return interleave(
        docs.select(DOCUMENT_COLUMNS), recipe.N_SHARDS, strata=["source", "lang"]
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes Parquet to a new subdirectory of ``out_dir`` named after it, which the next
    stage reads. ``out_dir`` defaults to a scratch directory under the session's shared directory.
    Pass the ``out_dir`` of an interrupted run to resume after its completed stages.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = _resolve_output_path(spark, f"{out_dir}/{name}")
        if not storage.exists(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, adding a numeric suffix if it contains an incomplete write."""
    candidates = (f"{path}-{attempt}" if attempt > 1 else path for attempt in count(1))
    return next(
        candidate
        for candidate in candidates
        if storage.exists(spark, f"{candidate}/_SUCCESS")
        or not storage.exists(spark, candidate)
    )


def main() -> None:
    """Run the pipeline and write the shard files to ``shards`` under the output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a folder for the results")
    args = parser.parse_args()
    sharded = run(build_session("corpus_pipeline"), args.data_dir, args.out_dir)
    write_shards(sharded, f"{args.out_dir}/shards")


if __name__ == "__main__":
    main()
