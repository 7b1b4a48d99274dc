"""Sample corpus documents whose hashed n-gram features resemble a target dataset.

Implements importance resampling (Xie, Santurkar, Ma and Liang, 2023). The first pass counts features
per hash bucket, the second weights each text by its buckets' log-ratios, and the Gumbel top-k trick
samples from those weights without replacement. Only bucket counts and narrow rows are shuffled.
Logarithms are stored as fixed-point integers (thousandths), so sums do not depend on how the corpus
is partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import sizes_to_offsets, build_struct_array
from quayside.llm.batches import aggregate_texts, with_text_fields
from quayside.llm.ngram_table import intern_ngrams, extract_word_ngrams
from quayside.operators.execution import materialize
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_row_number

_FIXED_POINT_SCALE = 1000
# Small enough for a chunk's n-gram table to fit in a CPU core's cache.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of 1 to ``max_words`` words, hashed into ``n_buckets``. Every occurrence counts."""

    max_words: int = 2
    n_buckets: int = 10_000


@dataclass(frozen=True)
class ImportanceModel:
    """Log-ratio of target probability to corpus probability for each bucket of ``features``."""

    features: NgramFeatures
    by_bucket: np.ndarray


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` (rounded down) of documents with at least ``min_words`` words."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Sample documents that resemble ``target``, keeping all columns and adding ``rank``.

    Rows with the same ``doc_id`` and ``text`` all contribute to the corpus feature counts, but are
    selected or dropped together as one candidate. For other edge cases, see
    ``fit_importance_model``, ``with_weights`` and ``with_ranks``.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    weighted = with_weights(
        docs.select("doc_id", "text"), fit_importance_model(docs, target, features)
    )
    ranked = with_ranks(
        weighted.select("doc_id", key, "n_words", "weight").distinct(), config
    )
    sampled = ranked.filter("rank IS NOT NULL").select("key", "rank")
    keyed = docs.drop("rank").select(key, F.struct("*").alias("row"))
    return lookup_join(keyed, sampled, ["key"], "inner").select("row.*", "rank")


def fit_importance_model(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> ImportanceModel:
    """Fit per-bucket log-ratios from the ``text`` of both tables, with add-one smoothing.

    Null and empty texts have no features, and duplicate rows are each counted. An empty table
    yields a uniform distribution over buckets.
    """
    corpus_counts, target_counts = (
        count_features_by_bucket(df, features) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array(
            [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        ),
    )


def count_features_by_bucket(docs: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(chunks: Iterator[pa.Array]) -> pa.RecordBatch:
        totals = np.zeros(features.n_buckets, np.int64)
        for texts in chunks:
            table = intern_ngrams(
                extract_word_ngrams(texts, features.max_words)[0], features.n_buckets
            )
            np.add.at(totals, table.buckets, table.counts)
        nonempty_buckets = np.flatnonzero(totals)
        return pa.record_batch(
            {"bucket": nonempty_buckets, "n": totals[nonempty_buckets]}
        )

    partial_counts = aggregate_texts(
        docs, count_partition, "bucket BIGINT, n BIGINT", _CHUNK_BYTES
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def with_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature log-ratio, rounded down).

    All three are 0 for text that is null, empty or has no words. All rows are kept, and existing
    columns with these names are replaced. Texts are processed in full regardless of length, which
    takes about 50 times their size in memory.
    """

    def compute_weights(texts: pa.Array) -> pa.StructArray:
        ngrams, counts = extract_word_ngrams(texts, model.features.max_words)
        table = intern_ngrams(ngrams, model.features.n_buckets)
        prefix_sums = sizes_to_offsets(model.by_bucket[table.buckets][table.slots])
        totals = (
            np.diff(prefix_sums[sizes_to_offsets(counts.ravel())])
            .reshape(counts.shape)
            .sum(axis=0)
        )
        n_features = counts.sum(axis=0)
        weights = totals // np.maximum(n_features, 1)
        return build_struct_array(
            n_words=counts[0], n_features=n_features, weight=weights
        )

    schema = "n_words BIGINT, n_features BIGINT, weight BIGINT"
    return with_text_fields(docs, compute_weights, schema, _CHUNK_BYTES)


def with_ranks(
    weighted: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add ``score`` (weight plus seeded Gumbel noise) and a ``rank`` for sampled rows.

    Ranks start at 1 in descending score order and are null for unsampled rows. Ties are broken by
    ascending ``doc_id``; a null ID sorts first and gets the same noise as an empty one. Duplicate
    rows are separate candidates with consecutive ranks. Existing ``score`` and ``rank`` columns are
    replaced, and empty input yields empty output. All columns go through the sort, so drop the text
    first.
    """
    score = (F.col("weight") + _gumbel_noise(config.seed)).alias("score")
    row = F.struct("*").alias("row")
    scored = materialize(
        weighted.drop("score", "rank").select(row, "doc_id", "n_words", score)
    )
    is_candidate = F.col("n_words") >= config.min_words
    candidates = scored.filter(is_candidate).withColumn("falling", -F.col("score"))
    sample_size = config.percent * candidates.count() // 100
    numbered = with_row_number(
        candidates, [], ["falling", "doc_id", "n_words"], "place"
    )
    ranked = numbered.select(
        "row", "score", F.when(numbered.place <= sample_size, numbered.place)
    )
    too_short = scored.filter(~is_candidate).select("row", "score", F.lit(None))
    return (
        ranked.union(too_short)
        .toDF("row", "score", "rank")
        .select("row.*", "score", "rank")
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    bits = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln((bits + 0.5) / 2.0**32)))
