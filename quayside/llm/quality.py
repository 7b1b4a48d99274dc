"""Text quality classifier trained with positive-unlabelled (PU) learning.

Training uses the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017). The
class prior (the fraction of good unlabelled text) uses best-bin estimation (Garg et al., 2021).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    find_group_offsets,
    sigmoid,
    build_struct_array,
)
from quayside.llm.batches import with_text_fields
from quayside.llm.words import Words, tokenize_whitespace
from quayside.operators.execution import materialize, run_concurrently

# ASCII character classes whose frequencies are features. All other bytes form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHARACTER_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = (1, 3, 6, 10, 20)
_WORD_BUCKETS = 128
_L2_PENALTY = 0.0002
# Corpus-wide sums use fixed-point arithmetic so that results do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-20
_N_REDUCERS = 4

# Applies a function to each batch of unlabelled rows and sums the resulting integer arrays.
SumAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``extract_text_features`` output, with its training class prior."""

    weights: np.ndarray
    bias: float
    prior: float


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    max_rows: int = 20_000,
    n_passes: int = 4,
    prior: float | None = None,
    seed: int = 0,
) -> QualityModel:
    """Train a PU classifier whose positives are the ``docs`` with a ``doc_id`` in ``trusted``.

    Positives are limited to a seeded sample of ``max_rows``. All documents form the unlabelled set:
    their features are materialized once and used to estimate ``prior``, the fraction of good
    documents, unless it is given. Each of ``n_passes`` computes the full risk gradient. Steps
    between passes use a pilot sample of ``max_rows``, corrected by that gradient.

    Rows with a null id or no words are excluded, and ids are deduplicated. With fewer than two
    positive or unlabelled examples, as with empty input, every text with words scores 0.5.
    """
    features_df = materialize(_extract_features_by_id(docs))
    positive_ids = (
        trusted.select("doc_id").distinct().join(features_df, "doc_id", "left_semi")
    )
    positives, pilot = run_concurrently(
        docs.sparkSession,
        lambda: _sample_features(features_df, positive_ids, max_rows, seed),
        lambda: _sample_features(features_df, features_df, max_rows, seed + 1),
    )
    if min(len(positives), len(pilot)) < 2:
        return QualityModel(np.zeros(positives.shape[1]), 0.0, 0.5)
    sums = _tree_aggregate(
        features_df,
        lambda rows: _sum_columns_fixed_point(
            _with_intercept(np.hstack([rows, rows**2]))
        ),
    )
    means, mean_squares = (sums[:-1] / sums[-1]).reshape(2, -1)
    centre = np.median(pilot, 0)
    scale = np.sqrt(np.maximum(mean_squares - means**2, 0)).astype(np.float32) + 0.01
    # Leave word buckets unscaled so their total variance is at most one standardized feature's.
    scale[-_WORD_BUCKETS:] = 1

    def standardize(rows: np.ndarray) -> np.ndarray:
        return _with_intercept((rows - centre) / scale)

    def aggregate(batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _tree_aggregate(features_df, lambda rows: batch_fn(standardize(rows)))

    if prior is None:
        prior = estimate_prior(standardize(positives), standardize(pilot), aggregate)
    *weights, bias = minimise_risk(
        standardize(positives), standardize(pilot), prior, aggregate, n_passes
    )
    return QualityModel(
        weights / scale, float(bias - centre @ (weights / scale)), prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` for ``text``, from 0 (low quality) to 1 (similar to the trusted documents).

    Null texts and texts without words score 0. Rows are scored independently, without a shuffle and
    regardless of other columns. An existing ``score`` is overwritten. Texts are never truncated.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, has_words = extract_text_features(texts)
        margins = (features * model.weights.astype(float)).sum(1) + model.bias
        return build_struct_array(score=sigmoid(margins) * has_words)

    return with_text_fields(docs, score_batch, "score DOUBLE")


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain words.

    Features are the log word count and the square roots of the relative frequencies of character
    classes, word lengths, repeated words and n-grams, and hashed words.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    words = tokenize_whitespace(texts)
    text_indices = words.owners()

    def compute_frequencies(
        text_indices: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * n_bins + bins, minlength=len(texts) * n_bins
        )
        counts = counts.reshape(len(texts), n_bins)
        return counts / np.maximum(counts.sum(1, keepdims=True), 1)

    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHARACTER_CLASS), np.uint8
    )
    length_bins = np.searchsorted(_WORD_LENGTH_BINS, words.ends - words.starts)
    repeats_previous_word = np.zeros(len(text_indices), bool)
    repeats_previous_word[1:] = (np.diff(words.hashes) == 0) & (
        np.diff(text_indices) == 0
    )
    frequencies = [
        compute_frequencies(
            offsets_to_segment_ids(text_offsets),
            char_classes,
            len(_CHARACTER_CLASSES) + 1,
        ),
        compute_frequencies(text_indices, length_bins, len(_WORD_LENGTH_BINS) + 1),
        *(_repeated_ngram_fraction(words, text_indices, n) for n in (1, 2, 5, 15)),
        compute_frequencies(text_indices, repeats_previous_word, 2)[:, 1],
        compute_frequencies(
            text_indices, words.hashes.view(np.int64) % _WORD_BUCKETS, _WORD_BUCKETS
        ),
    ]
    features = np.column_stack(
        [np.log1p(words.counts), np.sqrt(np.column_stack(frequencies))]
    )
    return features.astype(np.float32), words.counts > 0


def estimate_prior(
    positives: np.ndarray, pilot: np.ndarray, aggregate: SumAggregator | None = None
) -> float:
    """Estimate the class prior over all rows via ``aggregate``, or over ``pilot`` if it is omitted.

    A classifier trained to separate positives from the pilot sample ranks unlabelled negatives
    last. Above a threshold that excludes all negatives, the fraction of unlabelled rows equals the
    prior times the fraction of positives. The estimate uses two-fold cross-fitting: half of each
    sample fits the classifier, and all other rows select the threshold with the lowest upper
    confidence bound.
    """

    def estimate_fold(fold: int) -> float:
        weights = _fit_logistic_regression(positives[fold::2], pilot[fold::2]).astype(
            float
        )
        thresholds = np.sort(np.round(positives[1 - fold :: 2] @ weights, 9))

        def compute_histogram(rows: np.ndarray) -> np.ndarray:
            bins = np.searchsorted(thresholds, np.round(rows @ weights, 9), "right")
            return np.bincount(bins, minlength=len(thresholds) + 1)

        counts = (
            aggregate(compute_histogram) if aggregate else compute_histogram(pilot)
        ) - compute_histogram(pilot[fold::2])
        true_positive_rates = 1 - np.searchsorted(thresholds, thresholds) / len(
            thresholds
        )
        ratios = (1 - np.cumsum(counts)[:-1] / counts.sum()) / true_positive_rates
        error_bound = sum(
            np.sqrt(np.log(40) / (2 * n_rows))
            for n_rows in (len(thresholds), counts.sum())
        )
        return ratios[np.argmin(ratios + error_bound / true_positive_rates)]

    return float(np.clip((estimate_fold(0) + estimate_fold(1)) / 2, 0.01, 0.99))


def minimise_risk(
    positives: np.ndarray,
    pilot: np.ndarray,
    prior: float,
    aggregate: SumAggregator,
    n_passes: int,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk over all rows.

    Weights are first fitted on the pilot sample. Each pass measures the pilot's error in the mean
    score and its gradient at the current weights. Later steps correct for that error, with a
    proximal term keeping them close enough for the correction to hold (Shamir, Srebro and Zhang,
    2014). The iteration can converge only where the full gradient is zero.
    """

    def compute_pilot_gradient(
        weights: np.ndarray, correction: np.ndarray | float = 0.0
    ) -> np.ndarray:
        return compute_risk_gradient(
            compute_mean_score_and_gradient(positives, weights),
            compute_mean_score_and_gradient(pilot, weights) + correction,
            prior,
        )

    def refine(anchor: np.ndarray) -> np.ndarray:
        sums = aggregate(
            lambda rows: _sum_columns_fixed_point(
                _with_intercept(_compute_scores_and_gradients(rows, anchor))
            )
        )
        error = sums[:-1] / sums[-1] - compute_mean_score_and_gradient(pilot, anchor)

        def compute_corrected_gradient(weights: np.ndarray) -> np.ndarray:
            delta = weights - anchor
            correction = np.append(error[0] + error[1:] @ delta, error[1:])
            return compute_pilot_gradient(weights, correction) + delta / np.sqrt(
                len(pilot)
            )

        return _run_gradient_descent(
            compute_corrected_gradient,
            anchor,
            n_steps=50,
            rate=0.5,
            penalty=_L2_PENALTY,
        )

    weights = _run_gradient_descent(
        compute_pilot_gradient,
        np.zeros(pilot.shape[1]),
        n_steps=400,
        rate=2.0,
        penalty=_L2_PENALTY,
    )
    for _ in range(n_passes):
        weights = refine(weights)
    return weights


def compute_mean_score_and_gradient(
    rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mean score followed by its gradient with respect to the weights."""
    scores = sigmoid(rows @ weights)
    return np.append(scores.mean(), scores * (1 - scores) @ rows / len(rows))


def compute_risk_gradient(
    positive_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the sigmoid-loss risk gradient from ``compute_mean_score_and_gradient`` outputs.

    The negative-class risk is estimated as the unlabelled risk minus the positives' contribution.
    It falls below zero only through overfitting, in which case the step ascends that term instead.
    """
    negative_stats = unlabelled_stats - prior * positive_stats
    return (
        -negative_stats[1:]
        if negative_stats[0] < 0
        else negative_stats[1:] - prior * positive_stats[1:]
    )


def _compute_scores_and_gradients(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = sigmoid(rows @ weights.astype(float))[:, None]
    return np.hstack([scores, scores * (1 - scores) * rows])


def _sum_columns_fixed_point(terms: np.ndarray) -> np.ndarray:
    return np.rint(terms / _FIXED_POINT_UNIT).astype(np.int64).sum(0)


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression that separates positive from unlabelled rows."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_gradient = (
            sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        )
        return unlabelled_gradient - sigmoid(-(positives @ weights)) @ positives / len(
            positives
        )

    return _run_gradient_descent(
        compute_gradient,
        np.zeros(positives.shape[1]),
        n_steps=100,
        rate=0.2,
        penalty=0.02,
    )


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    n_steps: int,
    rate: float,
    penalty: float,
) -> np.ndarray:
    """Run gradient descent with momentum and rate decay. The last weight (bias) is unpenalised."""
    weights = initial_weights.astype(np.float32)
    velocity = np.zeros(len(initial_weights), np.float32)
    for step in range(n_steps):
        velocity = 0.8 * velocity + gradient_fn(weights)
        velocity[:-1] += penalty * weights[:-1]
        weights -= rate * (1 - step / n_steps) * velocity
    return weights


def _with_intercept(rows: np.ndarray) -> np.ndarray:
    return np.pad(rows, [(0, 0), (0, 1)], constant_values=1)


def _repeated_ngram_fraction(
    words: Words, text_indices: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one."""
    starts, hashes = words.ngrams(n)
    keys = np.sort(
        text_indices[starts] << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    n_distinct = np.bincount(
        keys[find_group_offsets(keys)[:-1]] >> 40, minlength=len(words.counts)
    )
    n_total = np.maximum(words.counts - n + 1, 0)
    return (n_total - n_distinct) / np.maximum(n_total, 1)


def _extract_features_by_id(docs: DataFrame) -> DataFrame:
    def pack_features(texts: pa.Array) -> pa.Array:
        features, has_words = extract_text_features(texts)
        offsets = np.arange(len(texts) + 1) * features.shape[1]
        packed = build_binary_array(features.astype(np.float16).ravel(), offsets)
        return build_struct_array(features=packed, has_words=has_words)

    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    features_df = with_text_fields(
        texts, pack_features, "features BINARY, has_words BOOLEAN"
    )
    return (
        features_df.filter("has_words")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"))
    )


def _unpack_features(features: pa.Array) -> np.ndarray:
    n_features = extract_text_features(pa.array([""]))[0].shape[1]
    return (
        get_bytes_and_offsets(features)[0]
        .view(np.float16)
        .reshape(-1, n_features)
        .astype(np.float32)
    )


def _sample_features(
    features_df: DataFrame, ids: DataFrame, max_rows: int, seed: int
) -> np.ndarray:
    sampled_ids = (
        ids.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed))).limit(max_rows)
    )
    rows = (
        features_df.join(F.broadcast(sampled_ids), "doc_id")
        .withColumn("draw", F.hash("doc_id"))
        .toArrow()
    )
    shuffled = rows.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    return _unpack_features(shuffled["features"].combine_chunks())


def _tree_aggregate(
    features_df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` results per partition, then combine on a few reducers before collecting."""

    def sum_by_partition(
        df: DataFrame, to_vector: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if np.ndim(sums := sum(map(to_vector, batches))):
                yield pa.record_batch({"sums": [sums]})

        return df.mapInArrow(sum_batches, "sums ARRAY<BIGINT>")

    def merge_sums(vectors: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(vectors["sums"].to_numpy(zero_copy_only=False))

    partial_sums = sum_by_partition(
        features_df, lambda batch: batch_fn(_unpack_features(batch["features"]))
    )
    return merge_sums(
        sum_by_partition(partial_sums.repartition(_N_REDUCERS), merge_sums).toArrow()
    )
