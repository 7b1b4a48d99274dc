"""Detect toxic passages as the maximal-scoring segments of a text's per-word log-odds.

Words are weighted by log-odds with a Dirichlet prior (Monroe, Colaresi and Quinn, 2008). Segments
are found in linear time (Ruzzo and Tompa, 1999), then tested for significance and combined using
their extreme-value null distribution (Karlin and Altschul, 1990 and 1993).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    offsets_to_segment_ids,
    sigmoid,
    build_struct_array,
)
from quayside.llm.batches import map_texts, valid_utf8_text, with_text_fields
from quayside.llm.rows import sample_texts
from quayside.llm.words import Words, tokenize_words
from quayside.operators.execution import materialize

_SHINGLE_WORDS = 5
_OUTPUT_SCHEMA = """
    score DOUBLE,
    passages ARRAY<STRUCT<start: BIGINT, stop: BIGINT, log_odds: DOUBLE, p_value: DOUBLE>>"""


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems, indexed by hash.

    A word's weight is the maximum over its forms: the full word and its prefixes of the lengths in
    ``stem_bytes``. ``drift`` is subtracted from every word so that a segment ends where toxic words
    become sparse. A repeat of the same word within ``_SHINGLE_WORDS`` words adds no evidence.
    """

    forms: pd.Index
    log_odds: np.ndarray
    stem_bytes: Sequence[int]
    drift: float

    def weigh(self, words: Words) -> np.ndarray:
        """Return the score of each word."""
        form_indices = [
            self.forms.get_indexer(hashes) for hashes in words.forms(self.stem_bytes)
        ]
        weights = np.append(self.log_odds, 0)[np.stack(form_indices)].max(0)
        hits = np.flatnonzero(weights)
        hits = hits[np.argsort(words.hashes[hits], kind="stable")]
        text_ids = np.searchsorted(words.bounds, hits, "right")
        is_repeat = (np.diff(words.hashes[hits]) == 0) & (np.diff(text_ids) == 0)
        weights[hits[1:][is_repeat & (np.diff(hits) <= _SHINGLE_WORDS)]] = 0
        return weights - self.drift


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    In ``n`` words, ``n * rate * exp(-decay * s)`` segments are expected to score at least ``s``.
    """

    decay: float
    rate: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Normalize scores so a clean text's maximum follows the standard Gumbel distribution."""
        return self.decay * scores - np.log(self.rate * n_words)

    def evidence(
        self, scores: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return each text's sum statistic, maximized over the number of top segments included.

        The result is log-scaled, and is 0 for a text with no segments.
        """
        text_ids = offsets_to_segment_ids(offsets)
        ranks = np.arange(len(scores)) - offsets[text_ids] + 1
        sorted_scores = scores[np.lexsort((-scores, text_ids))]
        gains = self.surprise(sorted_scores, n_words[text_ids]) + np.log(ranks)
        max_sums = np.full(len(n_words), -np.inf)
        np.maximum.at(
            max_sums, text_ids, pd.Series(gains).groupby(text_ids).cumsum().to_numpy()
        )
        return np.log1p(np.logaddexp(0, max_sums))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and the logistic link that maps evidence to a score."""

    lexicon: Lexicon
    chance: NullDistribution
    slope: float
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 40_000,
    prior_strength: float = 2.0,
    min_log_odds: float = 1.5,
    stem_bytes: Sequence[int] = (6, 7, 8),
    drift: float = 0.02,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_rows`` of ``labels`` (``doc_id``, ``toxic``).

    Words are counted once per document. The prior adds a pseudo-count of ``prior_strength`` to each
    word, split between the classes in proportion to their total counts. A word's weight is the
    amount by which its log-odds, minus one standard error, exceed ``min_log_odds``. Stems of the
    lengths in ``stem_bytes`` are weighted the same way, which covers unseen inflections and
    compounds. The null distribution and the logistic link are fitted on leave-one-out scores, so
    they generalize to unseen text.

    Null ids and labels are ignored, an id with conflicting labels is treated as toxic, and exact
    duplicates and most near-duplicates count once. If either class has no examples, the lexicon is
    empty and all texts get the same score.
    """
    doc_labels = labels.where("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic") == 1).alias("toxic"))
    examples = _drop_near_duplicates(sample_texts(docs, doc_labels, max_rows, seed))
    log_odds_table = _compute_log_odds(
        examples, stem_bytes, prior_strength, min_log_odds
    ).toArrow()
    form_index = pd.Index(log_odds_table["form"].to_numpy())
    lexicon, loo_toxic, loo_clean = (
        Lexicon(form_index, log_odds_table[name].to_numpy(), stem_bytes, drift)
        for name in ("log_odds", "less_toxic", "less_clean")
    )

    def score_leave_one_out(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        weights = np.where(
            is_toxic[words.owners()], loo_toxic.weigh(words), loo_clean.weigh(words)
        )
        first_words, _, scores = find_maximal_segments(weights, words.bounds)
        score_lists = build_list_array(
            scores, np.searchsorted(first_words, words.bounds)
        )
        return pa.record_batch(
            {"toxic": is_toxic, "n_words": words.counts, "scores": score_lists}
        )

    loo_scores = map_texts(
        examples,
        score_leave_one_out,
        "toxic BOOLEAN, n_words BIGINT, scores ARRAY<DOUBLE>",
    )
    return ToxicityModel(lexicon, *_calibrate(loo_scores.toArrow()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.01
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its toxic ``passages``.

    A passage is a maximal segment with a p-value of at most ``max_p_value`` relative to clean text
    of the same length. ``start`` (inclusive) and ``stop`` (exclusive) are zero-based character
    offsets. Texts are not truncated, and no shuffle is needed.

    A null or empty text gets no passages and the minimum score. Each row is scored independently,
    regardless of its other columns. Existing ``score`` and ``passages`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        first_words, last_words, scores = find_maximal_segments(
            model.lexicon.weigh(words), words.bounds
        )
        offsets = np.searchsorted(first_words, words.bounds)
        evidence = model.chance.evidence(scores, offsets, words.counts)
        normalized_scores = model.chance.surprise(
            scores, words.counts[offsets_to_segment_ids(offsets)]
        )
        p_values = -np.expm1(-np.exp(-normalized_scores))
        starts, stops = words.character_spans(first_words, last_words)
        segments = build_struct_array(
            start=starts, stop=stops, log_odds=scores, p_value=p_values
        )
        is_significant = p_values <= max_p_value
        return build_struct_array(
            score=sigmoid(model.slope * evidence + model.intercept),
            passages=build_list_array(
                segments.filter(is_significant),
                sizes_to_offsets(is_significant)[offsets],
            ),
        )

    return with_text_fields(docs, score_batch, _OUTPUT_SCHEMA)


def find_maximal_segments(
    weights: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and score of every maximal segment in each text.

    ``offsets`` delimits the texts. Only positive weights are iterated; the others contribute via
    prefix sums. These use fixed-point arithmetic (units of 1e-6), so a text's result does not
    depend on the texts before it.
    """
    scaled_weights = np.rint(weights * 1e6).astype(np.int64)
    prefix_sums = sizes_to_offsets(scaled_weights)
    positions = np.flatnonzero(scaled_weights > 0)
    positive_segments = list(
        zip(
            positions.tolist(),
            prefix_sums[positions].tolist(),
            prefix_sums[positions + 1].tolist(),
        )
    )
    segments = []
    for start, stop in pairwise(
        np.unique(np.searchsorted(positions, offsets)).tolist()
    ):
        segments += _merge_positive_segments(positive_segments[start:stop])
    first_indices, last_indices, start_sums, end_sums, _ = (
        np.array(segments, np.int64).reshape(-1, 5).T
    )
    return first_indices, last_indices, (end_sums - start_sums) / 1e6


def _merge_positive_segments(
    segments: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, int, int]]:
    """Merge single-word positive segments into maximal segments (Ruzzo-Tompa).

    Each result is (first index, last index, prefix sum before, prefix sum after, stack index of the
    nearest earlier segment with a lower starting sum).
    """
    stack = []
    for position, start_sum, end_sum in segments:
        first, prev_index = position, len(stack) - 1
        while prev_index >= 0:
            prev_first, _, prev_start_sum, prev_end_sum, back_pointer = stack[
                prev_index
            ]
            if prev_start_sum < start_sum:
                if prev_end_sum >= end_sum:
                    break
                first, start_sum = prev_first, prev_start_sum
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((first, position, start_sum, end_sum, prev_index))
    return stack


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate texts by label and 5-gram MinHash, which most near-duplicates share.

    Otherwise a large cluster of toxic duplicates would make all of its words look toxic.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        first_words, hashes = words.ngrams(5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, words.owners()[first_words], hashes.view(np.int64))
        return build_struct_array(family=pa.array(min_hashes, mask=words.counts < 5))

    hashed = with_text_fields(sample, compute_minhash, "family BIGINT")
    grouped = hashed.groupBy("toxic", F.coalesce("family", F.xxhash64("text")))
    return materialize(
        grouped.agg(F.min("text").alias("text")).select("toxic", valid_utf8_text())
    )


def _compute_log_odds(
    examples: DataFrame,
    stem_bytes: Sequence[int],
    prior_strength: float,
    min_log_odds: float,
) -> DataFrame:
    """Compute the weight of each toxic word form, plus its leave-one-out weight for each class."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(batch["text"])
        codes, unique_forms = pd.factorize(words.forms(stem_bytes).ravel())
        doc_form_pairs = pd.unique(
            np.tile(words.owners(), len(stem_bytes) + 1) << 32 | codes
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_form_pairs >> 32]
        counts = np.bincount(
            (doc_form_pairs & 0xFFFFFFFF) * 2 + is_toxic,
            minlength=2 * len(unique_forms),
        )
        return pa.record_batch(
            {"form": unique_forms, "toxic": counts[1::2], "clean": counts[::2]}
        )

    partial_counts = map_texts(
        examples,
        count_doc_frequencies,
        "form BIGINT, toxic BIGINT, clean BIGINT",
        4 << 20,
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = materialize(partial_counts.groupBy("form").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    toxic_rate = (
        total_toxic / (total_toxic + total_clean)
        if total_toxic and total_clean
        else None
    )

    def estimate_weight(n_toxic: Column, n_clean: Column) -> Column:
        if toxic_rate is None:
            return F.lit(0.0)
        n_toxic = F.greatest(n_toxic, F.lit(0)) + prior_strength * toxic_rate
        n_clean = F.greatest(n_clean, F.lit(0)) + prior_strength * (1 - toxic_rate)
        log_odds = F.log(n_toxic / toxic_rate) - F.log(n_clean / (1 - toxic_rate))
        return F.greatest(
            log_odds - F.sqrt(1 / n_toxic + 1 / n_clean) - min_log_odds, F.lit(0.0)
        )

    return counts.select(
        "form",
        estimate_weight(counts.toxic, counts.clean).alias("log_odds"),
        estimate_weight(counts.toxic - 1, counts.clean).alias("less_toxic"),
        estimate_weight(counts.toxic, counts.clean - 1).alias("less_clean"),
    ).where("greatest(log_odds, less_clean) > 0")


def _calibrate(loo_scores: pa.Table) -> tuple[NullDistribution, float, float]:
    """Fit the null distribution on clean texts' segments and the link on all texts' evidence."""
    is_toxic = loo_scores["toxic"].to_numpy()
    n_words = loo_scores["n_words"].to_numpy()
    score_lists = loo_scores["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    offsets = sizes_to_offsets(score_lists.value_lengths().to_numpy())
    clean_scores = scores[~is_toxic[offsets_to_segment_ids(offsets)]]
    # A pseudo-observation of score 1 keeps the distribution defined if no clean text has a segment.
    n_segments = len(clean_scores) + 1
    null_dist = NullDistribution(
        n_segments / (clean_scores.sum() + 1),
        n_segments / (n_words[~is_toxic].sum() + 1),
    )
    return null_dist, *_fit_logistic_link(
        null_dist.evidence(scores, offsets, n_words), is_toxic
    )


def _fit_logistic_link(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, adding one clean example with zero evidence."""
    features = np.column_stack([np.append(evidence, 0), np.ones(len(evidence) + 1)])
    labels = np.append(is_toxic, False)
    ridge = 0.1 * np.eye(2)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        coefs -= np.linalg.solve(hessian, features.T @ (probs - labels) + ridge @ coefs)
    return max(float(coefs[0]), 0.0), float(coefs[1])
