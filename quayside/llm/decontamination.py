"""Detect exact or edited benchmark items in training text using seeding and local alignment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_list_array,
    concat_ranges,
    find_group_offsets,
    build_struct_array,
)
from quayside.llm.batches import map_texts, valid_utf8_text, with_text_fields
from quayside.llm.words import Words, tokenize_words
from quayside.operators.execution import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

_LEAK_TYPE = "STRUCT<item_id: BIGINT, start: BIGINT, stop: BIGINT, score: BIGINT, similarity: DOUBLE>"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Settings for selecting candidate passages and classifying alignments as leaks.

    A seed is a few words of an item at the relative offsets given by one of ``seed_shapes``. It
    matches the same words in any of those shapes in a text, so a copy is detected even if every
    second or third word was substituted, inserted or deleted. An item shorter than every shape is
    used as a single seed, unless its words total fewer than ``min_whole_bytes`` bytes, since such
    short items occur in clean text by chance.

    A seed is rare if its surprisal, based on corpus word frequencies and adjusted for its frequency
    in the benchmark, is at least ``seed_bits``. The rarest quartile of an item's seeds is always
    used. Because rarity is estimated from unigram frequencies, an item keeps its seeds no matter
    how often it has leaked.

    An alignment is a leak if it reaches ``min_similarity`` times the score of an exact copy of the
    item. It must also score at least as much as an exact match of ``few_words`` words, or of the
    whole item if that is shorter. An alignment that scores as much as an exact match of
    ``many_words`` words is a leak regardless of item length.
    """

    seed_shapes: tuple[tuple[int, ...], ...] = ((0, 1, 2), (0, 1, 3), (0, 2, 4))
    min_whole_bytes: int = 8
    seed_bits: float = 24.0
    min_similarity: float = 0.45
    few_words: int = 7
    many_words: int = 25

    def min_score(self, n_item_words: int) -> int:
        """Return the minimum alignment score that counts as a leak for an item of this length."""
        min_words = min(
            max(self.min_similarity * n_item_words, self.few_words), self.many_words
        )
        return math.ceil(MATCH * min(min_words, n_item_words))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakDetectionConfig = LeakDetectionConfig(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the passages of ``text`` that align with a ``benchmark`` item.

    Each leak has the ``item_id``, the zero-based character offsets ``start`` (inclusive) and
    ``stop`` (exclusive), the Smith-Waterman ``score``, and a ``similarity`` that is 1 for an exact
    copy. Word comparison ignores case and punctuation; in scripts without spaces, each character
    is treated as a word.

    Items are indexed in blocks of about ``block_bytes``, and their seeds are joined to the texts
    map-side, so no text is shuffled. A larger benchmark requires one such pass per block.

    Null or empty texts have no leaks, and items that are null or have no words match nothing.
    Items are deduplicated. Ties between overlapping alignments resolve to the first. All rows of
    ``docs`` are preserved unchanged, except that an existing ``leaks`` column is replaced. Texts
    are never truncated. Empty ``docs`` yields no rows, and an empty benchmark yields no leaks.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text()
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    df = docs.drop("leaks")
    df = df.select(
        F.struct("*").alias("row"),
        F.array().cast(f"ARRAY<{_LEAK_TYPE}>").alias("leaks"),
    )
    for block_id in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        index = _SeedIndex(block_items.toArrow(), docs, rule)
        texts = (materialize(df) if block_id else df).select("*", "row.text")
        searched_df = with_text_fields(
            texts, index.search, f"found ARRAY<{_LEAK_TYPE}>"
        )
        df = searched_df.select(
            "row", F.sort_array(F.concat("leaks", "found")).alias("leaks")
        )
    return df.select("row.*", "leaks")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which ``find_leaks`` detects no leaks."""
    searched_df = find_leaks(
        docs.select(F.struct("*").alias("whole"), "text"), benchmark, rule
    )
    return searched_df.where(F.size("leaks") == 0).select("whole.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and its earliest end offset in ``passage``.

    The scoring matrix is filled row by row; a running maximum propagates gaps within each row.
    """
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row, best_scores = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def find_local_alignments(
    item: np.ndarray, passage: np.ndarray, min_score: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, score)`` for the best alignment, then repeat on either side of it.

    Long passages are scanned in overlapping windows, so many consecutive copies take linear time.
    """
    max_span = len(item) * (MATCH - GAP) // -GAP
    pending_ranges = [(0, len(passage))]
    while pending_ranges:
        low, high = pending_ranges.pop()
        if MATCH * (high - low) < min_score:
            continue
        window_end = min(low + 4 * max_span, high)
        # An alignment starting at or after this offset may extend beyond the window.
        overlap_start = high if window_end == high else window_end - max_span
        score, end_offset = smith_waterman(item, passage[low:window_end])
        if score < min_score:
            pending_ranges.append((overlap_start, high))
            continue
        stop = low + end_offset
        start = stop - smith_waterman(item[::-1], passage[low:stop][::-1])[1]
        if start < overlap_start:
            yield start, stop, score
        pending_ranges += [
            (low, start),
            (stop if start < overlap_start else start, high),
        ]


class _SeedIndex:
    """A block of tokenized benchmark items and an inverted index of their rare seeds."""

    def __init__(
        self, items: pa.Table, docs: DataFrame, rule: LeakDetectionConfig
    ) -> None:
        words = tokenize_words(items["text"].combine_chunks(), cut_unspaced=True)
        word_to_item = words.owners()
        surprisal = _compute_word_surprisal(words.hashes, docs)
        short_lengths = range(1, min(shape[-1] for shape in rule.seed_shapes) + 1)
        whole_item_shapes = [
            tuple(range(length)) for length in short_lengths if length in words.counts
        ]
        self._shapes = [*rule.seed_shapes, *whole_item_shapes]
        seeds = []
        for shape in self._shapes:
            starts, hashes = words.patterns(shape)
            if shape in whole_item_shapes:
                n_bytes = sum(
                    (words.ends - words.starts)[starts + offset] for offset in shape
                )
                is_eligible = words.counts[word_to_item[starts]] == len(shape)
                is_eligible &= n_bytes >= rule.min_whole_bytes
                starts, hashes = starts[is_eligible], hashes[is_eligible]
            seeds.append(
                (starts, hashes, sum(surprisal[starts + offset] for offset in shape))
            )
        starts, hashes, seed_bits = map(np.concatenate, zip(*seeds))
        item_indices = word_to_item[starts]
        _, inverse, seed_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        seed_bits -= np.log2(seed_counts[inverse])
        in_rarest_quartile = (
            pd.Series(seed_bits).groupby(item_indices).rank("max", pct=True).to_numpy()
            > 0.75
        )
        rare_indices = np.flatnonzero(
            (seed_bits >= rule.seed_bits) | in_rarest_quartile
        )
        rare_indices = rare_indices[np.argsort(hashes[rare_indices])]
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._item_words = words.hashes
        self._item_bounds = words.bounds
        self._seed_bounds = find_group_offsets(hashes[rare_indices])
        self._seeds = pd.Index(hashes[rare_indices][self._seed_bounds[:-1]])
        self._seed_items = item_indices[rare_indices]
        self._seed_offsets = (
            starts[rare_indices] - words.bounds[item_indices[rare_indices]]
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a struct array whose ``found`` field lists the leaks in each text."""
        words = tokenize_words(texts, cut_unspaced=True)
        alignments = [
            (text_idx, item_idx, low + start, low + stop - 1, score)
            for text_idx, item_idx, low, high in self._passages(words)
            for start, stop, score in self._align(item_idx, words.hashes[low:high])
        ]
        text_indices, item_indices, first_words, last_words, scores = (
            np.array(alignments, np.int64).reshape(-1, 5).T
        )
        starts, stops = words.character_spans(first_words, last_words)
        leaks = build_struct_array(
            item_id=self._item_ids.take(item_indices),
            start=starts,
            stop=stops,
            score=scores,
            similarity=scores / (MATCH * np.diff(self._item_bounds)[item_indices]),
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return build_struct_array(found=build_list_array(leaks, offsets))

    def _align(
        self, item_idx: int, passage: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        words = self._item_words[
            self._item_bounds[item_idx] : self._item_bounds[item_idx + 1]
        ]
        return find_local_alignments(words, passage, self._rule.min_score(len(words)))

    def _passages(self, words: Words) -> list[list[int]]:
        """Return candidate passages as ``[text index, item index, start word, stop word]``.

        Each word range covers any alignment through a seed match. Overlapping ranges for the same
        text and item are merged.
        """
        starts, hashes = map(np.concatenate, zip(*map(words.patterns, self._shapes)))
        seed_indices = self._seeds.get_indexer(hashes)
        starts = starts[seed_indices >= 0]
        seed_indices = seed_indices[seed_indices >= 0]
        n_postings = (
            self._seed_bounds[seed_indices + 1] - self._seed_bounds[seed_indices]
        )
        postings = concat_ranges(self._seed_bounds[seed_indices], n_postings)
        positions = np.repeat(starts, n_postings)
        item_indices = self._seed_items[postings]
        offsets = self._seed_offsets[postings]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        lengths = self._item_bounds[item_indices + 1] - self._item_bounds[item_indices]
        max_gaps = lengths * MATCH // -GAP
        lows = np.maximum(positions - offsets - max_gaps, words.bounds[text_indices])
        highs = np.minimum(
            positions - offsets + lengths + max_gaps, words.bounds[text_indices + 1]
        )
        passages = []
        for hit in np.unique(
            np.column_stack([text_indices, item_indices, lows, highs]), axis=0
        ).tolist():
            if passages and passages[-1][:2] == hit[:2] and hit[2] <= passages[-1][3]:
                passages[-1][3] = max(passages[-1][3], hit[3])
            else:
                passages.append(hit)
        return passages


def _compute_word_surprisal(hashes: np.ndarray, docs: DataFrame) -> np.ndarray:
    """Return each word's surprisal in bits, based on its frequency across all documents."""
    codes, unique_hashes = pd.factorize(hashes)
    vocabulary = pd.Index(unique_hashes)

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = tokenize_words(batch["text"], cut_unspaced=True)
        word_indices, counts = np.unique(
            vocabulary.get_indexer(words.hashes), return_counts=True
        )
        return pa.record_batch({"word": word_indices, "n": counts})

    partial_counts = map_texts(
        docs.select(valid_utf8_text()), count_words, "word BIGINT, n BIGINT"
    )
    word_indices, sums = partial_counts.groupBy("word").sum("n").toArrow().columns
    # The last element counts all out-of-vocabulary words.
    counts = np.ones(len(vocabulary) + 1)
    counts[word_indices.to_numpy()] += sums.to_numpy()
    return np.log2(counts.sum() / counts[codes])
