"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

These runs come from broken scrapers and degenerate generation. Each word is appended to the text's
suffix automaton, which reports the tandem repeats ending at that word. Consecutive tandem repeats
with the same period form a run. Texts are processed within their partitions, without a shuffle.
"""

import re
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quayside.llm.batches import with_text_fields
from quayside.llm.suffix_automaton import find_tandem_repeats

_OUTPUT_SCHEMA = """
    n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
    collapsed STRING"""
_WORD_AND_SPACE_RE = re.compile(rb"\S+\s*")


class PeriodicRun(NamedTuple):
    """A span of ``length`` words from index ``start`` that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, keep_spacing: bool = True
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period) and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span with at least ``min_words`` words and ``min_repeats`` repeats of its smallest
    period. Runs may overlap or nest. ``collapsed`` omits every word in a run after its first
    period. The remaining words keep their trailing whitespace, or are joined by single spaces if
    ``keep_spacing`` is false.

    All rows are preserved, including duplicates, and only ``text`` is read. Existing columns with
    the output names are overwritten. A null or empty text has no words and collapses to an empty
    string, and empty input gives empty output. Texts are never truncated; the search takes
    O(n log n) time and about half a kilobyte of memory per word.
    """
    if min_repeats < 2:
        raise ValueError("A run repeats its period at least twice.")
    result_type = to_arrow_type(StructType.fromDDL(_OUTPUT_SCHEMA))

    def collapse_text(text: bytes) -> tuple[int, list[PeriodicRun], bytes]:
        words = text.split()
        runs = find_runs(words, min_words, min_repeats)
        keep_mask = _build_keep_mask(len(words), runs)
        if not keep_spacing:
            return len(words), runs, b" ".join(compress(words, keep_mask))
        if runs:
            indent = text[: len(text) - len(text.lstrip())]
            text = indent + b"".join(
                compress(_WORD_AND_SPACE_RE.findall(text), keep_mask)
            )
        return len(words), runs, text

    def collapse_batch(texts: pa.Array) -> pa.StructArray:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([collapse_text(text) for text in encoded], result_type)

    return with_text_fields(docs, collapse_batch, _OUTPUT_SCHEMA)


def find_runs(
    words: list[bytes], min_words: int, min_repeats: int
) -> list[PeriodicRun]:
    """Merge consecutive tandem repeats in ``words`` into runs, sorted by start and period."""
    lengths = {
        (end - length, period): length
        for end, period, length in find_tandem_repeats(words)
        if length >= min_words and length >= min_repeats * period
    }
    return [
        PeriodicRun(start, length, period)
        for (start, period), length in sorted(lengths.items())
    ]


def _build_keep_mask(n_words: int, runs: list[PeriodicRun]) -> bytearray:
    keep_mask = bytearray(b"\x01") * n_words
    for start, length, period in runs:
        keep_mask[start + period : start + length] = bytes(length - period)
    return keep_mask
