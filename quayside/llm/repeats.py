"""Exact substring deduplication of a corpus, using suffix arrays over text segments.

Column-wise suffix sorting runs on one machine and takes one pass per symbol of the longest string.
Texts are therefore split into short segments, and those that may share a window are sorted together.

Each window selects an *anchor* substring based only on its content, so equal windows have equal
anchors. A *segment* (or piece) is the text covered by consecutive windows with the same anchor, and
each window belongs to exactly one. Spark groups segments by anchor hash, and each task builds the
suffix arrays for its groups. A window is repeated if it shares a full-length prefix with another
suffix. Hashes only group candidates: a collision costs time but cannot change the result.

A segment is subdivided into *strips* by the distance from window start to anchor. All windows in a
strip contain a common *core*, which is longer than the anchor, and equal windows have equal cores.
Skewed groups are regrouped by core. Within a task, cores are dictionary-encoded before sorting,
which eliminates most of the passes.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    build_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_group_offsets,
    build_struct_array,
)
from quayside.llm.batches import map_groups, iter_chunk_slices
from quayside.llm.collection_bwt import open_filesystem, sort_suffixes
from quayside.llm.counting import (
    BLOCK_BYTES,
    TextBlockStore,
    KeyCounts,
    GlobalCountLookup,
    count_keys,
    lookup_global_counts,
)
from quayside.operators.execution import materialize
from quayside.operators.joins import broadcast_if_small

_log = logging.getLogger(__name__)

_MINIMIZER_BYTES = 8
_NUMBER_BYTES = 4
# Windows per strip when sorting, and the factor by which each regrouping reduces the strip width.
_STRIP_WINDOWS = 8
_NARROWING_FACTOR = 12
_COLLECTION_WINDOWS = 1 << 19
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A segment whose anchor begins at ``offset``. It occurs at ``starts`` in a ``block`` of documents
# or parent segments, and represents ``copies`` occurrences in the corpus.
_SEGMENT_SCHEMA = """
    anchor BIGINT, text BINARY, offset BIGINT, copies BIGINT, block BIGINT, starts ARRAY<BIGINT>"""
_RANGES_TYPE = "ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
_REPEATED_RUNS_SCHEMA = f"block BIGINT, starts ARRAY<BIGINT>, runs {_RANGES_TYPE}"
_HAS_RUNS_PREDICATE = "size(runs) > 0"
_RESULT_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, spans {_RANGES_TYPE}, kept BINARY"


def remove_repeats(
    docs: DataFrame,
    window: int = 200,
    *,
    max_group: int = 1024,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``window`` bytes.

    Returns one row per document: ``doc_id``, its UTF-8 length ``n_bytes``, the removed ``spans`` as
    byte ranges ``[start, stop)``, and the ``kept`` bytes, which may split a multibyte character.
    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries.

    Every removal is based on a common prefix in a suffix array. Sorting skips windows that cannot
    affect the result: those with a unique anchor or core, and those fully covered by other repeated
    windows in their segment. Groups of more than ``max_group`` segments, such as those produced by
    a very common passage, are split into smaller groups before sorting.

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a
    separate document regardless of its ID, so duplicate rows have their text removed. Other columns
    are ignored. Texts are searched in full regardless of length. Empty input yields empty output.
    """
    if window < _MINIMIZER_BYTES:
        raise ValueError(f"window must be at least {_MINIMIZER_BYTES} bytes")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    blocks = TextBlockStore(texts, block_bytes)
    segments = materialize(_cut(blocks, window))
    width = window - _anchor_bytes(window) + 1
    runs = _find_repeated_runs(segments, window, width, max_group, block_bytes)
    return blocks.map_with(
        runs,
        lambda _, rows, found: _remove_repeated_spans(rows, found, window),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _Pieces:
    """Text segments, each covering the windows whose start positions are in ``[starts, stops)``."""

    content: bytes
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> "_Pieces":
        data, bounds = get_bytes_and_offsets(texts)
        content = data.tobytes()
        anchor_bytes = _anchor_bytes(window)
        changes, minimizers = _select_minimizers(
            data, window, window - anchor_bytes + 1
        )
        ends = np.maximum(bounds[1:] - window + 1, bounds[:-1])
        splits = np.sort(np.concatenate([changes, bounds, ends]))
        splits = splits[find_group_offsets(splits)[:-1]]
        in_bounds = (
            splits[:-1] < ends[np.searchsorted(bounds, splits[:-1], "right") - 1]
        )
        starts = splits[:-1][in_bounds]
        stops = splits[1:][in_bounds]
        anchors = minimizers[np.searchsorted(changes, starts, "right") - 1]
        hashes = _hash_substrings(content, anchors, anchor_bytes)
        return cls(
            content, starts, stops, anchors, hashes, np.ones(len(starts), np.int64)
        )

    @classmethod
    def strips_of(cls, segments: pa.RecordBatch, window: int, width: int) -> "_Pieces":
        """Split segments into strips of up to ``width`` windows, hashed by core."""
        data, bounds = get_bytes_and_offsets(segments["text"])
        content = data.tobytes()
        anchor_offsets = segments["offset"].to_numpy()
        cores, strip_bounds = _locate_strip_cores(bounds, anchor_offsets, window, width)
        segment_ids = offsets_to_segment_ids(strip_bounds)
        starts = np.maximum(cores - width + 1, bounds[segment_ids])
        stops = np.minimum(cores, bounds[segment_ids + 1] - window) + 1
        anchors = bounds[segment_ids] + anchor_offsets[segment_ids]
        copies = segments["copies"].to_numpy()[segment_ids]
        hashes = _hash_substrings(content, cores, window - width + 1)
        return cls(content, starts, stops, anchors, hashes, copies)


def _anchor_bytes(window: int) -> int:
    return max(window // 3, _MINIMIZER_BYTES)


def _select_minimizers(data: np.ndarray, window: int, n_candidates: int) -> np.ndarray:
    """Return the window starts where the minimizer changes, and the new minimizer positions.

    A window's minimizer is the position with the smallest hash of eight bytes among its first
    ``n_candidates`` positions. Ties go to the leftmost position.
    """
    results = [np.zeros((2, 0), np.int64)]
    last_minimizer = -1
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        n_positions = (
            min(_WINDOWS_PER_BATCH, len(data) - window + 1 - batch_start)
            + n_candidates
            - 1
        )
        minima = (
            np.ndarray(n_positions, "<u8", data, batch_start, strides=(1,))
            * _HASH_MULTIPLIER
        )
        minima = minima >> np.uint64(32) << np.uint64(32) | np.arange(
            n_positions, dtype=np.uint64
        )
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = find_group_offsets(minima)[:-1]
        minimizers = minima[changes].astype(np.uint32).astype(np.int64) + batch_start
        results.append(
            np.stack([changes + batch_start, minimizers])[
                :, minimizers != last_minimizer
            ]
        )
        last_minimizer = minimizers[-1]
    return np.hstack(results)


def _iter_slices(
    content: bytes, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return map(content.__getitem__, map(slice, memoryview(starts), memoryview(stops)))


def _hash_substrings(content: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = map(
        xxhash.xxh3_64_intdigest, _iter_slices(content, starts, starts + length)
    )
    return np.fromiter(hashes, np.uint64, len(starts))


def _locate_strip_cores(
    bounds: np.ndarray, anchor_offsets: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return core positions in the concatenated segments, and each segment's strip bounds."""
    anchors = bounds[:-1] + anchor_offsets
    first_strip = (anchors - bounds[1:] + window) // width
    n_strips = anchor_offsets // width - first_strip + 1
    return np.repeat(anchors, n_strips) - width * concat_ranges(
        first_strip, n_strips
    ), sizes_to_offsets(n_strips)


def _cut(blocks: TextBlockStore, window: int) -> DataFrame:
    """Split documents into segments and keep those whose anchor occurs more than once."""
    return _find_candidate_segments(
        blocks, window, lambda rows: _Pieces.of(rows["text"], window)
    )


def _find_candidate_strips(
    blocks: TextBlockStore, window: int, width: int
) -> DataFrame:
    """Return the strips whose core occurs more than once, using the core as the new anchor."""
    return _find_candidate_segments(
        blocks, window, lambda rows: _Pieces.strips_of(rows, window, width)
    )


def _find_candidate_segments(
    blocks: TextBlockStore, window: int, split_fn: Callable[[pa.RecordBatch], _Pieces]
) -> DataFrame:
    """Return the segments whose hash occurs more than once, deduplicated within each block."""

    def count_hashes(rows: pa.RecordBatch) -> KeyCounts:
        segments = split_fn(rows)
        return count_keys(
            np.append(segments.hashes, segments.hashes[segments.copies > 1])
        )

    def select_candidates(
        block_id: int, rows: pa.RecordBatch, global_counts: GlobalCountLookup
    ) -> pa.Table:
        segments = split_fn(rows)
        candidates = np.flatnonzero(
            lookup_global_counts(segments.hashes, global_counts) > 1
        )
        texts = _iter_slices(
            segments.content,
            segments.starts[candidates],
            segments.stops[candidates] + window - 1,
        )
        id_by_text: dict[bytes, int] = {}
        text_ids = np.fromiter(
            (id_by_text.setdefault(text, len(id_by_text)) for text in texts), np.int64
        )
        candidates = candidates[np.argsort(text_ids, kind="stable")]
        bounds = sizes_to_offsets(np.bincount(text_ids))
        first_indices = candidates[bounds[:-1]]
        return pa.table(
            {
                "anchor": segments.hashes[first_indices].view(np.int64),
                "text": pa.array(list(id_by_text), pa.binary()),
                "offset": segments.anchors[first_indices]
                - segments.starts[first_indices],
                "copies": np.diff(
                    sizes_to_offsets(segments.copies[candidates])[bounds]
                ),
                "block": np.full(len(first_indices), block_id),
                "starts": build_list_array(segments.starts[candidates], bounds),
            }
        )

    return blocks.map_with_totals(count_hashes, select_candidates, _SEGMENT_SCHEMA)


def _find_repeated_runs(
    pieces: DataFrame, window: int, width: int, max_group: int, block_bytes: int
) -> DataFrame:
    """Find ``runs`` of repeated windows in segments of up to ``width`` windows.

    Segments with a hot anchor key are deduplicated, stored in blocks and split into narrower strips,
    which are searched recursively. At the latest, recursion ends when each group has one distinct
    window. Each block then merges its strips' runs into one row per segment. Segments with no
    repeated windows are omitted.
    """

    def merge_strip_runs(_: int, rows: pa.RecordBatch, found: pa.Table) -> pa.Table:
        runs = _group_runs_by_segment(
            *_to_block_ranges(found), get_bytes_and_offsets(rows["text"])[1]
        )
        return pa.table({"text": rows["text"], "runs": runs})

    hot_keys = materialize(
        pieces.groupBy("anchor").count().where(F.col("count") > max_group)
    )
    if hot_keys.isEmpty():
        return _sort_groups(pieces, window)
    hot_keys = broadcast_if_small(hot_keys)
    skewed, non_skewed = (
        pieces.join(hot_keys, "anchor", how) for how in ("left_semi", "left_anti")
    )
    distinct = skewed.groupBy("anchor", "text", "offset").agg(
        F.sum("copies").alias("copies")
    )
    blocks = TextBlockStore(distinct.sortWithinPartitions("anchor"), block_bytes)
    if width == 1:
        strip_runs = _sort_groups(_find_candidate_strips(blocks, window, 1), window)
    else:
        width = -(-width // _NARROWING_FACTOR)
        strips = materialize(_find_candidate_strips(blocks, window, width))
        strip_runs = _find_repeated_runs(strips, window, width, max_group, block_bytes)
    runs_by_text = blocks.map_with(
        strip_runs, merge_strip_runs, f"text BINARY, runs {_RANGES_TYPE}"
    ).where(_HAS_RUNS_PREDICATE)
    return _sort_groups(non_skewed, window).union(
        skewed.join(runs_by_text, "text").select(*strip_runs.columns)
    )


def _sort_groups(pieces: DataFrame, window: int) -> DataFrame:
    """Suffix-sort groups of bounded size and return ``runs`` for segments with repeated windows."""
    checkpoint_dir = _get_checkpoint_dir(pieces.sparkSession)

    def find_runs(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        n_windows = np.diff(get_bytes_and_offsets(batch["text"])[1]) - window + 1
        for chunk in iter_chunk_slices(
            np.add.reduceat(n_windows, group_offsets[:-1]), _COLLECTION_WINDOWS
        ):
            rows = batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            text_ids = rows["text"].dictionary_encode().indices.to_numpy()
            first_indices = np.unique(text_ids, return_index=True)[1]
            is_duplicated = np.bincount(text_ids, rows["copies"].to_numpy()) > 1
            # Keep at most two copies of each string, since a third adds no new common prefixes.
            selected = np.append(first_indices, first_indices[is_duplicated])
            texts = rows["text"].take(selected)
            anchor_offsets = rows["offset"].to_numpy()[selected]
            collection = _Collection.of(
                texts, anchor_offsets, is_duplicated[text_ids[selected]], window
            )
            match_starts = collection.matched_windows(checkpoint_dir)
            runs = _group_runs_by_segment(
                match_starts, match_starts + 1, get_bytes_and_offsets(texts)[1]
            )
            yield rows.select(["block", "starts"]).append_column(
                "runs", runs.take(text_ids)
            )

    return map_groups(pieces, ["anchor"], find_runs, _REPEATED_RUNS_SCHEMA).where(
        _HAS_RUNS_PREDICATE
    )


@dataclass(frozen=True)
class _Collection:
    """Strips encoded as short strings, with each core replaced by its dictionary ID."""

    symbols: np.ndarray
    bounds: np.ndarray
    numbers: np.ndarray  # Position of each string's core ID in ``symbols``
    cores: np.ndarray  # Position of that core in the concatenated segments
    width: int

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        is_duplicated: np.ndarray,
        window: int,
    ) -> "_Collection":
        data, bounds = get_bytes_and_offsets(texts)
        width = min(_STRIP_WINDOWS, window // 2)
        cores, strip_bounds = _locate_strip_cores(bounds, anchor_offsets, window, width)
        core_bytes = window - width + 1
        segment_ids = offsets_to_segment_ids(strip_bounds)
        core_texts = sliding_window_view(data, core_bytes)[cores].ravel()
        core_texts = build_binary_array(
            core_texts, core_bytes * np.arange(len(cores) + 1)
        )
        core_ids = core_texts.dictionary_encode().indices.to_numpy()

        # A segment's first and last strips cover all its bytes. If the segment is duplicated, its
        # inner strips are only needed as matches for the strips of other segments.
        needs_check = ~is_duplicated[segment_ids]
        needs_check[strip_bounds[:-1]] = needs_check[strip_bounds[1:] - 1] = True
        keep_mask = (
            (np.bincount(core_ids, needs_check) > 0) & (np.bincount(core_ids) > 1)
        )[core_ids]
        segment_ids = segment_ids[keep_mask]
        cores = cores[keep_mask]
        core_ids = core_ids[keep_mask]

        n_before = np.minimum(cores - bounds[segment_ids], width - 1)
        n_after = np.minimum(bounds[segment_ids + 1] - cores - core_bytes, width - 1)
        id_starts = len(data) + _NUMBER_BYTES * np.arange(len(cores))
        part_starts = np.column_stack([cores - n_before, id_starts, cores + core_bytes])
        sizes = np.column_stack([n_before, np.full(len(cores), _NUMBER_BYTES), n_after])
        symbols = np.append(data, core_ids.view(np.uint8))[
            concat_ranges(part_starts.ravel(), sizes.ravel())
        ]
        string_bounds = sizes_to_offsets(sizes.sum(1))
        return cls(symbols, string_bounds, string_bounds[:-1] + n_before, cores, width)

    def matched_windows(self, spill_dir: str | None) -> np.ndarray:
        """Return the start positions of repeated windows in the concatenated segments."""
        if not len(self.cores):
            return self.cores
        length = self.width - 1 + _NUMBER_BYTES
        suffixes, lcp = sort_suffixes(self.symbols, self.bounds, length, spill_dir)
        matched = lcp == length
        selected = matched | np.roll(matched, -1)
        suffixes = suffixes[selected]
        group_ids = np.cumsum(~matched[selected])
        string_ids = offsets_to_segment_ids(self.bounds)[suffixes]
        # Raw text can collide with a core ID, so matching suffixes must have the same ID offset.
        id_offsets = self.numbers[string_ids] - suffixes
        is_repeated = pd.Index(group_ids * self.width + id_offsets).duplicated(
            keep=False
        )
        return np.sort((self.cores[string_ids] - id_offsets)[is_repeated])


def _to_block_ranges(found: pa.Table) -> list[np.ndarray]:
    """Return sorted, block-relative run starts and stops for every occurrence of each segment."""
    positions, runs = (found[name].combine_chunks() for name in ("starts", "runs"))
    bounds = sizes_to_offsets(positions.value_lengths().to_numpy())
    segment_ids = offsets_to_segment_ids(
        sizes_to_offsets(runs.value_lengths().to_numpy())
    )
    n_positions = np.diff(bounds)[segment_ids]
    shifts = positions.flatten().to_numpy()[
        concat_ranges(bounds[segment_ids], n_positions)
    ]
    endpoints = (runs.flatten().field(name).to_numpy() for name in ("start", "stop"))
    return [
        np.sort(np.repeat(endpoint, n_positions) + shifts) for endpoint in endpoints
    ]


def _group_runs_by_segment(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Convert sorted ranges in the concatenated segments to a list of maximal runs per segment."""
    starts, stops = _merge_ranges(starts, stops)
    list_bounds = np.searchsorted(starts, bounds)
    shifts = bounds[offsets_to_segment_ids(list_bounds)]
    return build_list_array(
        build_struct_array(start=starts - shifts, stop=stops - shifts), list_bounds
    )


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ranges that are adjacent or overlapping."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def _remove_repeated_spans(
    rows: pa.RecordBatch, repeated_runs: pa.Table, window: int
) -> pa.Table:
    """Remove the bytes covered by any window in ``repeated_runs``."""
    data, bounds = get_bytes_and_offsets(rows["text"])
    starts, stops = _to_block_ranges(repeated_runs)
    stops += window - 1
    # Pad each text by one position so spans from adjacent documents are never merged.
    padded_bounds = bounds + np.arange(len(bounds))
    doc_indices = np.searchsorted(bounds, starts, "right") - 1
    starts, stops = _merge_ranges(starts + doc_indices, stops + doc_indices)
    span_bounds = np.searchsorted(starts, padded_bounds)
    doc_indices = offsets_to_segment_ids(span_bounds)
    spans = build_struct_array(
        start=starts - padded_bounds[doc_indices],
        stop=stops - padded_bounds[doc_indices],
    )
    edges = np.column_stack([starts - doc_indices, stops - doc_indices]).ravel()
    run_lengths = np.diff(edges, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(bounds),
            "spans": build_list_array(spans, span_bounds),
            "kept": build_binary_array(
                data[keep_mask], bounds - sizes_to_offsets(stops - starts)[span_bounds]
            ),
        }
    )


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, or None if it is unset or Arrow cannot open it."""
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    try:
        open_filesystem(checkpoint_dir)
    except (OSError, pa.ArrowException) as error:
        _log.warning(
            "Suffixes are sorted in memory, since %s cannot be used: %s",
            checkpoint_dir,
            error,
        )
        return None
    return checkpoint_dir
