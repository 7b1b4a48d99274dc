"""Column-wise, external-memory suffix array construction for a collection of short strings.

Implements the BCR algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Each iteration takes one more symbol from
the end of every string and inserts the new suffixes into the Burrows-Wheeler transform (BWT) of all
shorter ones. The BWT and LCP arrays are stored in files that each iteration reads and writes once,
sequentially, one page at a time.
"""

import uuid
from contextlib import closing
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

PAGE_ENTRIES = 1 << 16


def open_filesystem(folder: str) -> fs.FileSystem:
    """Open a filesystem rooted at a Spark-style path on a mounted disk, HDFS or an object store."""
    if not folder.startswith("/"):
        folder = quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    filesystem, path = fs.FileSystem.from_uri(folder)
    return fs.SubTreeFileSystem(path, filesystem)


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    spill_dir: str | None = None,
    page_entries: int = PAGE_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the non-empty strings delimited by ``offsets`` in ``data``.

    Returns the suffix array, as positions in ``data``, and each suffix's LCP with its predecessor,
    capped at ``max_lcp``. Suffixes do not cross string boundaries. Spill files get unique names in
    ``spill_dir`` and are deleted once read; without ``spill_dir`` they are kept in memory.
    """
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    # A string becomes active when the column reaches its end, so all finish in the last iteration.
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "right")
    filesystem = open_filesystem(spill_dir) if spill_dir else None
    with closing(_PartialBwt(filesystem, max_lcp, page_entries)) as bwt:
        scan = _ScanState(0, bwt.prefix_type)
        for column in range(lengths[0], -1, -1):
            n_active = active_counts[column]
            # Empty suffixes sort first, in the order their strings became active.
            positions = np.concatenate(
                [n_active + scan.ranks(), np.arange(scan.n_strings, n_active)]
            )
            scan = bwt.insert(positions, data[starts[:n_active] + column - 1], scan)
        symbols, lcp = bwt.read()
    suffix_array = _recover_suffix_array(symbols, positions, starts, lengths)
    return suffix_array[len(starts) :], lcp[len(starts) :]


class _ScanState:
    """State from one BWT scan, used to extend each string's latest suffix by its preceding symbol.

    Tracks each extended suffix's rank and its LCP with its predecessor (``before``) and successor
    (``after``). These are derived from the nearest entries with the same symbol, so only the last
    entry per symbol is carried across pages, with the minimum LCP since the previous carried entry.
    """

    def __init__(self, n_strings: int, lcp_dtype: np.dtype) -> None:
        self.n_strings = n_strings
        self.before, self.after, self._ranks, self._leading = np.zeros(
            (4, n_strings), np.int64
        )
        self._n_passed = np.zeros(256, np.int64)
        self._symbols = np.zeros(0, np.uint8)
        self._prefixes = np.zeros(0, lcp_dtype)
        self._places, self._strings = np.zeros((2, 0), np.int64)

    def read_page(
        self,
        symbols: np.ndarray,
        lcp: np.ndarray,
        positions: np.ndarray,
        string_ids: np.ndarray,
    ) -> None:
        """Scan a page that has the latest suffixes of ``string_ids`` at ascending ``positions``."""
        positions = np.concatenate([self._places, positions + len(self._symbols)])
        string_ids = np.concatenate([self._strings, string_ids])
        symbols = np.concatenate([self._symbols, symbols])
        # Append a padding entry so that a reduceat range can end after the last real entry.
        lcp = np.concatenate([self._prefixes, lcp, lcp[:1]])

        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), sorter=order
        )
        bucket_ends = np.append(bucket_starts[1:], len(symbols))
        is_latest = np.zeros(len(symbols), bool)
        is_latest[positions] = True
        ranks = np.flatnonzero(is_latest.take(order))
        ranks = ranks[np.argsort(order[ranks])]

        leading_symbols = symbols[positions]
        self._leading[string_ids] = leading_symbols
        self._ranks[string_ids] = (
            self._n_passed[leading_symbols] + ranks - bucket_starts[leading_symbols]
        )
        has_neighbor = ranks > bucket_starts[leading_symbols]
        self.before[string_ids[has_neighbor]] = _compute_extended_lcp(
            lcp, order[ranks[has_neighbor] - 1], positions[has_neighbor]
        )
        has_neighbor = ranks + 1 < bucket_ends[leading_symbols]
        self.after[string_ids[has_neighbor]] = _compute_extended_lcp(
            lcp, positions[has_neighbor], order[ranks[has_neighbor] + 1]
        )

        last_positions = np.sort(order[bucket_ends[bucket_ends > bucket_starts] - 1])
        self._n_passed += np.maximum(bucket_ends - bucket_starts - 1, 0)
        self._symbols = symbols[last_positions]
        self._prefixes = np.minimum.reduceat(lcp, np.append(0, last_positions + 1))[:-1]
        self._places, self._strings = (
            np.searchsorted(last_positions, positions[~has_neighbor]),
            string_ids[~has_neighbor],
        )

    def ranks(self) -> np.ndarray:
        """Return each extended suffix's rank among non-empty suffixes. Call after the last page."""
        counts = self._n_passed + np.bincount(self._symbols, minlength=256)
        return (np.cumsum(counts) - counts)[self._leading] + self._ranks


class _SpillFile:
    """A write-once, read-once temporary file. It never seeks, so it works on any filesystem."""

    def __init__(self, filesystem: fs.FileSystem | None) -> None:
        self._storage = filesystem
        self._name = f"transform-{uuid.uuid4().hex}"
        self.stream = (
            filesystem.open_output_stream(self._name)
            if filesystem
            else pa.BufferOutputStream()
        )

    def rewind(self) -> None:
        """Close the output stream and reopen the file for reading from the start."""
        self.stream.close()
        if self._storage:
            self.stream = self._storage.open_input_stream(self._name)
        else:
            self.stream = pa.BufferReader(self.stream.getvalue())

    def discard(self) -> None:
        """Close and delete the file."""
        self.stream.close()
        if self._storage:
            self._storage.delete_file(self._name)


class _PartialBwt:
    """The BWT (preceding symbols) and LCP array of the suffixes sorted so far."""

    def __init__(
        self, filesystem: fs.FileSystem | None, max_lcp: int, page_entries: int
    ) -> None:
        self.prefix_type = np.min_scalar_type(max_lcp)
        self._types = [np.dtype(np.uint8), self.prefix_type]
        self._storage = filesystem
        self._current: list[_SpillFile] = []
        self._next: list[_SpillFile] = []
        self._max_prefix = max_lcp
        self._page_entries = page_entries
        self._size = 0

    def insert(
        self, positions: np.ndarray, symbols: np.ndarray, prev_scan: _ScanState
    ) -> _ScanState:
        """Rewrite the spill files with one new suffix per string, scanning in the same pass."""
        string_ids = np.argsort(positions)
        neighbor_lcp = np.zeros((2, len(positions)), self.prefix_type)
        neighbor_lcp[:, : prev_scan.n_strings] = np.minimum(
            [prev_scan.before, prev_scan.after], self._max_prefix
        )
        positions, symbols, (lcp_before, lcp_after) = (
            positions[string_ids],
            symbols[string_ids],
            neighbor_lcp[:, string_ids],
        )
        self._size += len(positions)
        scan = _ScanState(len(positions), self.prefix_type)
        self._next.extend(_SpillFile(self._storage) for _ in self._types)
        for start in range(0, self._size, self._page_entries):
            stop = min(start + self._page_entries, self._size)
            inserted = slice(*np.searchsorted(positions, [start, stop]))
            predecessors = slice(*np.searchsorted(positions, [start - 1, stop - 1]))
            gaps = positions[inserted] - start
            page_symbols, page_lcp = page = self._read_around(gaps, stop - start)
            page_symbols[gaps], page_lcp[gaps] = symbols[inserted], lcp_before[inserted]
            page_lcp[positions[predecessors] + 1 - start] = lcp_after[predecessors]
            for spill_file, entries in zip(self._next, page):
                spill_file.stream.write(entries)
            scan.read_page(page_symbols, page_lcp, gaps, string_ids[inserted])
        self._current, self._next = self._next, self._current
        while self._next:
            self._next.pop().discard()
        for spill_file in self._current:
            spill_file.rewind()
        return scan

    def close(self) -> None:
        """Delete any remaining spill files."""
        for spill_file in self._current + self._next:
            spill_file.discard()

    def read(self) -> list[np.ndarray]:
        """Read the full BWT and LCP arrays."""
        return self._read_around(np.zeros(0, np.int64), self._size)

    def _read_around(self, gaps: np.ndarray, size: int) -> list[np.ndarray]:
        is_existing = np.ones(size, bool)
        is_existing[gaps] = False
        page = [np.empty(size, dtype) for dtype in self._types]
        for spill_file, entries in zip(self._current, page):
            buffer = spill_file.stream.read((size - len(gaps)) * entries.itemsize)
            entries[is_existing] = np.frombuffer(buffer, entries.dtype)
        return page


def _compute_extended_lcp(
    lcp: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return one plus the LCP of the suffixes at each pair of low and high positions."""
    # Ordering the ranges right to left makes the reduceat segments between them empty and free.
    range_bounds = np.column_stack([lows, highs])[::-1].ravel() + 1
    return np.minimum.reduceat(lcp, range_bounds)[::2][::-1].astype(np.int64) + 1


def _recover_suffix_array(
    symbols: np.ndarray,
    full_string_positions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Recover the suffix array by following the LF mapping from each string's empty suffix."""
    with_sentinels = symbols.astype(np.uint16)
    with_sentinels[full_string_positions] = 256
    lf_mapping = np.empty(len(symbols), np.int64)
    lf_mapping[np.argsort(with_sentinels, kind="stable")] = np.arange(
        len(symbols)
    ) + len(starts)
    suffix_array = np.empty(len(symbols), np.int64)
    positions = np.arange(len(starts))
    for length in range(1, lengths[0] + 1):
        positions = lf_mapping[positions[: np.count_nonzero(lengths >= length)]]
        suffix_array[positions] = (starts + lengths)[: len(positions)] - length
    return suffix_array
