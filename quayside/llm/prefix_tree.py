"""Jaccard similarity join of two bounded lists of sorted sets in one prefix tree traversal."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from quayside.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_group_offsets,
)

# Probes are processed in batches whose bitmaps hold at most this many 64-bit cells.
_BITMAP_CELLS = 1 << 22


class PrefixTree:
    """A path-compressed trie over sets of token ids in ascending order.

    A set may omit tokens that are unique to it, but ``sizes`` still counts them. Sets are stored in
    lexicographic order, so a node is an index range plus the depth at which its edge starts.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        sort_keys = [tokens.astype(">u4").tobytes() for tokens in sets]
        self.order = np.array(sorted(range(len(sets)), key=sort_keys.__getitem__))
        self._sets = [sets[index] for index in self.order]
        self._sizes = sizes[self.order]
        self._lengths = np.array([len(tokens) for tokens in self._sets])
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._sets)], int
        )

    def join(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        first_token_mask: np.ndarray,
        self_join: bool = False,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield stored set indices, each with the indices of probes that meet ``threshold``.

        A pair is emitted only if its first common token is flagged in ``first_token_mask``. If the
        probes are the stored sets, set ``self_join`` to emit each pair once.
        """
        ranks = (
            np.argsort(self.order)
            if self_join
            else np.full(len(probes), len(self.order))
        )
        batch_size = max(_BITMAP_CELLS * 64 // len(first_token_mask), 1)
        for start in range(0, len(probes), batch_size):
            batch_slice = slice(start, start + batch_size)
            batch = _Probes(probes[batch_slice], sizes[batch_slice], first_token_mask)
            for set_index, matches in self._walk(batch, ranks[batch_slice], threshold):
                yield set_index, matches + start

    def _walk(
        self, probes: "_Probes", ranks: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse with all probes at once, computing each edge's overlap once for its subtree.

        A probe's overlap can grow by at most the smaller of its own remaining token count and that
        of the subtree's longest set. The probe is pruned if this upper bound falls short of the
        overlap required for the subtree's smallest set.
        """
        numerator, denominator = threshold.as_integer_ratio()
        all_probes = np.arange(len(ranks))
        stack = [(0, len(self._sets), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, depth, active, overlaps = stack.pop()
            is_leaf = high - low == 1
            end = self._lengths[low] if is_leaf else self._forks[low : high - 1].min()
            has_higher_rank = ranks[active] > low
            active, overlaps = active[has_higher_rank], overlaps[has_higher_rank]
            remaining = self._lengths[low:high].max() - end
            if end > depth and len(active):
                edge = self._sets[low][depth:end]
                active, overlaps = probes.cross(edge, active, overlaps)
                if remaining:
                    remaining = np.minimum(
                        remaining, probes.count_after(edge[-1], active)
                    )
            scaled_min_overlap = numerator * (
                self._sizes[low:high].min() + probes.sizes[active]
            )
            can_match = (overlaps + remaining) * (
                numerator + denominator
            ) >= scaled_min_overlap
            active, overlaps = active[can_match], overlaps[can_match]
            if not len(active):
                continue
            if is_leaf:
                yield self.order[low], active
                continue
            splits = low + 1 + np.flatnonzero(self._forks[low : high - 1] == end)
            children = pairwise([low, *splits.tolist(), high])
            stack += [(*child, end, active, overlaps) for child in children]


class _Probes:
    """Probe sets stored as bitmaps, to intersect an edge with all of them 64 tokens at a time."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        first_token_mask: np.ndarray,
    ) -> None:
        self.sizes = sizes
        self._width = -(-len(first_token_mask) // 64) * 64
        self._bounds = sizes_to_offsets([len(tokens) for tokens in sets])
        self._members = offsets_to_segment_ids(
            self._bounds
        ) * self._width + np.concatenate(sets)
        self._bits = _build_bitmap(self._members, len(sets) * self._width).reshape(
            len(sets), -1
        )
        self._may_lead = _build_bitmap(np.flatnonzero(first_token_mask), self._width)

    def cross(
        self, edge: np.ndarray, active: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update overlaps for an edge and drop probes whose first common token is not allowed."""
        cells, masks = _build_sparse_bitmap(edge)
        intersection = self._bits[active[:, None], cells] & masks
        edge_overlaps = np.bitwise_count(intersection).sum(1, dtype=np.int64)
        newly_overlapping = np.flatnonzero((overlaps == 0) & (edge_overlaps > 0))
        first_cells = (intersection[newly_overlapping] != 0).argmax(1)
        first_bits = intersection[newly_overlapping, first_cells]
        keep_mask = np.ones(len(active), bool)
        keep_mask[newly_overlapping] = (
            first_bits & -first_bits & self._may_lead[cells[first_cells]]
        )
        return active[keep_mask], (overlaps + edge_overlaps)[keep_mask]

    def count_after(self, token: int, active: np.ndarray) -> np.ndarray:
        """Count the tokens greater than ``token`` in each active probe."""
        suffix_starts = np.searchsorted(
            self._members, active * self._width + token, "right"
        )
        return self._bounds[active + 1] - suffix_starts


def _build_sparse_bitmap(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cell_starts = find_group_offsets(tokens >> 6)[:-1]
    bits = np.uint64(1) << (tokens & 63).astype(np.uint64)
    return tokens[cell_starts] >> 6, np.bitwise_or.reduceat(bits, cell_starts)


def _build_bitmap(tokens: np.ndarray, n_bits: int) -> np.ndarray:
    bitmap = np.zeros(n_bits // 64, np.uint64)
    cells, masks = _build_sparse_bitmap(tokens)
    bitmap[cells] = masks
    return bitmap


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
