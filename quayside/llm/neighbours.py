"""Nearest-neighbour lists, refined by pairwise comparison within bounded groups of vectors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    mix64,
    offsets_to_segment_ids,
    find_group_offsets,
)

NEIGHBOUR_LIST_SCHEMA = "node BIGINT, neighbours ARRAY<BIGINT>, cosines ARRAY<DOUBLE>"
GRAPH_SCHEMA = (
    f"{NEIGHBOUR_LIST_SCHEMA}, n_links BIGINT, floor DOUBLE, pivots ARRAY<BIGINT>"
)

_PAIRS_PER_BATCH = 1 << 19


def normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as zero-padded, L2-normalised float64 rows, and their dimensions."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


@dataclass(frozen=True)
class NeighbourListPolicy:
    """Keeps the ``size`` nearest known neighbours; those at or above ``threshold`` are links.

    When links fill a list, its capacity doubles until there is spare room, so no link is evicted.
    """

    threshold: float
    size: int
    n_pivots: int

    def compare(
        self, members: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each member's candidate neighbours in its group that exceed its similarity ``floor``.

        Pairs with the same ``side`` or ``cluster`` are excluded.
        """
        unit_vectors, dimensions = normalize_vectors(members["vector"])
        nodes, sides, clusters, floors = (
            members[name].to_numpy() for name in ("node", "side", "cluster", "floor")
        )
        group_sizes = np.diff(offsets)
        for group_size in np.unique(group_sizes[group_sizes > 1]).tolist():
            groups = offsets[:-1][group_sizes == group_size, None] + np.arange(
                group_size
            )
            groups_per_batch = max(_PAIRS_PER_BATCH // group_size**2, 1)
            for rows in np.split(
                groups, range(groups_per_batch, len(groups), groups_per_batch)
            ):
                left, right = rows[:, :, None], rows[:, None, :]
                cosines = unit_vectors[rows] @ unit_vectors[rows].transpose(0, 2, 1)
                is_excluded = (sides[left] == sides[right]) | (
                    dimensions[left] != dimensions[right]
                )
                cosines[is_excluded | (clusters[left] == clusters[right])] = -np.inf
                top_k_cutoff = np.sort(cosines, 2)[
                    :, :, max(group_size - self.size, 0), None
                ]
                improves_list = (cosines >= top_k_cutoff) & (cosines > floors[left])
                group_idx, node_idx, neighbour_idx = selected = np.nonzero(
                    improves_list | (cosines >= self.threshold)
                )
                yield _build_neighbour_lists(
                    nodes[rows[group_idx, node_idx]],
                    nodes[rows[group_idx, neighbour_idx]],
                    cosines[selected],
                )

    def merge(self, neighbour_lists: pa.RecordBatch, seed: int) -> pa.RecordBatch:
        """Merge each node's neighbour lists and sample the ``pivots`` for its next join.

        Links are sampled first, using a hash that is consistent across nodes. Members of a dense
        cluster therefore select the same few pivots and are grouped together in the join.
        """
        nodes = np.repeat(
            neighbour_lists["node"].to_numpy(),
            neighbour_lists["neighbours"].value_lengths().to_numpy(),
        )
        neighbours, cosines = (
            neighbour_lists[name].flatten().to_numpy()
            for name in ("neighbours", "cosines")
        )
        order = np.lexsort((neighbours, nodes))
        order = order[find_group_offsets(nodes[order], neighbours[order])[:-1]]
        order = order[np.lexsort((-cosines[order], nodes[order]))]
        offsets = find_group_offsets(nodes[order])
        list_ids = offsets_to_segment_ids(offsets)
        n_links = np.bincount(
            list_ids[cosines[order] >= self.threshold], minlength=len(offsets) - 1
        )
        capacities = self.size << np.frexp(n_links // self.size)[1]
        order = order[np.arange(len(order)) - offsets[list_ids] < capacities[list_ids]]
        nodes = nodes[order]
        neighbours = neighbours[order]
        cosines = cosines[order]

        offsets = find_group_offsets(nodes)
        sampling_keys = mix64(
            mix64(neighbours.view(np.uint64)) + np.uint64(seed % 2**64)
        )
        pivot_candidates = neighbours[
            np.lexsort((sampling_keys, cosines < self.threshold, nodes))
        ]
        is_pivot = (
            np.arange(len(nodes)) - offsets[offsets_to_segment_ids(offsets)]
            < self.n_pivots
        )
        return _build_neighbour_lists(
            nodes,
            neighbours,
            cosines,
            n_links=n_links,
            floor=np.where(
                np.diff(offsets) == capacities, cosines[offsets[1:] - 1], -1.0
            ),
            pivots=build_list_array(
                pivot_candidates[is_pivot], sizes_to_offsets(is_pivot)[offsets]
            ),
        )


def _build_neighbour_lists(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    cosines: np.ndarray,
    **extra_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    offsets = find_group_offsets(nodes)
    list_columns = {
        "neighbours": build_list_array(neighbours, offsets),
        "cosines": build_list_array(cosines, offsets),
    }
    return pa.record_batch(
        {"node": nodes[offsets[:-1]], **list_columns, **extra_columns}
    )
