"""Small NumPy and Arrow idioms for the work inside a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, by the finaliser of SplitMix64."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, which in this form cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element of the runs between ``bounds``, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start`` to ``start + size``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of consecutive rows that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the bounds of each value. Null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The elements of ``data`` between consecutive ``bounds``, as one binary value each."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The ``values`` between consecutive ``bounds``, as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Columns of one length as an array of structs."""
    return pa.record_batch(fields).to_struct_array()
