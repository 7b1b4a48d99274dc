"""Vectorized XXH64 hashing for arrays of short values."""

import numpy as np
import pyarrow as pa
import xxhash

from quayside.llm.arrays import get_bytes_and_offsets

# The five XXH64 primes, and the minimum input length at which XXH64 processes data in stripes.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def xxhash64(values: pa.Array) -> np.ndarray:
    """Hash each binary value with seed 0. Only the rare long values are hashed one at a time."""
    data, offsets = get_bytes_and_offsets(values)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)

    hashes = lengths.view(np.uint64) + _P5
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(uint64_view[starts[indices] + offset] * _P2, 31) * _P1
        hashes[indices] = _rotate_left(hashes[indices] ^ lane, 27) * _P1 + _P4
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = uint64_view[starts[indices] + (lengths[indices] & ~7)] & np.uint64(
        0xFFFFFFFF
    )
    hashes[indices] = _rotate_left(hashes[indices] ^ lane * _P1, 23) * _P2 + _P3
    for remaining_bytes in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= remaining_bytes)
        lane = data[offsets[1:][indices] - remaining_bytes].astype(np.uint64)
        hashes[indices] = _rotate_left(hashes[indices] ^ lane * _P5, 11) * _P1
    hashes = (hashes ^ hashes >> np.uint64(33)) * _P2
    hashes = (hashes ^ hashes >> np.uint64(29)) * _P3
    hashes ^= hashes >> np.uint64(32)

    long_indices = np.flatnonzero(lengths >= _STRIPE_BYTES)
    long_values = values.take(long_indices).to_numpy(zero_copy_only=False)
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, long_values), np.uint64
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)
