"""Extract n-grams from a batch of texts and intern them in a NumPy open-addressing hash table."""

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import build_binary_array, get_bytes_and_offsets, concat_ranges
from quayside.llm.hashing import xxhash64

_WORD_BYTE_MASK = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
_EMPTY_SLOT = -1


@dataclass(frozen=True)
class NgramTable:
    """Hash table with one slot per distinct n-gram in a batch, plus each occurrence's slot index."""

    slots: np.ndarray  # per occurrence: slot index
    buckets: np.ndarray  # per slot: CRC-32 of its n-gram, modulo the number of buckets
    counts: np.ndarray  # per slot: occurrence count, or 0 if the slot is empty


def extract_word_ngrams(texts: pa.Array, max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return all space-joined n-grams of 1 to ``max_words`` words, and their counts per text.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    N-grams are ordered by length, then by text. Counts have a row per length and a column per text.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    lowercase_bytes = data.tobytes().lower()
    is_word_byte = np.frombuffer(lowercase_bytes.translate(_WORD_BYTE_MASK), bool)
    follows_word_byte = np.concatenate([[False], is_word_byte])
    follows_word_byte[text_offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = np.frombuffer(lowercase_bytes, np.uint8)[is_word_byte]
    words = build_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    text_word_offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)

    counts = np.maximum(np.diff(text_word_offsets) - np.arange(max_words)[:, None], 0)
    ngrams = [words]
    for length in range(2, max_words + 1):
        ngram_starts = concat_ranges(text_word_offsets[:-1], counts[length - 1])
        parts = [words.take(ngram_starts + shift) for shift in range(length)]
        ngrams.append(pc.binary_join_element_wise(*parts, b" "))
    return pa.concat_arrays(ngrams), counts


def intern_ngrams(
    ngrams: pa.Array,
    n_buckets: int,
    hash_fn: Callable[[pa.Array], np.ndarray] = xxhash64,
) -> NgramTable:
    """Assign equal n-grams the same slot, using linear probing with a load factor of at most 0.5.

    Probing is vectorised over all occurrences. When several reach an empty slot, one claims it. The
    others share a slot only if both hash and bytes match, so hash collisions never merge n-grams.
    """
    hashes = hash_fn(ngrams)
    capacity = 2 << len(ngrams).bit_length()
    slot_hashes = np.zeros(capacity, np.uint64)
    slot_ngram_indices = np.full(capacity, _EMPTY_SLOT, np.int32)
    slots = hashes.view(np.int64) & (capacity - 1)
    pending = np.arange(len(ngrams))
    while len(pending):
        probed_slots = slots[pending]
        to_insert = pending[slot_ngram_indices[probed_slots] == _EMPTY_SLOT]
        slot_ngram_indices[slots[to_insert]] = to_insert
        stored_indices = slot_ngram_indices[probed_slots]
        is_resolved = stored_indices == pending
        slot_hashes[probed_slots[is_resolved]] = hashes[pending[is_resolved]]
        hash_matches = np.flatnonzero(
            ~is_resolved & (slot_hashes[probed_slots] == hashes[pending])
        )
        same_bytes = pc.equal(
            ngrams.take(pending[hash_matches]),
            ngrams.take(stored_indices[hash_matches]),
        )
        is_resolved[hash_matches] = same_bytes.to_numpy(zero_copy_only=False)
        pending = pending[~is_resolved]
        slots[pending] = (slots[pending] + 1) & (capacity - 1)

    occupied_slots = np.flatnonzero(slot_ngram_indices != _EMPTY_SLOT)
    buckets = np.zeros(capacity, np.int64)
    unique_ngrams = ngrams.take(slot_ngram_indices[occupied_slots]).to_numpy(
        zero_copy_only=False
    )
    buckets[occupied_slots] = (
        np.fromiter(map(zlib.crc32, unique_ngrams), np.int64, len(occupied_slots))
        % n_buckets
    )
    return NgramTable(slots, buckets, np.bincount(slots, minlength=capacity))
