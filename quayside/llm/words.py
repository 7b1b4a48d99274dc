"""Tokenize a batch of texts into hashed words without allocating a Python object per word."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)

_ASCII_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_ASCII_LETTERS_AND_DIGITS = bytes(bytes([byte]).isalnum() for byte in range(256))
_NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Unicode blocks of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
)
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a tokenized batch of texts, in reading order."""

    data: np.ndarray  # concatenated bytes of the lowercased texts
    text_bounds: np.ndarray  # byte offsets of each text in ``data``
    starts: np.ndarray  # byte offsets of each word in ``data``
    ends: np.ndarray
    bounds: (
        np.ndarray
    )  # offsets of each text's words in ``starts``, ``ends`` and ``hashes``
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram within each text."""
        return self.patterns(range(n))

    def patterns(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``ngrams``, for skip-grams at ``offsets`` ascending from 0. Gaps are not hashed."""
        first_words = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - offsets[-1], 0)
        )
        rolling_hashes = self.hashes.copy()
        for shift in offsets[1:]:
            rolling_hashes *= _HASH_STEP
            rolling_hashes[:-shift] += self.hashes[shift:]
        return first_words, mix64(rolling_hashes[first_words])

    def forms(self, stem_bytes: Sequence[int]) -> np.ndarray:
        """Return one row of full-word hashes, followed by one row of stem hashes per stem length.

        A stem never hashes the same as a full word, even if their spelling is identical.
        """
        stem_hashes = [
            ~hash_ranges(
                self.data, self.starts, np.minimum(self.starts + length, self.ends)
            )
            for length in stem_bytes
        ]
        return np.stack([self.hashes, *stem_hashes]).view(np.int64)

    def sequence_hashes(self, texts: np.ndarray) -> np.ndarray:
        """Hash the word sequence of each text indexed by ``texts``. Each must contain a word."""
        counts = self.counts[texts]
        positions = concat_ranges(np.zeros_like(counts), counts).astype(np.uint64)
        terms = mix64(
            self.hashes[concat_ranges(self.bounds[texts], counts)] + positions
        )
        return mix64(np.add.reduceat(terms, sizes_to_offsets(counts)[:-1]))

    def divided(self, split_offsets: np.ndarray) -> "Words":
        """Split words at the given byte offsets into ``data``, which must fall inside words."""
        starts, ends = (
            np.sort(np.append(offsets, split_offsets))
            for offsets in (self.starts, self.ends)
        )
        bounds = np.searchsorted(starts, self.text_bounds)
        hashes = hash_ranges(self.data, starts, ends)
        return Words(self.data, self.text_bounds, starts, ends, bounds, hashes)

    def character_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> np.ndarray:
        """Convert word spans to zero-based start and end character offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        text_ids = np.searchsorted(self.bounds, first_words, "right") - 1
        offsets = np.stack(
            [
                self.text_bounds[text_ids],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        offsets -= np.searchsorted(continuation_offsets, offsets)
        return offsets[1:] - offsets[0]


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    data, text_bounds = get_bytes_and_offsets(texts)
    lowercased = data.tobytes().lower()
    word_mask = np.frombuffer(lowercased.translate(_NON_WHITESPACE_MASK), bool)
    return _split_words(np.frombuffer(lowercased, np.uint8), text_bounds, word_mask)


def tokenize_words(
    texts: pa.Array, digits: bool = True, cut_unspaced: bool = False
) -> Words:
    """Split texts into lowercased runs of Unicode letters, marks and, optionally, digits.

    With ``cut_unspaced``, scripts written without spaces produce one word per character.
    """
    data, text_bounds = get_bytes_and_offsets(pc.utf8_lower(texts))
    ascii_table = _ASCII_LETTERS_AND_DIGITS if digits else _ASCII_LETTERS
    word_mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    char_starts, widths, code_points = _decode_multibyte_characters(data)
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    word_categories = "LMN" if digits else "LM"
    category_matches = [
        unicodedata.category(chr(code_point))[0] in word_categories
        for code_point in unique_code_points.tolist()
    ]
    is_word_char = np.array(category_matches, bool)[inverse]
    word_mask[concat_ranges(char_starts[is_word_char], widths[is_word_char])] = True
    is_unspaced = (
        np.searchsorted(np.ravel(_UNSPACED_SCRIPT_RANGES), unique_code_points, "right")
        % 2
        == 1
    )
    split_mask = (is_unspaced & cut_unspaced)[inverse]
    return _split_words(
        data,
        text_bounds,
        word_mask,
        np.append(
            char_starts[split_mask], char_starts[split_mask] + widths[split_mask]
        ),
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_ranges] - 1) // 8
    block_indices = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
    block_offsets = np.repeat(starts[long_ranges], n_extra_blocks) + 8 * block_indices
    extra_blocks = (
        blocks[block_offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_ranges], n_extra_blocks) - block_offsets, 8)
        ]
    )
    terms = mix64(extra_blocks + block_indices.astype(np.uint64) * _HASH_STEP)
    hashes[long_ranges] += np.add.reduceat(terms, sizes_to_offsets(n_extra_blocks)[:-1])
    return mix64(hashes)


def _split_words(
    data: np.ndarray,
    text_bounds: np.ndarray,
    word_mask: np.ndarray,
    split_offsets: np.ndarray | int = 0,
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bounds] = continues_word[split_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    bounds = np.searchsorted(starts, text_bounds)
    return Words(
        data, text_bounds, starts, ends, bounds, hash_ranges(data, starts, ends)
    )


def _decode_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and code point of each non-ASCII UTF-8 character."""
    char_starts = np.flatnonzero(data >= 0xC0)
    lead_bytes = data[char_starts].astype(np.int64)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & (0x7F >> widths)
    for byte_index in (1, 2, 3):
        has_byte = widths > byte_index
        code_points[has_byte] = (
            code_points[has_byte] << 6 | data[char_starts[has_byte] + byte_index] & 0x3F
        )
    return char_starts, widths, code_points
