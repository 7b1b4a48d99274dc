"""Language identification using unigram subword models, marginalised over all segmentations.

Each language assigns a probability to every piece (subword token) in a fixed byte-level
vocabulary. A word's likelihood is the sum over all its segmentations, computed by the forward
algorithm on the word's lattice. Pieces do not span words, so a text's likelihood is the product of
its word likelihoods.

The likelihood also factorises within a word at any position that no piece spans, so very long words
are split at such positions. Splitting is only approximate where there is no such position, e.g. one
letter repeated a thousand times: segmentations with a piece spanning the split are then omitted.
"""

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    build_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_group_offsets,
    build_struct_array,
)
from quayside.llm.batches import (
    map_texts,
    iter_chunk_slices,
    valid_utf8_text,
    with_text_fields,
)
from quayside.llm.words import Words, tokenize_words
from quayside.operators.execution import materialize, repartition_by_keys

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_LANGUAGES = 500

# Words are deduplicated per chunk, so larger chunks need fewer word lattices overall.
_TEXT_CHUNK_BYTES = 4 << 20
# The forward pass takes one step per byte, so longer words are scored in parts of about this size.
_WORD_PART_BYTES = 1020
# Number of positions to search for a split point that no piece spans.
_SPLIT_CANDIDATES = 128
# Size budget per lattice: total word bytes times the number of languages scored.
_LATTICE_CELLS = 1 << 19


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice containing every vocabulary match in a batch of words.

    A word of ``n`` bytes has ``n + 1`` consecutive nodes, and each edge is one piece.
    """

    bounds: np.ndarray  # node offsets for each word
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each node's forward log-probability for each row of piece log-probabilities.

        Vectorised across words, one byte position at a time. Sums are scaled by the previous
        node's value to avoid floating-point underflow on long words.
        """
        depths = (
            np.arange(self.bounds[-1])
            - self.bounds[offsets_to_segment_ids(self.bounds)]
        )
        order = np.argsort(depths[self.targets] << 32 | self.targets)
        sources = self.sources[order]
        targets = self.targets[order]
        pieces = self.pieces[order]
        log_alpha = np.zeros((len(log_probs), self.bounds[-1]))
        for start, stop in pairwise(find_group_offsets(depths[targets]).tolist()):
            step = slice(start, stop)
            group_starts = find_group_offsets(targets[step])[:-1]
            log_scale = log_alpha.take(targets[step] - 1, 1)
            terms = (
                log_alpha.take(sources[step], 1)
                + log_probs.take(pieces[step], 1)
                - log_scale
            )
            log_sums = np.log(np.add.reduceat(np.exp(terms), group_starts, 1))
            log_alpha[:, targets[step][group_starts]] = log_sums + log_scale.take(
                group_starts, 1
            )
        return log_alpha

    def crossed(self) -> np.ndarray:
        """Return a mask of the nodes that lie strictly inside at least one piece."""
        span_starts = np.bincount(self.sources + 1, minlength=self.bounds[-1])
        return (
            np.cumsum(
                span_starts - np.bincount(self.targets, minlength=self.bounds[-1])
            )
            > 0
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each row of piece log-probabilities."""
        return self.forward(log_probs)[:, self.bounds[1:] - 1]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute expected piece counts for one language, given per-word ``weights``."""
        last_node = self.bounds[-1] - 1
        reversed_lattice = Lattice(
            last_node + 1 - self.bounds[::-1],
            last_node - self.targets,
            last_node - self.sources,
            self.pieces,
        )
        (log_alpha,), (log_beta,) = self.forward(
            log_probs[None]
        ), reversed_lattice.forward(log_probs[None])
        word_ids = offsets_to_segment_ids(self.bounds)[self.sources]
        edge_log_probs = (
            log_alpha[self.sources]
            + log_probs[self.pieces]
            + log_beta[last_node - self.targets]
        )
        posteriors = np.exp(edge_log_probs - log_alpha[self.bounds[1:] - 1][word_ids])
        return np.bincount(self.pieces, posteriors * weights[word_ids], len(log_probs))


class Vocabulary:
    """A fixed subword vocabulary stored as a trie. Missing single-byte pieces are appended."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        pieces = list(
            dict.fromkeys([*filter(None, pieces), *(bytes([b]) for b in range(256))])
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.longest = max(map(len, pieces))
        self._steps = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file, by default the multilingual one in ``TOKENIZER_DIR``."""
        path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in path.read_bytes().splitlines()
            ]
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice with a vectorised trie traversal from every byte of every word."""
        data, offsets = get_bytes_and_offsets(words)
        word_ids = offsets_to_segment_ids(offsets)
        remaining_bytes = offsets[1:][word_ids] - np.arange(len(data))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            length = len(edges)
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            pieces = self._piece_at[nodes]
            sources = (starts + word_ids[starts])[pieces >= 0]
            edges.append(np.stack([sources, sources + length, pieces[pieces >= 0]]))
            is_active = (nodes > 0) & (remaining_bytes[starts] > length)
            starts = starts[is_active]
            nodes = nodes[is_active]
        return Lattice(offsets + np.arange(len(offsets)), *np.hstack(edges))

    def cuts(self, words: Words) -> np.ndarray:
        """Find long-word split points: the first position no piece spans after each part length."""
        probe_bytes = _SPLIT_CANDIDATES + 2 * self.longest
        step = max(_WORD_PART_BYTES, probe_bytes)
        long_word_ids = np.flatnonzero(words.ends - words.starts >= step + probe_bytes)
        n_splits = (
            words.ends[long_word_ids] - words.starts[long_word_ids] - probe_bytes
        ) // step
        search_starts = np.repeat(
            words.starts[long_word_ids], n_splits
        ) + step * concat_ranges(np.ones_like(long_word_ids), n_splits)
        sizes = np.full(len(search_starts), probe_bytes)
        probes = build_binary_array(
            words.data[concat_ranges(search_starts - self.longest, sizes)],
            sizes_to_offsets(sizes),
        )
        is_spanned = self.lattice(probes).crossed().reshape(-1, probe_bytes + 1)
        return search_starts + is_spanned[
            :, self.longest : self.longest + _SPLIT_CANDIDATES
        ].argmin(1)


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models with one log prior and one row of piece log-probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def train_language_models(
    docs: DataFrame, vocabulary: Vocabulary, n_rounds: int = 3, smoothing: float = 0.01
) -> LanguageModels:
    """Train a unigram model per ``lang`` by expectation maximisation over its distinct words.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly over the
    vocabulary. Rows with a null ``lang`` are skipped, and duplicate rows are all counted. Only the
    expected counts are collected to the driver: at most one per piece for each of up to
    ``MAX_LANGUAGES`` languages.
    """
    labelled_docs = docs.where("lang IS NOT NULL").select("lang", valid_utf8_text())
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    log_probs = np.full(
        (len(languages), vocabulary.size), -np.log(vocabulary.size), np.float32
    )
    word_counts = _count_words(labelled_docs, languages, vocabulary)
    for _ in range(n_rounds):
        counts = _compute_expected_counts(word_counts, vocabulary, log_probs)
        probs = counts / np.maximum(counts.sum(1, keepdims=True), 1e-9)
        log_probs = np.log(
            (1 - smoothing) * probs + smoothing / vocabulary.size, dtype=np.float32
        )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModels(vocabulary, languages, log_priors, log_probs)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if no
    languages were trained. Ties go to the language that sorts first. Rows are classified
    independently, without a shuffle. Existing columns with the output names are replaced.
    """
    labels = pa.array([*models.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(models.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letters.to_numpy(zero_copy_only=False)
        if models.languages and is_scorable.any():
            log_joint = (
                compute_log_likelihoods(texts, models)[:, is_scorable]
                + models.log_priors[:, None]
            )
            label_ids[is_scorable] = log_joint.argmax(0)
            scores[is_scorable] = 1 / np.exp(log_joint - log_joint.max(0)).sum(0)
        return build_struct_array(lang_pred=labels.take(label_ids), score=scores)

    return with_text_fields(
        docs, predict_batch, "lang_pred STRING, score DOUBLE", _TEXT_CHUNK_BYTES
    )


def compute_log_likelihoods(texts: pa.Array, models: LanguageModels) -> np.ndarray:
    """Return summed word log-likelihoods, with one row per language and one column per text."""
    words, is_word_start = _tokenize_letter_runs(texts, models.vocabulary)
    codes, unique_indices = _factorize(words.hashes + is_word_start)
    encoded_words = _encode_words(words, is_word_start, unique_indices)
    sizes = (words.ends - words.starts)[unique_indices] * len(models.languages)
    word_scores = np.zeros((len(models.languages), len(unique_indices)), np.float32)
    for chunk in iter_chunk_slices(sizes, _LATTICE_CELLS):
        lattice = models.vocabulary.lattice(encoded_words[chunk])
        word_scores[:, chunk] = lattice.log_likelihoods(models.log_probs)
    text_ids = words.owners()
    return np.array(
        [np.bincount(text_ids, row[codes], len(texts)) for row in word_scores]
    )


def _tokenize_letter_runs(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[Words, np.ndarray]:
    """Return runs of letters, with long runs split, and a mask of the parts that start a run."""
    words = tokenize_words(texts, digits=False)
    split_points = vocabulary.cuts(words)
    if len(split_points):
        words = words.divided(split_points)
    is_word_start = np.ones(len(words.starts), bool)
    is_word_start[np.searchsorted(words.starts, split_points)] = False
    return words, is_word_start


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key and the index of one occurrence of each code."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _encode_words(
    words: Words, is_word_start: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Return the selected words as bytes, adding the vocabulary's leading space at word starts."""
    starts = words.starts[indices] - is_word_start[indices]
    sizes = words.ends[indices] - starts
    offsets = sizes_to_offsets(sizes)
    data = words.data[concat_ranges(starts, sizes)]
    data[offsets[:-1][is_word_start[indices]]] = ord(" ")
    return build_binary_array(data, offsets)


def _count_words(
    labelled_docs: DataFrame, languages: list[str], vocabulary: Vocabulary
) -> DataFrame:
    """Count word occurrences per language index, with the word in the binary column ``text``."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, is_word_start = _tokenize_letter_runs(batch["text"], vocabulary)
        language_ids = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        language_ids = language_ids[words.owners()]
        codes, unique_indices = _factorize(
            words.hashes + is_word_start + 2 * language_ids.astype(np.uint64)
        )
        encoded_words = _encode_words(words, is_word_start, unique_indices)
        return pa.record_batch(
            {
                "language": language_ids[unique_indices],
                "text": encoded_words,
                "n": np.bincount(codes),
            }
        )

    partial_counts = map_texts(
        labelled_docs,
        count_batch,
        "language INT, text BINARY, n BIGINT",
        _TEXT_CHUNK_BYTES,
    )
    counts = partial_counts.groupBy("language", "text").agg(F.sum("n").alias("n"))
    return materialize(repartition_by_keys(counts, "text"))


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros(log_probs.shape)
        for language_id in pc.unique(batch["language"]).to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language_id))
            lattice = vocabulary.lattice(language_rows["text"])
            counts[language_id] = lattice.expected_counts(
                log_probs[language_id], language_rows["n"].to_numpy()
            )
        flat_indices = np.flatnonzero(counts)
        return pa.record_batch(
            {"cell": flat_indices, "expected": counts.ravel()[flat_indices]}
        )

    partial_counts = map_texts(word_counts, run_e_step, "cell BIGINT, expected DOUBLE")
    flat_indices, sums = (
        partial_counts.groupBy("cell").sum("expected").toArrow().columns
    )
    counts = np.zeros(log_probs.size)
    counts[flat_indices.to_numpy()] = sums.to_numpy()
    return counts.reshape(log_probs.shape)
