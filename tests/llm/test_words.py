from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.batches import iter_chunk_slices
from quayside.llm.counting import TextBlockStore, count_keys, lookup_global_counts
from quayside.llm.words import tokenize_words, tokenize_whitespace
from tests.llm.corpus import make_documents, random_text
from tests.support import tuples

TEXTS = st.lists(
    st.none() | st.text("aAb1 \t\n\x0b\x00.éÉİß日́ 😀", max_size=40), max_size=6
)


def decode_words(tokens):
    all_words = [
        tokens.data[start:end].tobytes()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return [
        all_words[start:stop] for start, stop in zip(tokens.bounds, tokens.bounds[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_tokens_match_split_without_hash_collisions(texts):
    tokens = tokenize_whitespace(pa.array(["sliced off", *texts], pa.string())[1:])
    assert decode_words(tokens) == [
        (text or "").encode().lower().split() for text in texts
    ]
    pairs = set(zip(sum(decode_words(tokens), []), tokens.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(tokens.hashes))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_match_regex(texts):
    tokens = tokenize_words(pa.array(texts, pa.string()))
    indices = np.arange(len(tokens.hashes))
    expected = [
        m.span() for text in texts for m in regex.finditer(r"[\pL\pM\pN]+", text or "")
    ]
    assert list(zip(*tokens.character_spans(indices, indices).tolist())) == expected


def test_ngrams_respect_document_boundaries_and_token_order():
    start_indices, hashes = tokenize_whitespace(
        pa.array(["a b a b", "c", None, "b a"])
    ).ngrams(2)
    assert start_indices.tolist() == [0, 1, 2, 5]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_chunk_slices_cover_each_row_exactly_once():
    chunks = list(iter_chunk_slices(np.array([1, 1, 50, 1, 4, 4, 4]), 10))
    assert [
        index for chunk in chunks for index in range(chunk.start, chunk.stop)
    ] == list(range(7))
    assert len(chunks) > 1


@pytest.mark.parametrize("max_fan_out", [1024, 3])
def test_blocks_receive_global_word_counts_regardless_of_fan_out(max_fan_out):
    texts = [f"hot hot {random_text(60, seed)}" for seed in range(40)] + [None, ""]

    def count_words(block):
        return count_keys(tokenize_whitespace(block["text"]).hashes)

    def sum_global_counts(_, block, totals):
        tokens = tokenize_whitespace(block["text"])
        sums = np.bincount(
            tokens.owners(), lookup_global_counts(tokens.hashes, totals), len(block)
        )
        return pa.table({"doc_id": block["doc_id"], "n": sums.astype(np.int64)})

    blocks = TextBlockStore(
        make_documents(texts), block_bytes=700, max_fan_out=max_fan_out
    )
    counts = Counter(word for text in texts for word in (text or "").split())
    expected = [sum(counts[word] for word in (text or "").split()) for text in texts]
    actual = blocks.map_with_totals(
        count_words, sum_global_counts, "doc_id BIGINT, n BIGINT"
    )
    assert tuples(actual) == list(enumerate(expected))
