import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.hashing import xxhash64
from quayside.llm.ngram_table import intern_ngrams, extract_word_ngrams
from quayside.llm.resampling import (
    SamplingConfig,
    NgramFeatures,
    fit_importance_model,
    resample,
    with_ranks,
    with_weights,
)
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    with_odd_sample,
    assert_same_rows,
    landed,
    sample_dir,
    table,
    tuples,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def extract_ngrams(text, length):
    words = tokenize(text)
    return [b" ".join(words[n : n + length]) for n in range(len(words) - length + 1)]


def gumbel_noise(doc_id, seed=7):
    hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
    bits = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((bits + 0.5) / 2**32)))


def brute_force_ranking(
    docs, targets, features=NgramFeatures(), sampling=SamplingConfig()
):
    def hash_ngrams(text):
        lengths = range(1, features.max_words + 1)
        return [
            zlib.crc32(g) % features.n_buckets
            for n in lengths
            for g in extract_ngrams(text, n)
        ]

    corpus_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    n_corpus = corpus_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_corpus / ((corpus_counts[b] + 1) * n_target)
            )
        )
        for b in range(features.n_buckets)
    ]
    rows, candidates = [], []
    for doc_id, text in docs:
        doc_buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        rows.append(
            [
                doc_id,
                len(doc_buckets),
                weight,
                weight + gumbel_noise(doc_id, sampling.seed),
                None,
            ]
        )
        if len(tokenize(text)) >= sampling.min_words:
            candidates.append(rows[-1])
    candidates.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(
        candidates[: sampling.percent * len(candidates) // 100], 1
    ):
        row[4] = rank
    return rows


@settings(deadline=None)
@given(st.lists(st.binary(max_size=70)))
def test_hashes_match_xxhash_library(values):
    values += [bytes(range(length)) for length in range(40)]
    assert xxhash64(pa.array(values)).tolist() == list(
        map(xxhash.xxh64_intdigest, values)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAzZ09_`{@ .\n\x00\x7féÉ日", max_size=20)))
def test_ngrams_do_not_cross_document_boundaries(texts):
    ngrams, counts = extract_word_ngrams(pa.array(texts, pa.string()), 3)
    expected = [
        [extract_ngrams(text, length) for text in texts] for length in (1, 2, 3)
    ]
    assert counts.tolist() == [list(map(len, by_doc)) for by_doc in expected]
    assert ngrams.to_pylist() == [
        g for by_doc in expected for doc_ngrams in by_doc for g in doc_ngrams
    ]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=2), max_size=200), st.sampled_from([2**64 - 1, 3, 0])
)
def test_distinct_ngrams_get_distinct_slots_despite_hash_collisions(values, key_mask):
    def masked_hash(ngrams):
        return ~(xxhash64(ngrams) & np.uint64(key_mask))

    interned = intern_ngrams(pa.array(values, pa.binary()), 97, masked_hash)
    assert (
        len(set(interned.slots))
        == len(set(zip(interned.slots, values)))
        == len(set(values))
    )
    assert interned.counts[interned.slots].tolist() == [
        values.count(value) for value in values
    ]
    assert interned.buckets[interned.slots].tolist() == [
        zlib.crc32(v) % 97 for v in values
    ]


@pytest.mark.parametrize(
    ("features", "draw", "n_targets"),
    [
        (NgramFeatures(), SamplingConfig(), 5),
        (NgramFeatures(3, 64), SamplingConfig(100, 0, 1), 5),
        (NgramFeatures(1), SamplingConfig(50), 0),
    ],
)
def test_ranking_matches_brute_force_on_edge_cases(features, draw, n_targets):
    rows = [
        (n, random_text(15 + n, n, "abcdé" if n % 2 else "cdEF-")) for n in range(40)
    ]
    rows += [
        rows[30],
        (None, random_text(30)),
        (-1, None),
        (-2, ""),
        (-3, "?!"),
        (-4, random_text(100_000)),
    ]
    targets = [None, "", *(random_text(200, -n, "abcdé") for n in range(3))][:n_targets]
    docs = with_clashing_columns(corpus_table("documents", rows).repartition(3))
    docs = docs.selectExpr("*", "map('a', 1) AS tags")
    ranked = with_ranks(
        with_weights(
            docs, fit_importance_model(docs, make_documents(targets), features)
        ),
        draw,
    )
    assert_same_rows(
        tuples(ranked, *COLUMNS), brute_force_ranking(rows, targets, features, draw)
    )
    assert tuples(ranked.select("row", "`with.dot`").distinct()) == [("extra", "extra")]


def test_score_ties_are_broken_by_smaller_doc_id():
    rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in (5, None, 3, 9)]
    ranked = with_ranks(
        table("doc_id BIGINT, n_words BIGINT, weight BIGINT", rows), SamplingConfig(75)
    )
    assert tuples(ranked, "doc_id", "rank") == [(None, 1), (3, 2), (5, 3), (9, None)]


def test_resample_favours_target_distribution_and_preserves_columns():
    rows = [(n, random_text(80, n, "ab" if n < 60 else "yz"), "en") for n in range(200)]
    docs = with_clashing_columns(corpus_table("documents", rows + rows))
    sampled = resample(docs, make_documents([random_text(20_000, "target", "ab")]))
    assert sampled.columns == [
        *(name for name in docs.columns if name != "rank"),
        "rank",
    ]
    assert tuples(sampled, "rank") == [(rank // 2,) for rank in range(2, 102)]
    assert sampled.filter("doc_id < 60").count() > 80


def test_empty_corpus_returns_empty_sample():
    assert resample(make_documents([]), make_documents(["a target"])).count() == 0


@pytest.mark.parametrize("sample", with_odd_sample("sf0.01"))
def test_ranking_matches_brute_force_on_sample_corpus(spark, sample):
    data_dir = sample_dir(sample)
    docs = [(row["doc_id"], row["text"]) for row in landed(data_dir, "documents")]
    expected = brute_force_ranking(
        docs, [row["text"] for row in landed(data_dir, "benchmark")]
    )
    ranking = queries.importance_ranking(spark, data_dir)
    assert ranking.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(tuples(ranking), expected)
