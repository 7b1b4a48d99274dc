import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.jaccard import drop_near_duplicates, jaccard_join
from quayside.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    min_reachable_nodes,
    random_text,
    with_clashing_columns,
    random_words,
)
from tests.support import landed, measured, sample_dir, tuples

TOKENS = [0, 1, 2, 63, 64, 65, 127, 128, 199]
SETS = st.lists(st.sets(st.sampled_from(TOKENS), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, database=None)
@given(
    SETS, SETS, st.sampled_from(["1/3", "3/4", "1"]), st.sets(st.sampled_from(TOKENS))
)
def test_prefix_tree_join_matches_brute_force(
    indexed_sets, probe_sets, threshold, excluded_tokens
):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) for tokens in sets]
        )

    threshold, first_token_mask = Fraction(threshold), ~np.isin(
        np.arange(200), list(excluded_tokens)
    )
    result = PrefixTree(*to_arrays(indexed_sets)).join(
        *to_arrays(probe_sets), threshold, first_token_mask
    )
    assert sorted((a, b) for a, matches in result for b in matches) == [
        (a, b)
        for a, left in enumerate(indexed_sets)
        for b, right in enumerate(probe_sets)
        if len(left & right) >= threshold * len(left | right)
        and min(left & right) not in excluded_tokens
    ]


def brute_force_clusters(texts, n_words, threshold):
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_sets = [
        {
            tokens[start : start + n_words]
            for start in range(max(len(tokens) - n_words + 1, 1))
        }
        - {()}
        for tokens in tokenized
    ]

    def is_similar(left, right):
        return left and len(left & right) >= Fraction(str(threshold)) * len(
            left | right
        )

    adjacency = [
        [
            b
            for b, right in enumerate(shingle_sets)
            if a != b and is_similar(left, right)
        ]
        for a, left in enumerate(shingle_sets)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            min_reachable_nodes(adjacency),
            map(len, adjacency),
        )
    )


def make_near_duplicate_texts():
    """Generate edit chains, near and exact duplicates, texts sharing a passage, and edge cases."""
    rng, texts = random.Random(0), []
    for chain_id in range(6):
        words = random_words(30 + 25 * chain_id, chain_id)
        for _ in range(12):
            texts.append(" ".join(words))
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = random_words(
                rng.randint(0, 2), len(texts)
            )
    texts += [f"{random_text(100, 'cluster')} {n % 40}" for n in range(60)]
    texts += [f"{random_text(n, n)} {random_text(60, 'shared')}" for n in range(25)]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\x0bWORDS ",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("n_words", "threshold", "stripe"),
    [(3, 0.9, 1_000_000), (5, 0.8, 2000), (1, 0.5, 4000)],
)
def test_link_counts_and_components_match_brute_force(n_words, threshold, stripe):
    texts = make_near_duplicate_texts()
    joined = jaccard_join(
        make_documents(texts),
        n_words,
        threshold,
        block_bytes=10_000,
        stripe_shingles=stripe,
    )
    actual = tuples(joined, "doc_id", "n_shingles", "component_id", "n_links")
    assert actual == brute_force_clusters(texts, n_words, threshold)


@pytest.mark.parametrize(("n_words", "threshold"), [(3, 0.9), (1, 0.5)])
def test_components_match_brute_force_without_link_counts(n_words, threshold):
    base_words = random_words(200, "loose")
    # Each text directly matches only a few others, but they are connected transitively.
    chained_texts = [" ".join(base_words[n % 20 : 200 - n // 4]) for n in range(80)]
    texts = make_near_duplicate_texts() + chained_texts
    joined = jaccard_join(
        make_documents(texts),
        n_words,
        threshold,
        count_links=False,
        stripe_shingles=4000,
    )
    expected = [row[:3] for row in brute_force_clusters(texts, n_words, threshold)]
    assert tuples(joined, "doc_id", "n_shingles", "component_id") == expected


def test_shuffle_size_scales_linearly_with_near_duplicates(spark):
    def measure_shuffle_bytes(n_docs):
        docs = spark.range(n_docs).selectExpr(
            "id AS doc_id", f"concat('{random_text(200)} ', id) AS text"
        )
        with measured(spark) as metrics:
            joined = jaccard_join(docs, count_links=False, stripe_shingles=40_000)
            assert tuples(joined.select("component_id").distinct()) == [(0,)]
        return metrics.shuffled_bytes

    assert measure_shuffle_bytes(4000) < 2.2 * measure_shuffle_bytes(2000)


def test_sample_corpus_components_match_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in landed(data_dir, "documents"))
    )
    expected = [
        (ids[n], n_shingles, ids[root])
        for n, n_shingles, root, _ in brute_force_clusters(texts, 3, 0.9)
    ]
    assert tuples(queries.shingle_duplicates(spark, data_dir)) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    numbers = [str(n) for n in range(102)]
    long_text = random_text(100_000)
    texts = [" ".join(numbers), " ".join(numbers[:92]), " ".join(numbers[11:])]
    texts += [long_text, f"{long_text} end", f"{long_text} {random_text(50_000, 1)}"]
    components = tuples(
        jaccard_join(make_documents(texts), 3, 0.9), "doc_id", "component_id"
    )
    assert [component for _, component in components] == [0, 0, 2, 3, 3, 5]


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_columns():
    text_a = random_text(200)
    text_b = random_text(200, 1)
    rows = [
        (2, text_a),
        (2, text_a),
        (None, text_a),
        (3, f"{text_a} x"),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    docs = with_clashing_columns(corpus_table("documents", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated, "doc_id", "text") == [
        (2, text_a),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
