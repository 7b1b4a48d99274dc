import logging
import math

import numpy as np
import pytest

from quayside.llm.nn_descent import NNDescentConfig, find_near_duplicates
from tests.llm.corpus import corpus_table, min_reachable_nodes, with_clashing_columns
from tests.support import measured, tuples


def make_embeddings(vectors):
    return corpus_table("embeddings", enumerate(vectors.tolist())).repartition(3)


def exact_neighbours(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return [np.flatnonzero(row).tolist() for row in adjacency]


def test_finds_all_links_in_clusters_larger_than_the_neighbour_list():
    rng = np.random.default_rng(0)
    background = rng.standard_normal((300, 16))
    cluster = background[0] + 0.02 * rng.standard_normal((150, 16))
    angles = 0.25 * np.arange(8)
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((8, 14))])
    vectors = np.vstack(
        [
            background,
            cluster,
            chain,
            background[[1] * 200],
            3 * background[1:5],
            cluster[:9],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32)
    result = find_near_duplicates(
        make_embeddings(vectors), 0.95, NNDescentConfig(leaf_size=16, stripe_size=40)
    )
    neighbours = exact_neighbours(vectors)
    expected = [
        (n, len(neighbours[n]), min_id, n == min_id)
        for n, min_id in enumerate(min_reachable_nodes(neighbours))
    ]
    assert (
        tuples(result.classes, "vec_id", "n_links", "component_id", "kept") == expected
    )
    assert result.recall == 1


def test_dense_clusters_keep_links_to_each_other_and_to_border_points():
    rng = np.random.default_rng(3)

    def make_cluster(angle, size):
        return [
            math.cos(angle),
            math.sin(angle),
            *[0] * 6,
        ] + 0.01 * rng.standard_normal((size, 8))

    # The second and third groups each link to only part of the first.
    groups = [
        make_cluster(0, 200),
        make_cluster(0.34, 150),
        make_cluster(-0.32, 5),
        rng.standard_normal((100, 8)),
    ]
    vectors = rng.permutation(np.vstack([*groups, groups[0][:7]])).astype(np.float32)
    config = NNDescentConfig(leaf_size=40, stripe_size=64, dense_links=16)
    result = find_near_duplicates(make_embeddings(vectors), 0.95, config)
    neighbours = exact_neighbours(vectors)
    expected = [
        (n, len(neighbours[n]), min_id)
        for n, min_id in enumerate(min_reachable_nodes(neighbours))
    ]
    assert tuples(result.classes, "vec_id", "n_links", "component_id") == expected
    n_pairs = sum(map(len, exact_neighbours(np.unique(vectors, axis=0)))) // 2
    assert result.recall == 1 and result.links.count() == n_pairs


def test_counts_large_cluster_pairs_without_shuffling_them(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [1 + 0.05 * rng.standard_normal((4000, 64)), rng.standard_normal((99, 64))]
    )
    with measured(spark) as metrics:
        result = find_near_duplicates(make_embeddings(vectors))
        assert tuples(result.classes.groupBy("n_links").count()) == [
            (0, 99),
            (3999, 4000),
        ]
    assert metrics.shuffled_bytes < 100e6


def test_descent_improves_low_initial_recall_and_audit_estimates_it(caplog):
    vectors = np.random.default_rng(1).standard_normal((1500, 6)).astype(np.float32)
    exact_pairs = {
        (a, b)
        for a, neighbours in enumerate(exact_neighbours(vectors))
        for b in neighbours
        if a < b
    }

    def measure_recall(max_rounds):
        init_options = {"n_projections": 2, "leaf_size": 6, "max_passes": 1}
        audit_options = {"audit_every": 1, "audit_block": 1000, "finish_exactly": False}
        config = NNDescentConfig(
            n_pivots=8, max_rounds=max_rounds, **init_options, **audit_options
        )
        result = find_near_duplicates(make_embeddings(vectors), 0.95, config)
        links = {
            tuple(sorted(pair)) for pair in tuples(result.links, "vec_id", "other_id")
        }
        assert links <= exact_pairs
        assert result.recall == pytest.approx(len(links) / len(exact_pairs), abs=0.03)
        return result.recall

    with caplog.at_level(logging.WARNING):
        assert measure_recall(max_rounds=0) < 0.7
    assert "recall" in caplog.text
    assert measure_recall(max_rounds=4) > 0.9


def test_low_recall_falls_back_to_exact_search():
    vectors = np.random.default_rng(2).standard_normal((600, 5)).astype(np.float32)
    config = NNDescentConfig(
        n_projections=1, leaf_size=2, max_rounds=0, max_passes=1, stripe_size=150
    )
    result = find_near_duplicates(make_embeddings(vectors), 0.95, config)
    neighbours = exact_neighbours(vectors)
    assert tuples(result.classes, "vec_id", "n_links") == list(
        enumerate(map(len, neighbours))
    )
    assert (result.recall, result.n_audited_links) == (
        1,
        sum(map(len, neighbours[::50])),
    )


def test_recall_is_none_without_audited_links_and_ties_exceed_neighbour_limit():
    rows = [(0, [0.0, 1.0]), *[(n, [float(n), 0.0]) for n in range(1, 21)]]
    result = find_near_duplicates(
        corpus_table("embeddings", rows), 0.95, NNDescentConfig(max_rounds=0)
    )
    assert (result.recall, result.n_audited_links) == (None, 0)
    assert tuples(result.classes, "n_links") == [(0,), *[(19,)] * 20]


def test_invalid_vectors_have_no_links_and_duplicate_rows_link_to_each_other():
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 0]] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [2, 0]),
        (21, [1, 0, 0]),
    ]
    rows += [(22, [0, 3e38]), (23, [0, 1e-40])]
    vectors = with_clashing_columns(corpus_table("embeddings", rows))
    classes = find_near_duplicates(vectors).classes
    assert tuples(classes, "vec_id", "n_links", "component_id", "kept") == [
        (None, 2, 20, False),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 2, 20, True)] * 2,
        (21, 0, 21, True),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert find_near_duplicates(vectors.limit(0)).classes.count() == 0
