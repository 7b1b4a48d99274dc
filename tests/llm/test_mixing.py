from collections import Counter

import pytest

from quayside.llm.mixing import MixtureLevel, allocate_leaf_quotas, sample_mixture
from tests.llm.corpus import corpus_table, with_clashing_columns
from tests.support import executed_plan, table, tuples


def compute_quotas(supply, levels, total_tokens, max_epochs=1):
    supply_df = table(
        "path ARRAY<STRING>, supply BIGINT", [(list(p), n) for p, n in supply.items()]
    )
    quotas = tuples(
        allocate_leaf_quotas(supply_df, levels, total_tokens, max_epochs),
        "path",
        "quota",
    )
    return {"".join(path): quota for path, quota in quotas}


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ({}, {"Ax1": 150, "Ax2": 150, "Ay1": 300, "Bx1": 200}),
        ({"Ax1": 50}, {"Ax1": 50, "Ax2": 250, "Ay1": 300, "Bx1": 200}),
        ({"Ax1": 50, "Ax2": 100}, {"Ax1": 50, "Ax2": 100, "Ay1": 450, "Bx1": 200}),
        (
            {"Ax1": 50, "Ax2": 100, "Ay1": 10},
            {"Ax1": 50, "Ax2": 100, "Ay1": 10, "Bx1": 640},
        ),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(supply, expected):
    levels = [
        MixtureLevel("domain", {"A": 3}),
        MixtureLevel("lang"),
        MixtureLevel("source"),
    ]
    assert (
        compute_quotas(dict.fromkeys(expected, 1000) | supply, levels, 800) == expected
    )


def test_path_weights_override_name_weights_and_max_epochs_caps_quotas():
    levels = [MixtureLevel("lang"), MixtureLevel("source", {"1": 4, ("y", "1"): 0})]
    supply = {"x1": 100, "x2": 100, "y1": 100, "y2": 100}
    assert compute_quotas(supply, levels, 100) == {
        "x1": 40,
        "x2": 10,
        "y1": 0,
        "y2": 50,
    }
    assert compute_quotas(supply, levels, 9999, 1.5) == {
        "x1": 150,
        "x2": 150,
        "y1": 0,
        "y2": 150,
    }


def test_each_leaf_samples_a_prefix_of_its_seeded_epoch_order():
    lengths = [1 + n % 9 for n in range(918)]
    sources = ["big"] * 900 + ["small"] * 18
    rows = [(n, "w " * lengths[n], "en", source) for n, source in enumerate(sources)]
    docs = corpus_table("documents", rows)

    def sample_rows(docs, total_tokens, seed=0):
        mixed = sample_mixture(
            docs,
            [MixtureLevel("source")],
            total_tokens=total_tokens,
            max_epochs=4,
            seed=seed,
        )
        return set(tuples(mixed, "source", "epoch", "doc_id"))

    sampled = sample_rows(docs, 500)
    for source in ("big", "small"):
        assert (
            250 <= sum(lengths[n] for name, _, n in sampled if name == source) < 250 + 9
        )
    counts = Counter(row[:2] for row in sampled)
    assert (
        counts["small", 0]
        == counts["small", 1]
        == 18
        > counts["small", 2]
        > counts["big", 1]
        == 0
    )
    assert sampled < sample_rows(docs.repartition(5), 640)
    assert sampled != sample_rows(docs, 500, seed=1)


def test_sample_matches_sequential_scan_up_to_each_leaf_quota():
    leaves = [("en", "big")] * 300 + [("en", "small")] * 9 + [("de", "big")] * 36
    docs = corpus_table(
        "documents", [(n, "w " * (1 + n % 9), *leaf) for n, leaf in enumerate(leaves)]
    )
    # The small source is capped at 3 epochs of 45 tokens; its sibling covers the shortfall.
    remaining_quota = {("en", "big"): 265, ("en", "small"): 135, ("de", "big"): 400}
    candidates = docs.selectExpr("explode(sequence(0, 2)) AS epoch", "*").selectExpr(
        "epoch", "xxhash64(xxhash64(0, doc_id, text), epoch)", "doc_id"
    )
    expected = []
    for epoch, _, doc_id in tuples(candidates):
        if remaining_quota[leaves[doc_id]] > 0:
            remaining_quota[leaves[doc_id]] -= 1 + doc_id % 9
            expected.append((doc_id, epoch))
    mixed = sample_mixture(
        docs,
        [MixtureLevel("lang"), MixtureLevel("source")],
        total_tokens=800,
        max_epochs=3,
    )
    assert tuples(mixed, "doc_id", "epoch") == sorted(expected)


def test_mixes_edge_case_rows_without_shuffling_texts():
    rows = [(1, "a b", None, None)] * 2 + [(None, "c " * 300_000, "en", None)]
    docs = with_clashing_columns(
        corpus_table("documents", [*rows, (2, None, "fr"), (3, "", "fr")])
    )
    levels = [MixtureLevel("lang"), MixtureLevel("source")]
    mixed = sample_mixture(docs, levels)
    assert tuples(mixed, "doc_id", "epoch", "path") == [
        (None, 0, "extra"),
        *[(1, 0, "extra")] * 2,
    ]
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert "Exchange hashpartitioning" not in executed_plan(mixed)
    assert sample_mixture(docs.limit(0), levels).count() == 0
