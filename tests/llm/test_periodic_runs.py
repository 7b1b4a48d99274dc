import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.periodic_runs import collapse_runs, find_runs
from quayside.llm.suffix_automaton import find_tandem_repeats
from tests.llm.corpus import (
    CLASHING_NAMES,
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import collect_records, tuples

SEQUENCES = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 5))
).map(lambda parts: "".join(unit * n_repeats for unit, n_repeats in parts)[:120])


def has_period(words, period):
    return words[period:] == words[:-period]


def brute_force_runs(words, min_words=6, min_repeats=4):
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = np.flatnonzero(symbols[period:] != symbols[:-period])
        starts = np.append(0, mismatches + 1)
        ends = np.append(mismatches + period, len(words))
        is_long_enough = ends - starts >= max(min_words, min_repeats * period)
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            if not any(
                has_period(words[start:end], shorter_period)
                for shorter_period in range(1, period)
            ):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped_indices]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES)
def test_automaton_finds_exactly_the_primitive_tandem_repeats(symbols):
    expected = [
        (end, period)
        for end in range(len(symbols) + 1)
        for period in range(1, end // 2 + 1)
        if (square := symbols[end - 2 * period : end]).find(square[:period], 1)
        == period
    ]
    assert (
        sorted((end, period) for end, period, _ in find_tandem_repeats(symbols))
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.integers(1, 7), st.integers(2, 4))
def test_find_runs_matches_brute_force(symbols, min_words, min_repeats):
    expected = brute_force_runs(symbols, min_words, min_repeats)
    assert find_runs(symbols, min_words, min_repeats) == expected


def test_fibonacci_word_has_known_run_count():
    words = ["b", "a"]
    while len(words[-1]) < 20_000:
        words.append(words[-1] + words[-2])
    assert len(find_runs(words[-1], 1, 2)) == 2 * len(words[-3]) - 3


def test_collapse_runs_matches_brute_force():
    nested = ("x " * 7 + "y ") * 5
    texts = [
        random_text(30, n)
        + " "
        + (random_text(n, -n) + "\n") * (n % 6)
        + random_text(9)
        for n in range(1, 30)
    ]
    texts += [
        nested,
        "a b a b a b a b b b b b b",
        "é É é é é é",
        "a\xa0a a\x1ca " * 4,
        "a a a a a",
    ]
    for row in collect_records(
        collapse_runs(make_documents(texts), keep_spacing=False)
    ):
        words = texts[row["doc_id"]].encode().split()
        runs = brute_force_runs(words)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["n_words"] == len(words)
        assert row["collapsed"].encode() == b" ".join(
            remove_repeated_words(words, runs)
        )


def test_preserves_whitespace_around_remaining_words():
    docs = make_documents(["  intro:\n" + "buy\tnow " * 5 + "end\n", " as  it\nwas "])
    expected = [(0, "  intro:\nbuy\tnow end\n"), (1, " as  it\nwas ")]
    assert tuples(collapse_runs(docs), "doc_id", "collapsed") == expected


def test_searches_very_long_texts_without_truncation():
    docs = make_documents(
        [
            "la " * 300_000,
            random_text(200_000) + " end" * 6,
            (random_text(40_000) + " ") * 4,
        ]
    )
    runs_by_doc = dict(tuples(collapse_runs(docs), "doc_id", "runs"))
    assert [[tuple(run.values()) for run in runs_by_doc[n]] for n in range(3)] == [
        [(0, 300_000, 1)],
        [(200_000, 6, 1)],
        [(0, 160_000, 40_000)],
    ]


def test_handles_edge_case_rows_and_clashing_columns():
    rows = [(1, None), (2, ""), (3, " \n"), (None, "a " * 6), (None, "a " * 6)]
    docs = with_clashing_columns(corpus_table("documents", rows))
    result = collapse_runs(docs, keep_spacing=False)
    assert (
        set(CLASHING_NAMES) < set(result.columns) and result.columns.count("runs") == 1
    )
    expected = [(None, 6, "a"), (None, 6, "a"), (1, 0, ""), (2, 0, ""), (3, 0, "")]
    assert tuples(result, "doc_id", "n_words", "collapsed") == expected
    assert collapse_runs(make_documents([])).count() == 0
    with pytest.raises(ValueError, match="at least twice"):
        collapse_runs(docs, min_repeats=1)
