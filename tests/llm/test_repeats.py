import os
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import repeats
from quayside.llm.arrays import get_bytes_and_offsets, offsets_to_segment_ids
from quayside.llm.collection_bwt import sort_suffixes
from quayside.llm.repeats import remove_repeats
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import measured, collect_records, tuples

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), min_size=1).map(bytes), min_size=1
)


@settings(deadline=None, database=None, max_examples=60)
@given(STRINGS, st.sampled_from([7, 1000]), st.sampled_from([3, 300]))
def test_suffix_and_lcp_arrays_match_naive_sort(strings, page_entries, max_prefix):
    data, offsets = get_bytes_and_offsets(pa.array(strings))
    suffix_array, lcp = sort_suffixes(data, offsets, max_prefix, None, page_entries)
    suffixes = [
        data[pos : offsets[offsets_to_segment_ids(offsets)[pos] + 1]].tobytes()
        for pos in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and suffixes == sorted(
        suffixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert lcp.tolist() == [min(length, max_prefix) for length in expected_lcp]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_disk_backed_suffix_sort_is_correct_and_removes_temp_files(tmp_path, scheme):
    spill_dir = tmp_path / "100% shared"
    spill_dir.mkdir()
    suffix_array, lcp = sort_suffixes(
        *get_bytes_and_offsets(pa.array(["banana"])), 9, f"{scheme}{spill_dir}", 2
    )
    assert (suffix_array.tolist(), lcp.tolist()) == (
        [5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )
    assert not list(spill_dir.iterdir())


def brute_force_repeats(texts, window):
    texts = [(text or "").encode() for text in texts]
    ngrams = [
        [text[pos : pos + window] for pos in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc_id, (text, doc_ngrams) in enumerate(zip(texts, ngrams)):
        removal_mask = bytearray(len(text))
        for pos, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        runs = [
            list(run)
            for key, run in groupby(range(len(text)), removal_mask.__getitem__)
            if key
        ]
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte for byte, removed in zip(text, removal_mask) if not removed
            ),
        }


def assert_matches_brute_force(texts, window, **options):
    actual = collect_records(remove_repeats(make_documents(texts), window, **options))
    assert sorted(actual, key=lambda row: row["doc_id"]) == list(
        brute_force_repeats(texts, window)
    )


@pytest.mark.parametrize("max_group", [4096, 3])
def test_removal_of_shared_passages_duplicates_and_periodic_text_matches_brute_force(
    max_group,
):
    passage = random_text(90, "passage", "aébc日")
    window_text = random_text(60, "exact")[:200]
    duplicate = random_text(200, "c")
    texts = [
        f"{random_text(n, n)}{passage}{random_text(30 - n, -n)}" for n in range(30)
    ]
    texts += [
        f"<{window_text}>",
        f"[{window_text}]",
        f"({window_text[::-1][:199]})",
        f"/{window_text[::-1][:199]}/",
    ]
    texts += [
        duplicate,
        duplicate,
        f"{duplicate[:500]}X{duplicate[501:]}",
        "ab" * 101,
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        window_text[:120],
        window_text[120:],
        f"{random_text(30_000)} {passage}",
    ]
    assert_matches_brute_force(texts, 200, max_group=max_group, block_bytes=5000)


@pytest.mark.parametrize("window", [8, 17])
def test_removal_of_random_repeats_in_small_alphabet_matches_brute_force(window):
    rng = random.Random(window)
    alphabet = "abcd" if window == 8 else "aab"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 120))) for _ in range(150)]
    assert_matches_brute_force(texts, window, max_group=12, block_bytes=2000)


def test_bytes_resembling_core_ids_cause_no_false_matches():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("\0\0\0\1\2", k=rng.randint(12, 30))) for _ in range(40)
    ]
    assert_matches_brute_force(texts, 12)


def test_frequent_passage_is_sorted_in_bounded_groups(monkeypatch):
    max_group_sizes = []
    original_sort_groups = repeats._sort_groups

    def sort_groups_spy(segments, window):
        max_group_sizes.append(
            max(n for _, n in [(0, 0), *tuples(segments.groupBy("anchor").count())])
        )
        return original_sort_groups(segments, window)

    monkeypatch.setattr(repeats, "_sort_groups", sort_groups_spy)
    texts = [
        f"{random_text(20, n)}{random_text(50, 'all') * (n % 3 == 0)}{random_text(20, -n)}"
        for n in range(300)
    ]
    assert_matches_brute_force(texts, 200, max_group=8, block_bytes=3000)
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 8


def test_common_passage_shuffles_bounded_rows_per_document(spark):
    texts = [
        f"{random_text(60, n)}{random_text(80, 'all')}{random_text(60, -n)}"
        for n in range(1, 1501)
    ]
    with measured(spark) as metrics:
        assert_matches_brute_force(texts, 200)
    assert metrics.shuffled_rows < 30 * len(texts)


def test_anchor_hash_collisions_do_not_affect_results(monkeypatch):
    original_cut = repeats._cut

    def cut_with_collisions(blocks, window):
        segments = original_cut(blocks, window)
        return segments.withColumn("anchor", segments.anchor % 2)

    monkeypatch.setattr(repeats, "_cut", cut_with_collisions)
    texts = [
        f"{random_text(20, n)}{random_text(20 + n % 40, n % 5)}{random_text(20, -n)}"
        for n in range(60)
    ]
    assert_matches_brute_force(texts, 200)


def test_duplicate_rows_count_as_repeats_and_extra_columns_are_ignored():
    rows = [(1, random_text(99))] * 2 + [(1, "x"), (None, None)]
    docs = with_clashing_columns(corpus_table("documents", rows))
    expected = [(None, b""), (1, b""), (1, b""), (1, b"x")]
    assert tuples(remove_repeats(docs), "doc_id", "kept") == expected
    assert remove_repeats(docs.limit(0)).count() == 0
