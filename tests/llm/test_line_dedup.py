import random
import re
from collections import defaultdict
from pathlib import Path

import pytest

from quayside.equivalent_sql import build_query
from quayside.llm import queries
from quayside.llm.line_dedup import drop_common_lines, drop_seen_lines
from quayside.llm.sorted_runs import SortedRuns
from tests.llm.corpus import (
    corpus_table,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    with_odd_sample,
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    sample_dir,
    tuples,
)

COLUMNS = ("doc_id", "n_lines", "dropped_lines", "kept")


def brute_force_line_dedup(rows, min_documents, min_length):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add((doc_id is not None, doc_id))
    owner_by_line = {
        line: max(ids)[1]
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            owner_by_line.get(normalize(line), doc_id) == doc_id for line in lines
        ]
        kept_text = "\n".join(
            line for line, is_kept in zip(lines, keep_mask) if is_kept
        )
        yield doc_id, len(lines), [
            n for n, is_kept in enumerate(keep_mask) if not is_kept
        ], kept_text


def hashes(spark, start, stop, doc_id):
    return spark.range(start, stop).selectExpr(
        "id AS upper", "-id AS lower", f"{doc_id} AS doc_id"
    )


@pytest.mark.parametrize(("min_documents", "n_batches"), [(5, 5), (2, 1), (4, 2)])
def test_line_dedup_matches_brute_force_on_edge_cases(min_documents, n_batches):
    rng = random.Random(1)
    pool = [random_text(12, n) for n in range(50)] + [
        "",
        *(c * n for c in "éÉx" for n in (39, 40)),
    ]

    def random_line():
        line = rng.choice(pool)
        return rng.choice([line, line.upper(), f" \t{line}\x0b\x0c\r", f"\xa0{line}"])

    rows = [
        (n - 9, "\n".join(random_line() for _ in range(rng.randint(1, 12))))
        for n in range(70)
    ]
    rows += [
        *[rows[3]] * 6,
        (3, pool[0]),
        (None, pool[0]),
        (None, f"{pool[1]}\n{random_text(20, -1)}"),
    ]
    rows += [(100, None), (101, ""), (102, "\n"), (2**62, f"{pool[2]}\n{pool[2]}\n")]
    docs = with_clashing_columns(corpus_table("documents", rows).repartition(3))
    cleaned = drop_common_lines(docs, min_documents, 40, n_batches)
    assert_same_rows(
        tuples(cleaned, *COLUMNS), brute_force_line_dedup(rows, min_documents, 40)
    )
    assert cleaned.columns == [
        *(name for name in docs.columns if name != "kept"),
        *COLUMNS[1:],
    ]


def test_deduplicates_all_lines_of_very_long_texts():
    text = "\n".join(f"{n:040d}" for n in range(60_000))
    cleaned = drop_common_lines(make_documents([f"{text}\nown", text]), 2, n_batches=2)
    counts = cleaned.selectExpr("doc_id", "size(dropped_lines)", "length(kept)")
    assert tuples(counts) == [(0, 60_000, 3), (1, 0, len(text))]


def test_empty_input_returns_no_rows():
    assert tuples(drop_common_lines(make_documents([]))) == []


def test_runs_are_compacted_by_level_without_duplicate_hashes(spark, out):
    levels = []
    for batch in range(6):
        store = SortedRuns(spark, out, fanout=2)
        assert store.add(hashes(spark, 0, 10 * batch + 10, batch), batch).count() == 10
        levels.append([run.level for run in store.runs()])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0], [2, 0, 0]]
    stored_rows = [row for run in store.runs() for row in tuples(store.read(run))]
    assert stored_rows == [(n, -n, n // 10) for n in range(60)]
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("run_")
    ]


def test_anti_join_does_not_shuffle_or_sort_stored_runs(spark, out):
    store = SortedRuns(spark, out)
    for batch in range(2):
        store.add(hashes(spark, 1000 * batch, 1000 * batch + 1000, batch), batch)
    plan = executed_plan(store.unseen(hashes(spark, 1500, 2500, 2)))
    assert (
        len(re.findall("SortMergeJoin .* LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_incremental_dedup_drops_seen_lines_and_recovers_from_incomplete_batch(
    spark, out
):
    def process_batch(batch, *rows):
        docs = corpus_table("documents", rows)
        return tuples(
            drop_seen_lines(docs, SortedRuns(spark, out), batch, 1), "doc_id", "kept"
        )

    assert process_batch(1, (1, "a\nb"), (2, "B\nc")) == [(1, "a"), (2, "B\nc")]
    process_batch(3, (3, "unfinished"))
    (success_marker,) = Path(out).glob("batches-3-*/_SUCCESS")
    success_marker.unlink()
    for _ in range(2):
        assert process_batch(3, (4, "c\n\nunfinished\na")) == [(4, "\nunfinished")]
    with pytest.raises(ValueError, match="comes after batch 3"):
        process_batch(2, (5, "d"))


@pytest.mark.parametrize("sample", with_odd_sample("sf0.01"))
def test_line_removal_report_matches_sql(spark, sample):
    report = queries.line_removal_report(spark, sample_dir(sample))
    assert assert_matches_sql(
        report, build_query("line_removal_report"), sample_dir(sample)
    )
    assert report.filter("n_dropped > 0").count() > 0
