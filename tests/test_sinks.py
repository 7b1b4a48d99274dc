import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators.execution import materialize_with_totals
from quayside.sinks.files import overwrite_and_count, overwrite_csv
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.csv import read_csv
from tests.support import at, data_files, measured, table, tuples

KEY_VALUE_SCHEMA = "key INT, value STRING"
KEY_DATE_SCHEMA = "key INT, day DATE"
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


def test_csv_round_trip_preserves_edge_case_strings(spark, out):
    texts = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\r",
    ]
    texts += ["#hash", "NA", "null", "\t", "é日", None]
    rows = [(text, n, at(microseconds=n)) for n, text in enumerate(texts)]
    schema = "text STRING, n INT, time TIMESTAMP"
    overwrite_csv(table(schema, rows), out)
    assert tuples(read_csv(spark, out, schema)) == tuples(table(schema, rows))


def test_overwrite_csv_writes_header_and_nulls_as_empty_fields(out):
    overwrite_csv(table(KEY_VALUE_SCHEMA, [(1, "stale")]), out)
    overwrite_csv(
        table(KEY_VALUE_SCHEMA, [(1, None), (None, 'a,"b"')]).coalesce(1), out
    )
    assert [file.read_text() for file in data_files(out)] == [
        'key,value\n1,\n,"a,""b"""\n'
    ]


def test_read_csv_detects_line_endings_per_file(spark, tmp_path):
    files = {
        "unix 1%.csv": 'key,value\n1,"a\r"\n',
        "windows.csv": 'key,value\r\n2,b\r\n3,"""c"""',
        "breaks.csv": 'key,value\r\n4,"d\n\ne\r\n"\r\n',
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [(1, "a\r"), (2, "b"), (3, '"c"'), (4, "d\n\ne\r\n")]
    assert tuples(read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, setting, line_end):
    setting("spark.sql.files.maxPartitionBytes", "4k")
    lines = ["key,value", *(f'{n},"a, ""{n}"""' for n in range(2000)), ""]
    (tmp_path / "large.csv").write_bytes(line_end.join(lines).encode())
    df = read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert tuples(df) == [(n, f'a, "{n}"') for n in range(2000)]
    assert df.select(F.spark_partition_id()).distinct().count() > 5


@pytest.mark.parametrize("rows", [[], [(1, MONDAY), (2, MONDAY), (3, None)]])
def test_overwrite_and_count_uses_single_action(spark, out, rows):
    df = table(KEY_DATE_SCHEMA, rows)
    with measured(spark) as metrics:
        written_df, n_rows = overwrite_and_count(df, out, "day")
    assert (tuples(written_df), n_rows, metrics.n_actions) == (rows, len(rows), 1)


def test_materialize_with_totals_uses_single_pass(spark):
    with measured(spark) as metrics:
        materialized_df, totals = materialize_with_totals(
            spark.range(1000), F.sum("id").alias("sum")
        )
    assert (materialized_df.count(), totals) == (1000, {"sum": 499_500})
    assert (metrics.n_actions, metrics.read_rows) == (1, 1000)


@pytest.mark.parametrize("indexed", [False, True])
def test_keyed_table_replaces_all_rows_per_key_before_and_after_snapshot(
    spark, out, indexed
):
    initial_df = table(KEY_VALUE_SCHEMA, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    keyed_table = KeyedTable(
        spark,
        out,
        KEY_VALUE_SCHEMA,
        ["key"],
        initial_df,
        max_changes=2,
        indexed=indexed,
    )
    steps = [
        ([(1, "e")], [], [(None, "d"), (1, "e"), (2, "c")]),
        (
            [(None, "f"), (3, "g"), (3, "h")],
            [2],
            [(None, "f"), (1, "e"), (3, "g"), (3, "h")],
        ),
        ([(2, "i"), (3, "j")], [None, 3], [(1, "e"), (2, "i"), (3, "j")]),
        ([(4, "k")], [1], [(2, "i"), (3, "j"), (4, "k")]),
    ]
    result_dfs = []
    for rows, deleted_keys, _ in steps:
        keyed_table.merge(
            table(KEY_VALUE_SCHEMA, rows),
            table("key INT", [(key,) for key in deleted_keys]),
        )
        result_dfs.append(keyed_table.read())
    assert list(map(tuples, result_dfs)) == [expected for *_, expected in steps]
    commit_types = [
        folder.name.partition("-")[2] for folder in sorted(Path(out).iterdir())
    ]
    assert commit_types == ["full", "changes", "changes", "full"]


def test_small_deltas_are_compacted_without_rewriting_snapshot(spark, out):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    keyed_table.merge(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for step in range(6):
        keyed_table.merge(
            table(KEY_VALUE_SCHEMA, [(0, str(step)), (10 + step, "new")]),
            table(KEY_VALUE_SCHEMA, [(step + 1,)]),
        )
    commit_types = [
        folder.name.partition("-")[2] for folder in sorted(Path(out).iterdir())
    ]
    assert commit_types == [
        "full",
        "changes",
        "changes",
        "merged",
        "changes",
        "merged",
        "changes",
    ]
    assert keyed_table.read().count() == 20_000 - 6
    assert tuples(
        keyed_table.find(table(KEY_VALUE_SCHEMA, [(0,), (1,), (6,), (10,)]))
    ) == [(0, "5"), (10, "new")]
    by_value_df = keyed_table.find(
        table(KEY_VALUE_SCHEMA, [(None, "new"), (None, "4")]), ["value"]
    )
    assert tuples(by_value_df, "key") == [(key,) for key in range(10, 16)]


def test_keyed_table_ignores_uncommitted_write(spark, out):
    keyed_table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    assert tuples(keyed_table.read()) == []
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(1, "kept")]))
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(1, "unfinished")]))
    (max(Path(out).iterdir()) / "_SUCCESS").unlink()
    assert tuples(keyed_table.read()) == [(1, "kept")]
    keyed_table.merge(table(KEY_VALUE_SCHEMA, [(2, "later")]))
    assert tuples(keyed_table.read()) == [(1, "kept"), (2, "later")]


@pytest.mark.parametrize(
    ("partition", "file_format"), [(None, "parquet"), ("day", "csv")]
)
def test_append_log_skips_existing_keys_without_rewriting_files(
    spark, out, partition, file_format
):
    log = AppendLog(spark, out, KEY_DATE_SCHEMA, ["key"], partition, file_format)
    assert tuples(log.read()) == []
    log.append(table(KEY_DATE_SCHEMA, [(1, MONDAY), (2, None)]))
    original_contents = {file: file.read_bytes() for file in data_files(out)}
    log.append(
        table(KEY_DATE_SCHEMA, [(1, MONDAY), (2, None), (3, MONDAY), (4, TUESDAY)])
    )
    assert tuples(log.read()) == [(1, MONDAY), (2, None), (3, MONDAY), (4, TUESDAY)]
    assert {file: file.read_bytes() for file in original_contents} == original_contents


def test_append_log_reads_only_matching_partitions(spark, out):
    log = AppendLog(spark, out, KEY_DATE_SCHEMA, ["key"], "day")
    log.append(table(KEY_DATE_SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    pruned_df = log.read_around(table(KEY_DATE_SCHEMA, [(9, TUESDAY), (9, WEDNESDAY)]))
    assert tuples(pruned_df) == [(2, TUESDAY)]
    assert len(pruned_df.inputFiles()) == 1


def test_append_log_does_not_commit_temp_files_from_aborted_append(spark, out):
    log = AppendLog(spark, out, KEY_DATE_SCHEMA, ["key"])
    log.append(table(KEY_DATE_SCHEMA, [(1, MONDAY)]))
    stale_task_dir = Path(out, "_temporary", "0", "task_202501061200_0001_m_000000")
    stale_task_dir.mkdir(parents=True)
    for file in data_files(out):
        shutil.copy(file, stale_task_dir / f"{file.stem}-again.parquet")
    log.append(table(KEY_DATE_SCHEMA, [(2, MONDAY)]))
    assert tuples(log.read()) == [(1, MONDAY), (2, MONDAY)]
