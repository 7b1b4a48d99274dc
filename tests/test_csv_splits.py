"""Tests for large CSV files with multiline fields. Malformed files are corrupted on purpose."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from quayside.sources.csv import read_csv
from tests.support import tuples

SCHEMA = "key INT, first STRING, last STRING"


@pytest.fixture(autouse=True)
def small_splits(setting):
    setting("spark.sql.files.maxPartitionBytes", "4k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_edge_case_rows(n_rows):
    rng = random.Random(3)
    fragments = [
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ",",
        " ",
        "\\",
        "é日",
        "#",
        "7,a,b\n",
        '",\n"',
        "x" * 9,
    ]

    def make_field():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None

    rows = [(n, make_field(), make_field()) for n in range(n_rows)]
    rows[100] = (100, "a field of many splits\n" * 800, "y" * 10_000)
    return rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splitting_file_across_partitions_preserves_rows(
    spark, tmp_path, setting, line_end
):
    rows = make_edge_case_rows(1000)
    with (tmp_path / "large.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("key", "First", "last"), *rows]
        )
    df = read_csv(spark, str(tmp_path), SCHEMA)
    rows_with_partition_id = tuples(df.select("*", F.spark_partition_id()))
    assert [row[:3] for row in rows_with_partition_id] == rows
    assert len({row[3] for row in rows_with_partition_id}) > 4
    setting("spark.sql.files.maxPartitionBytes", "128m")
    assert tuples(read_csv(spark, str(tmp_path), SCHEMA)) == rows


@pytest.mark.parametrize(
    ("header", "last_lines", "error"),
    [
        ("key,last,first", "", "A header in"),
        ("key,first,last", '1,"never closed\n2,b,c\n', "A quote is out of place"),
        ("key,first,last", '1,5" disk,a\n2,3" disk,b\n', "A quote is out of place"),
        ("key,first,last", "one,a,b\n", "MALFORMED_RECORD"),
    ],
)
def test_read_raises_on_malformed_file(spark, tmp_path, header, last_lines, error):
    (tmp_path / "large.csv").write_text(
        f"{header}\n" + '1,"a\nb",c\n' * 500 + last_lines
    )
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path), SCHEMA).collect()
