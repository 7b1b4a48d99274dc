"""The people and addresses here are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from quayside import jobs
from tests.support import land, collect_records, tuples


def test_load_overwrites_users_table_and_normalizes_emails(spark, tmp_path, out):
    rows = ['1," A, ""B""\\\r\nC ",\xa0ÄDA@Mail.Example\t', "1,NA, ", '2,"",']
    (tmp_path / "users.csv").write_bytes(
        "\r\n".join(["id,name,email", *rows, ""]).encode()
    )
    expected = [
        (1, ' A, "B"\\\r\nC ', "äda@mail.example"),
        (1, "NA", ""),
        (2, None, None),
    ]
    for _ in range(2):
        jobs.users_csv_load(spark, str(tmp_path), out, table="replaced_users")
        assert tuples(spark.table("replaced_users")) == expected


def test_missing_or_malformed_source_preserves_existing_table(
    spark, tmp_path, data, out
):
    (tmp_path / "users.csv").write_text("id,name,email\n1,Ada,\n")
    jobs.users_csv_load(spark, str(tmp_path), out, table="kept_users")
    with pytest.raises(FileNotFoundError, match="no CSV source"):
        jobs.users_csv_load(spark, data, out, table="kept_users")
    for malformed_csv in ("id,name,email\none,Ada,\n", "id,email,name\n1,,Ada\n"):
        (tmp_path / "users.csv").write_text(malformed_csv)
        with pytest.raises(Py4JJavaError, match="users.csv"):
            jobs.users_csv_load(spark, str(tmp_path), out, table="kept_users")
    assert tuples(spark.table("kept_users")) == [(1, "Ada", None)]


def test_orders_sort_newest_first_and_only_amounts_fan_out_on_duplicate_customers(
    spark, data
):
    land(data, "nation", [(1, "KENYA"), (2, "PERU")])
    land(data, "customer", [(1, 1), (2, 1), (2, 1), (3, 2)])
    orders = [
        (1, 1, "O", 1.0, datetime(2023, 1, 1, 23, 59)),
        (2, 1, "O", 2.675, datetime(2023, 1, 2)),
        (3, 2, "O", float("nan"), datetime(2023, 5, 1)),
        (4, 1, "O", 1e16, datetime(2023, 3, 1)),
        *[
            (5, 3, "O", 1.0, datetime(2023, 3, 1)),
            (6, None, "O", 1.0, datetime(2023, 3, 1)),
        ],
        (7, 1, "O", 1.0, None),
    ]
    job_args = land(data, "orders", orders), "KENYA", date(2023, 1, 1)
    assert [
        row["o_orderkey"]
        for row in collect_records(jobs.country_orders(spark, *job_args))
    ] == [3, 4, 2]
    amounts = collect_records(jobs.country_order_amounts(spark, *job_args))
    expected = [(3, None), (3, None), (4, None), (2, Decimal("2.68"))]
    assert [(row["order_id"], row["total_amount"]) for row in amounts] == expected
