"""User and order jobs: load the users CSV and query recent orders by country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import users
from quayside.session import create_scratch_folder
from quayside.sinks.published import PublishedTable
from quayside.sources.csv import read_csv
from quayside.sources.tables import read_table

USERS_SCHEMA = "id BIGINT, name STRING, email STRING"

COUNTRY = "NATION_3"
ORDERS_AFTER = date(1998, 1, 1)


def users_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "users"
) -> DataFrame:
    """Read ``users.csv``, clean the email addresses, and overwrite the catalog table ``table``.

    Accepts LF or CRLF line endings. If the source is missing or malformed, or the write is
    interrupted, the job fails and the existing table is left unchanged.
    """
    raw_users = read_csv(spark, f"{data_dir}/users.csv", USERS_SCHEMA)
    path = f"{out_dir or create_scratch_folder(spark)}/tables/{table}"
    target = PublishedTable(spark, path, table, USERS_SCHEMA)
    target.replace(users.clean_emails(raw_users))
    target.take_name()
    return target.read()


def country_orders(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    after: date = ORDERS_AFTER,
) -> DataFrame:
    """Return orders placed by users in ``country`` after the given date, newest first."""
    return _read_recent_orders(spark, data_dir, country, after, "left_semi")


def country_order_amounts(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    after: date = ORDERS_AFTER,
) -> DataFrame:
    """Join a country's recent orders to their users and return order ID, user, date and amount."""
    return users.format_order_amounts(
        _read_recent_orders(spark, data_dir, country, after, "inner")
    )


def _read_recent_orders(
    spark: SparkSession, data_dir: str, country: str, after: date, how: str
) -> DataFrame:
    table_names = ("orders", "customer", "nation")
    orders, customers, nations = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return users.get_recent_orders(
        orders,
        users.get_customer_keys_by_country(customers, nations, country),
        after,
        how,
    )
