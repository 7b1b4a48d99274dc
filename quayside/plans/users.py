"""Transformations for users and their orders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import fold
from quayside.operators.joins import lookup_join


def clean_emails(users: DataFrame) -> DataFrame:
    """Trim and lowercase email addresses without validating them."""
    return users.withColumn("email", fold("email"))


def get_customer_keys_by_country(
    customers: DataFrame, nations: DataFrame, country: str
) -> DataFrame:
    """Return the keys of customers in the given country."""
    nation_keys = nations.filter(F.col("n_name") == country).selectExpr(
        "n_nationkey AS c_nationkey"
    )
    return customers.join(nation_keys, "c_nationkey", "left_semi").select("c_custkey")


def get_recent_orders(
    orders: DataFrame, customers: DataFrame, cutoff_date: date, join_type: str
) -> DataFrame:
    """Return orders placed by ``customers`` after ``cutoff_date`` (exclusive), newest first.

    A ``left_semi`` join returns each order once; an ``inner`` join returns it once per matching
    customer row. The order key breaks ties so that sorting a skewed date is spread across tasks.
    """
    start_ts = F.lit(cutoff_date + timedelta(days=1)).cast("timestamp_ntz")
    recent_orders = orders.filter(F.col("o_orderdate") >= start_ts)
    matched = lookup_join(
        recent_orders,
        customers.selectExpr("c_custkey AS o_custkey"),
        ["o_custkey"],
        join_type,
    )
    return matched.select(*orders.columns).orderBy(F.desc("o_orderdate"), "o_orderkey")


def format_order_amounts(orders: DataFrame) -> DataFrame:
    """Format orders for reporting. Non-finite or overflowing amounts become null."""
    return orders.selectExpr(
        "o_orderkey AS order_id",
        "o_custkey AS user_id",
        "to_date(o_orderdate) AS order_date",
        "try_cast(o_totalprice AS DECIMAL(18,2)) AS total_amount",
    )
