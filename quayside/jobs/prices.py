"""Multi-currency stock price jobs: reporting, warehouse loads and analytics."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.constraints import filter_invalid, filter_valid
from quayside.operators.dedup import filter_newer
from quayside.operators.execution import (
    materialize,
    get_shuffle_partitions,
    repartition_by_keys,
    run_concurrently,
)
from quayside.operators.joins import get_distinct_keys
from quayside.plans import price_warehouse as warehouse
from quayside.plans import prices
from quayside.plans.responses import FETCH_ORDER
from quayside.session import create_scratch_folder
from quayside.sinks.bucketed import BucketedTable
from quayside.sinks.files import overwrite_csv, overwrite_table
from quayside.sinks.keyed import KeyedTable
from quayside.sinks.log import AppendLog
from quayside.sources.tables import read_table

_VERSION_SCHEMA = "date DATE, symbol STRING, fetched_at TIMESTAMP, response_id BIGINT"


def open_daily_fact(spark: SparkSession, out_dir: str) -> BucketedTable:
    """Open ``daily_price_fact``, whose catalog name is ``stock_daily_price``.

    The table is bucketed by date, so a load touches only the buckets of the incoming dates.
    """
    path = f"{out_dir}/daily_price_fact"
    schema = warehouse.DAILY_FACT_SCHEMA
    return BucketedTable(spark, path, "stock_daily_price", schema, ["date", "symbol"])


def price_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tickers: Sequence[str] = (),
    dates: Sequence[date] = (),
    currencies: Sequence[str] = (),
) -> DataFrame:
    """Convert every quoted price into every currency that has a rate on the quote's date.

    Overwrites the CSV dataset ``price_report`` and writes invalid responses, with the rejection
    reason, to ``price_rejects``. Empty ``tickers``, ``dates`` or ``currencies`` means no filter.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    responses = _read_api_responses(spark, data_dir)
    quotes, ticker_currencies, rates = feeds = run_concurrently(
        spark,
        lambda: materialize(
            prices.filter_feed(prices.parse_quotes(responses), tickers, dates)
        ),
        lambda: materialize(
            prices.filter_feed(prices.parse_currencies(responses), tickers)
        ),
        lambda: materialize(
            prices.filter_feed(prices.parse_rates(responses), dates=dates)
        ),
    )
    quotes_with_rates = prices.with_rates(
        prices.get_latest_quotes(quotes),
        prices.get_latest_currencies(ticker_currencies),
        prices.filter_currencies(prices.get_latest_rates(rates), currencies),
    )
    report = prices.build_price_report(
        materialize(repartition_by_keys(quotes_with_rates, *prices.QUOTE_KEY))
    )
    rejects = [
        filter_invalid(feed).selectExpr("response_id", "broken_rule AS reason")
        for feed in feeds
    ]
    run_concurrently(
        spark,
        lambda: overwrite_csv(report, f"{out_dir}/price_report"),
        lambda: overwrite_table(
            reduce(DataFrame.union, rejects), f"{out_dir}/price_rejects"
        ),
    )
    return report


def price_report_selected(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = ("EUR", "GBP")
) -> DataFrame:
    """Return the price report for the given target currencies without writing it."""
    feeds = prices.get_latest_feeds(
        _read_api_responses(spark, data_dir), currencies=currencies
    )
    return prices.build_price_report(prices.with_rates(*feeds))


def price_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the converted prices into a star schema and return the fact table.

    Creates or overwrites these tables under ``price_star``: ``fact``, ``date_dimension``,
    ``stock_dimension``, ``currency_dimension``, and ``quarantine`` for rows that exceed the fact
    table's length or numeric limits. Fact files are sorted by date, so date filters can skip most
    of them.
    """
    star_dir = f"{out_dir or create_scratch_folder(spark)}/price_star"
    responses = _read_api_responses(spark, data_dir)
    quotes_with_rates = materialize(warehouse.get_exact_quotes_with_rates(responses))
    by_date = quotes_with_rates.repartitionByRange(
        get_shuffle_partitions(spark), "date", "ticker"
    )
    validated = warehouse.validate_conversions(
        by_date.sortWithinPartitions("date", "ticker")
    )
    rejects = warehouse.get_rejected_conversions(quotes_with_rates)
    currencies = warehouse.add_missing_currencies(
        warehouse.currency_dimension(responses), quotes_with_rates
    )
    fact, *_ = run_concurrently(
        spark,
        lambda: overwrite_table(
            warehouse.build_converted_price_fact(validated), f"{star_dir}/fact"
        ),
        lambda: overwrite_table(rejects, f"{star_dir}/quarantine"),
        lambda: overwrite_table(
            warehouse.build_date_dimension(quotes_with_rates),
            f"{star_dir}/date_dimension",
        ),
        lambda: overwrite_table(
            warehouse.stock_dimension(responses), f"{star_dir}/stock_dimension"
        ),
        lambda: overwrite_table(currencies, f"{star_dir}/currency_dimension"),
    )
    return fact


def daily_price_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest quotes into ``daily_price_fact``, one wide row per date and symbol.

    A quote is applied only if it was fetched after the last one loaded for its key. If invalid,
    it goes to ``daily_price_quarantine`` with the violated rule, and the existing row is deleted.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    fact = open_daily_fact(spark, out_dir)
    keys = fact.keys
    state_path = f"{out_dir}/state/daily_price_versions"
    versions = KeyedTable(spark, state_path, _VERSION_SCHEMA, keys, indexed=True)
    quotes = materialize(
        warehouse.validate_daily_prices(_read_api_responses(spark, data_dir))
    )
    if versions.exists():
        loaded_versions = versions.find(get_distinct_keys(quotes, keys))
        quotes = materialize(
            filter_newer(quotes, loaded_versions, keys, FETCH_ORDER).drop("replaced")
        )
    schema = quotes.schema.toNullable().toDDL()
    quarantine = AppendLog(
        spark, f"{out_dir}/daily_price_quarantine", schema, ["response_id"]
    )
    run_concurrently(
        spark,
        lambda: fact.merge(filter_valid(quotes), cleared=filter_invalid(quotes)),
        lambda: quarantine.append(filter_invalid(quotes)),
    )
    # Commit the versions last so that a retry after a failure picks up the same changes.
    versions.merge(quotes)
    return fact.read()


def fx_rate_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``fx_rates`` with the latest rates for each base currency and date."""
    rates = prices.get_latest_rates(
        prices.parse_rates(_read_api_responses(spark, data_dir))
    )
    fx_rates = prices.unpivot_rates(
        rates.selectExpr("ticker_currency AS base", "date", "rates")
    )
    return overwrite_table(
        fx_rates, f"{out_dir or create_scratch_folder(spark)}/fx_rates"
    )


def stock_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``stock_dimension`` with each requested ticker and its trading currency."""
    stocks = warehouse.stock_dimension(_read_api_responses(spark, data_dir))
    return overwrite_table(
        stocks, f"{out_dir or create_scratch_folder(spark)}/stock_dimension"
    )


def currency_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``currency_dimension`` with every currency the rate provider has ever listed."""
    currencies = warehouse.currency_dimension(_read_api_responses(spark, data_dir))
    return overwrite_table(
        currencies, f"{out_dir or create_scratch_folder(spark)}/currency_dimension"
    )


def quote_prices_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the latest quotes to one row per price type, without currency conversion."""
    quotes = prices.get_latest_quotes(
        prices.parse_quotes(_read_api_responses(spark, data_dir))
    )
    return prices.unpivot_prices(quotes.select("ticker", "date", "prices"))


def asof_close_prices(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Convert closing prices at the latest rate as of each date, forward-filling missing rates."""
    feeds = prices.get_latest_feeds(_read_api_responses(spark, data_dir), ["close"])
    return prices.convert_at_last_known_rates(*feeds, max_age_days).select(
        "ticker",
        "date",
        "currency",
        "ticker_currency",
        "price",
        "rate_date",
        "exchange_rate",
        "currency_price",
    )


def constant_currency_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full price history at the latest rates to exclude exchange-rate effects."""
    return prices.convert_at_constant_rates(
        *prices.get_latest_feeds(_read_api_responses(spark, data_dir))
    )


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day change of each price in each currency."""
    return prices.compute_price_changes(
        prices.with_rates(
            *prices.get_latest_feeds(_read_api_responses(spark, data_dir))
        )
    )


def currency_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stock's return per investor currency into price and exchange-rate effects."""
    feeds = prices.get_latest_feeds(_read_api_responses(spark, data_dir), ["close"])
    return prices.compute_performance(
        prices.build_price_report(prices.with_rates(*feeds))
    )


def price_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested ticker-date pairs that are missing or incomplete in the report, and why."""
    return prices.find_coverage_gaps(_read_api_responses(spark, data_dir))


def audit_price_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both price fact tables' rejections by first violated rule, without loading data."""
    return warehouse.audit_constraints(_read_api_responses(spark, data_dir))


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")
