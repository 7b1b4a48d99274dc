"""Fact and dimension tables for the price warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.functions.numbers import round_to_decimal, whole_number
from quayside.operators.constraints import (
    Rules,
    filter_invalid,
    validate,
    max_length,
    not_null,
    filter_valid,
)
from quayside.operators.dedup import keep_latest
from quayside.operators.execution import with_expensive_column
from quayside.plans import prices
from quayside.plans.responses import FETCH_ORDER

CODE_LENGTH = 10
STATUS_LENGTH = 50
CONVERTED_TYPE = "decimal(18,6)"
DAILY_DIGITS = (10, 2)

DAILY_FACT_SCHEMA = """
    date DATE, status STRING, symbol STRING, open_price DECIMAL(10,2), close_price DECIMAL(10,2),
    high_price DECIMAL(10,2), low_price DECIMAL(10,2), after_hours_price DECIMAL(10,2),
    pre_market_price DECIMAL(10,2), volume BIGINT"""
DAILY_REQUIRED = (
    "status",
    "volume",
    "open_price",
    "close_price",
    "high_price",
    "low_price",
)


def _parse_amount(variant: Column) -> Column:
    """Parse a number into a struct of its raw value and its rounded decimal (null on overflow)."""
    rounded = js.number(variant, CONVERTED_TYPE)
    return F.struct(js.number(variant).alias("given"), rounded.alias("rounded"))


def _overflow_rules(*amount_cols: str) -> Rules:
    """Build overflow rules that only evaluate decimal arithmetic for amounts near the limit."""
    return {
        f"too_large:{name}": F.expr(
            f"abs({name}.given) > 1e11 AND {name}.rounded IS NULL"
        )
        for name in amount_cols
    }


def get_exact_quotes_with_rates(responses: DataFrame) -> DataFrame:
    """Join quotes to their rates, rounding each number from its exact digits, not from a double."""
    quotes = prices.get_latest_quotes(
        prices.parse_quotes(responses, price_schema="VARIANT")
    )
    amounts = F.transform(
        "prices", lambda price: price.withField("value", _parse_amount(price["value"]))
    )
    return prices.with_rates(
        quotes.withColumn("prices", amounts),
        prices.get_latest_currencies(prices.parse_currencies(responses)),
        prices.get_latest_rates(prices.parse_rates(responses), _parse_amount),
    )


def validate_conversions(quotes_with_rates: DataFrame) -> DataFrame:
    """Explode quotes to one row per price and currency, and check the fact table's constraints.

    Expects the output of ``get_exact_quotes_with_rates``.
    """
    with_date_id = quotes_with_rates.withColumn("date_id", date_id("date"))
    converted_price = F.struct(
        F.expr("price.given * exchange_rate.given AS given"),
        F.expr(
            f"try_cast(price.rounded * exchange_rate.rounded AS {CONVERTED_TYPE}) AS rounded"
        ),
    )
    unpivoted = prices.unpivot_rates(prices.unpivot_prices(with_date_id))
    conversions = unpivoted.withColumn("currency_price", converted_price)
    length_rules = max_length(
        dict.fromkeys(["ticker", "ticker_currency", "currency"], CODE_LENGTH)
    )
    return validate(
        conversions,
        length_rules | _overflow_rules("price", "exchange_rate", "currency_price"),
    )


def get_rejected_conversions(quotes_with_rates: DataFrame) -> DataFrame:
    """Return conversions that fail validation, exploding only the quotes that could fail."""

    def max_abs_sql(array_col: str) -> str:
        return f"greatest(array_max(transform({array_col}, amount -> abs(amount.value.given))), 1)"

    codes_sql = "concat(array(ticker, ticker_currency), rates.key)"
    candidates = quotes_with_rates.filter(
        f"{max_abs_sql('prices')} * {max_abs_sql('rates')} > 1e11"
        f" OR exists({codes_sql}, code -> length(code) > {CODE_LENGTH})"
    )
    return filter_invalid(validate_conversions(candidates))


def build_converted_price_fact(validated: DataFrame) -> DataFrame:
    """Build fact rows from valid conversions.

    Each ID is derived from the row's natural key, so it is stable across reruns.
    """
    return filter_valid(validated).selectExpr(
        # The length prefix prevents ID collisions when a ticker contains the separator.
        "concat_ws(':', date_id, price_type, length(ticker), ticker, currency) AS fact_id",
        "date_id",
        "ticker AS ticker_symbol",
        "price_type",
        "ticker_currency",
        "price.rounded AS price",
        "currency AS target_currency",
        "exchange_rate.rounded AS exchange_rate",
        "currency_price.rounded AS currency_price",
    )


def validate_daily_prices(responses: DataFrame) -> DataFrame:
    """Return the latest quote per symbol and date as a wide row, validated for the daily fact."""
    price_keys = prices.PRICE_KEYS
    numeric_keys = ["volume", *price_keys.values()]
    quotes = prices.parse_quotes(
        responses, extra_keys=["status"], exact_keys=numeric_keys
    )
    wide_quotes = prices.get_latest_quotes(quotes).withColumns(
        {
            "symbol": F.col("ticker"),
            "status": js.string(F.col("status")),
            "volume": whole_number(F.col("volume")),
            **{
                f"{name}_price": round_to_decimal(F.col(key), *DAILY_DIGITS)
                for name, key in price_keys.items()
            },
        }
    )
    overflow_rules = {
        f"too_large:{name}_price": F.isnull(f"{name}_price") & F.isnotnull(key)
        for name, key in price_keys.items()
    }
    length_rules = max_length({"symbol": CODE_LENGTH, "status": STATUS_LENGTH})
    validated = validate(
        wide_quotes, overflow_rules | not_null(DAILY_REQUIRED) | length_rules
    )
    return validated.drop("ticker", "prices", *price_keys.values())


def audit_constraints(responses: DataFrame) -> DataFrame:
    """Summarize what a load would quarantine per fact and rule: rows, tickers and date range."""
    rejected_conversions = get_rejected_conversions(
        get_exact_quotes_with_rates(responses)
    )
    rejected_daily = filter_invalid(validate_daily_prices(responses))
    return (
        rejected_conversions.selectExpr(
            "'converted' AS fact", "broken_rule AS rule", "ticker", "date"
        )
        .union(
            rejected_daily.selectExpr(
                "'daily' AS fact", "broken_rule AS rule", "symbol", "date"
            )
        )
        .groupBy("fact", "rule")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT ticker) AS n_tickers"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
        )
    )


def date_id(date_col: str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.day(date_col)


def build_date_dimension(quotes_with_rates: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per quote date. Monday is day 1 of the week."""
    dates = (
        quotes_with_rates.select("date")
        .distinct()
        .select(date_id("date").alias("date_id"), "date")
    )
    return dates.selectExpr(
        "*",
        "year(date) AS year",
        "quarter(date) AS quarter",
        "month(date) AS month",
        "day(date) AS day",
        "weekday(date) + 1 AS day_of_week",
    )


def stock_dimension(responses: DataFrame) -> DataFrame:
    """Return every requested ticker with its latest currency and its distinct currency count."""
    ticker_currencies = (
        filter_valid(prices.parse_currencies(responses))
        .groupBy("ticker", "ticker_currency")
        .agg(F.max(F.struct(*FETCH_ORDER)).alias("last_given"))
        .groupBy("ticker")
        .agg(
            F.expr("max_by(ticker_currency, last_given) AS ticker_currency"),
            F.expr("count(*) AS n_currencies"),
        )
    )
    requests = responses.filter("endpoint IN ('ticker', 'quote')")
    requested_tickers = requests.selectExpr("request_key AS ticker")
    return (
        requested_tickers.distinct()
        .join(ticker_currencies, "ticker", "left")
        .selectExpr(
            "ticker AS ticker_symbol",
            "ticker_currency",
            "nvl(n_currencies, 0) AS n_currencies",
        )
    )


def currency_dimension(responses: DataFrame) -> DataFrame:
    """Return every currency ever listed with its latest name, flagging those in the latest list."""
    successful = responses.filter("endpoint = 'currencies' AND status_code = 200")
    names = js.parse("body", "VARIANT", lambda body: js.parse_entries(body, js.string))
    snapshots = (
        with_expensive_column(successful, "names", names)
        .filter("NOT arrays_overlap(names.key, array('error', 'errors'))")
        .select(F.struct(*FETCH_ORDER).alias("version"), "names")
    )
    entries = snapshots.selectExpr(
        "version", "inline(names) AS (currency_code, currency_name)"
    )
    latest_names = keep_latest(
        entries.filter("currency_name IS NOT NULL"), ["currency_code"], ["version"]
    )
    is_current = F.col("version") == snapshots.agg(F.max("version")).scalar()
    return latest_names.select(
        "currency_code", "currency_name", is_current.alias("is_current")
    )


def add_missing_currencies(
    dimension: DataFrame, quotes_with_rates: DataFrame
) -> DataFrame:
    """Add a row with a null name for each currency the quotes use but the provider never listed."""
    used_codes = quotes_with_rates.selectExpr(
        "explode(array_append(rates.key, ticker_currency)) AS currency_code"
    )
    return dimension.join(used_codes.distinct(), "currency_code", "full").fillna(
        {"is_current": False}
    )
