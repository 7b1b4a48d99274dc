"""Build multi-currency prices from landed quotes, ticker details and exchange rates.

A quote's prices and a response's rates each stay in a single array until the last step, so
shuffles and joins move one row per quote rather than one per price and currency.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import strict_json as js
from quayside.functions.numbers import parse_date
from quayside.functions.text import is_non_empty
from quayside.operators.constraints import Rules, validate, filter_valid
from quayside.operators.dedup import keep_latest
from quayside.operators.execution import repartition_by_keys, with_expensive_column
from quayside.operators.joins import lookup_join
from quayside.plans.responses import FETCH_ORDER, successful_body, has_bad_status

# Maps each price type to its JSON key in the quote body.
PRICE_KEYS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "after_hours": "afterHours",
    "pre_market": "preMarket",
}
PRICE_TYPES = tuple(PRICE_KEYS)

QUOTE_KEY = ("ticker", "date")
RATES_KEY = ("ticker_currency", "date")

REPORT_SCHEMA = """
    date DATE, ticker STRING, price_type STRING, ticker_currency STRING, price DOUBLE,
    currency STRING, exchange_rate DOUBLE, currency_price DOUBLE"""


def parse_quotes(
    responses: DataFrame,
    price_types: Sequence[str] = PRICE_TYPES,
    price_schema: str = "DOUBLE",
    extra_keys: Sequence[str] = (),
    exact_keys: Sequence[str] = (),
) -> DataFrame:
    """Parse quote responses into ``ticker``, ``date`` and ``prices``, and validate them.

    ``prices`` has one ``(key, value)`` entry for each of ``price_types``. The value is null if the
    field is not numeric, and the whole entry is null if the key is missing. ``extra_keys`` are
    extracted as variant columns, and ``exact_keys`` as number literals that preserve every digit.
    """
    fields = {"symbol": "VARIANT", "from": "STRING"}
    fields |= {
        PRICE_KEYS[name]: price_schema for name in ["open", "close", *price_types]
    }
    fields |= dict.fromkeys([*extra_keys, *exact_keys], "VARIANT")
    schema = ", ".join(f"`{key}`: {data_type}" for key, data_type in fields.items())
    quote = F.col("payload")

    def has_key(key: str) -> Column:
        return js.has_key("body", quote, key)

    def build_price_entry(price_type: str) -> Column:
        entry = F.struct(
            F.lit(price_type).alias("key"), quote[PRICE_KEYS[price_type]].alias("value")
        )
        return F.when(has_key(PRICE_KEYS[price_type]), entry)

    columns = {
        "ticker": js.string(quote["symbol"]),
        "date": parse_date(quote["from"]),
        "prices": F.array(*map(build_price_entry, price_types)),
        **{key: quote[key] for key in extra_keys},
        **{
            key: js.extract_number_literal("body", key, quote[key])
            for key in exact_keys
        },
    }
    rules = {
        "no_prices": ~(has_key("open") & has_key("close")),
        "no_symbol": F.isnull("ticker"),
        "bad_date": F.isnull("date"),
    }
    return _parse_endpoint(responses, "quote", f"STRUCT<{schema}>", columns, rules)


def parse_currencies(responses: DataFrame) -> DataFrame:
    """Parse ticker responses into ``ticker`` and ``ticker_currency``, and validate them."""
    schema = "STRUCT<results: STRUCT<currency_name: VARIANT>>"
    currency = F.upper(js.string(F.col("payload.results.currency_name")))
    columns = {"ticker": F.col("request_key"), "ticker_currency": currency}
    rules = {"no_currency": ~is_non_empty("ticker_currency")}
    return _parse_endpoint(responses, "ticker", schema, columns, rules)


def parse_rates(responses: DataFrame) -> DataFrame:
    """Parse and validate rates responses as ``ticker_currency``, ``date`` and variant ``rates``."""
    columns = {
        "ticker_currency": F.upper("request_key"),
        "date": F.col("request_date"),
        "rates": F.col("payload.rates"),
    }
    rules = {"no_rates": ~js.has_entries(F.col("rates")), "bad_date": F.isnull("date")}
    return _parse_endpoint(responses, "rates", "STRUCT<rates: VARIANT>", columns, rules)


def _parse_endpoint(
    responses: DataFrame,
    endpoint: str,
    schema: str,
    columns: dict[str, Column],
    rules: Rules,
) -> DataFrame:
    endpoint_responses = responses.filter(F.col("endpoint") == endpoint)
    parsed = with_expensive_column(
        endpoint_responses, "payload", js.parse(successful_body(), schema)
    ).withColumns(columns)
    rules = {
        "bad_status": has_bad_status(),
        "not_json_object": F.isnull("payload"),
        **rules,
    }
    return validate(parsed, rules).select(*columns, *FETCH_ORDER, "broken_rule")


def get_latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest valid quote for each ticker and date."""
    return keep_latest(filter_valid(quotes), QUOTE_KEY, FETCH_ORDER)


def get_latest_currencies(currencies: DataFrame) -> DataFrame:
    """Return the latest valid currency for each ticker, ignoring any later failed responses."""
    return keep_latest(filter_valid(currencies), ["ticker"], FETCH_ORDER)


def get_latest_rates(
    rates: DataFrame, parse_rate: js.VariantReader = js.number
) -> DataFrame:
    """Return the latest valid rates for each base currency and date as key-value entries.

    Rates are never merged across responses. Many runs fetch the same rates, so responses are
    deduplicated before their entries are parsed.
    """
    latest = keep_latest(filter_valid(rates), RATES_KEY, FETCH_ORDER)
    return latest.withColumn("rates", js.parse_entries(F.col("rates"), parse_rate))


def filter_feed(
    feed: DataFrame, tickers: Collection[str] = (), dates: Collection[date] = ()
) -> DataFrame:
    """Filter a feed by ticker and date, always keeping invalid rows. Empty filters are ignored."""
    for col_name, allowed_values in (("ticker", tickers), ("date", dates)):
        if allowed_values:
            feed = feed.filter(
                F.col(col_name).isin(*allowed_values) | F.isnotnull("broken_rule")
            )
    return feed


def filter_currencies(rates: DataFrame, currencies: Collection[str] = ()) -> DataFrame:
    """Keep the rates for the given target currencies, or all rates if none are given."""
    if not currencies:
        return rates
    return rates.withColumn(
        "rates", F.filter("rates", lambda rate: rate["key"].isin(*currencies))
    )


def with_currency(
    quotes: DataFrame, currencies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the currency that each quote's ticker trades in."""
    return lookup_join(
        quotes, currencies.select("ticker", "ticker_currency"), ["ticker"], how
    )


def with_rates(quotes: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Join quotes to rates on currency and date, dropping quotes with no currency or no rates."""
    quotes_with_currency = with_currency(
        quotes.select(*QUOTE_KEY, "prices"), currencies
    )
    return lookup_join(
        quotes_with_currency, rates.select(*RATES_KEY, "rates"), RATES_KEY, "inner"
    )


def get_latest_feeds(
    responses: DataFrame,
    price_types: Sequence[str] = PRICE_TYPES,
    currencies: Collection[str] = (),
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the latest quotes, ticker currencies and rates from the landed responses."""
    return (
        get_latest_quotes(parse_quotes(responses, price_types)),
        get_latest_currencies(parse_currencies(responses)),
        filter_currencies(get_latest_rates(parse_rates(responses)), currencies),
    )


def unpivot_prices(quotes: DataFrame) -> DataFrame:
    """Explode ``prices`` into ``price_type`` and ``price`` rows, skipping missing price types."""
    unpivoted = quotes.selectExpr(
        "* EXCEPT (prices)", "inline(prices) AS (price_type, price)"
    )
    return unpivoted.filter("price_type IS NOT NULL")


def unpivot_rates(rates: DataFrame) -> DataFrame:
    """Explode ``rates`` into ``currency`` and ``exchange_rate`` rows."""
    return rates.selectExpr(
        "* EXCEPT (rates)", "inline(rates) AS (currency, exchange_rate)"
    )


def build_price_report(quotes_with_rates: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each quote's prices into every currency it has a rate for, without rounding."""
    return unpivot_rates(unpivot_prices(quotes_with_rates)).selectExpr(
        "date",
        "ticker",
        "price_type",
        "ticker_currency",
        "price",
        "currency",
        "exchange_rate",
        "price * exchange_rate AS currency_price",
        *extra_columns,
    )


def convert_at_constant_rates(
    quotes: DataFrame, currencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the price report using each base currency's most recent rates for all dates."""
    latest_rates = keep_latest(rates, ["ticker_currency"], ["date"])
    latest_rates = latest_rates.selectExpr(
        "ticker_currency", "date AS rate_date", "rates"
    )
    quotes_with_currency = with_currency(quotes, currencies)
    quotes_with_rates = lookup_join(
        quotes_with_currency, latest_rates, ["ticker_currency"], "inner"
    )
    return build_price_report(
        repartition_by_keys(quotes_with_rates, *QUOTE_KEY), "rate_date"
    )


def convert_at_last_known_rates(
    quotes: DataFrame, currencies: DataFrame, rates: DataFrame, max_age_days: int
) -> DataFrame:
    """Convert each price at the latest rate as of its quote date, up to ``max_age_days`` old.

    Each rate is forward-filled until the next one, so quotes only need an equi-join on date.
    Each window partition holds one currency pair, with one row per day.
    """
    pair_window = Window.partitionBy("ticker_currency", "currency").orderBy("rate_date")
    next_rate_date = F.lead("rate_date").over(pair_window)
    last_valid_date = F.least(
        F.date_sub(next_rate_date, 1), F.date_add("rate_date", max_age_days)
    )
    daily_rates = (
        unpivot_rates(rates.selectExpr("ticker_currency", "date AS rate_date", "rates"))
        .filter("exchange_rate IS NOT NULL")
        .withColumn("last_day", last_valid_date)
        .selectExpr(
            "* EXCEPT (last_day)", "explode(sequence(rate_date, last_day)) AS date"
        )
    )
    prices = unpivot_prices(with_currency(quotes, currencies)).filter(
        "price IS NOT NULL"
    )
    prices_with_rates = lookup_join(prices, daily_rates, RATES_KEY, "inner")
    return prices_with_rates.withColumn(
        "currency_price", F.expr("price * exchange_rate")
    )


def compute_price_changes(quotes_with_rates: DataFrame) -> DataFrame:
    """Compute the change in each converted price since its previous non-null value.

    Quotes are repartitioned by ticker before being exploded, so the window does not shuffle the
    report rows. Each ticker has one quote per day, regardless of how often it was fetched.
    """
    price_window = Window.partitionBy("ticker", "price_type", "currency").orderBy(
        "date"
    )
    return (
        build_price_report(repartition_by_keys(quotes_with_rates, "ticker"))
        .filter("currency_price IS NOT NULL")
        .select(
            "ticker",
            "price_type",
            "currency",
            "date",
            "currency_price",
            F.lag("date").over(price_window).alias("previous_date"),
            F.lag("currency_price").over(price_window).alias("previous_price"),
        )
        .withColumn("change", F.expr("currency_price - previous_price"))
        .withColumn("change_ratio", F.try_divide("change", "previous_price"))
    )


def compute_performance(close_prices: DataFrame) -> DataFrame:
    """Compute price, rate and total growth from the first to last date per ticker and currency."""

    def compute_growth(col_name: str) -> Column:
        return F.try_divide(F.max_by(col_name, "date"), F.min_by(col_name, "date"))

    return (
        close_prices.filter("price > 0 AND exchange_rate > 0")
        .groupBy("ticker", "currency")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            compute_growth("price").alias("price_growth"),
            compute_growth("exchange_rate").alias("rate_growth"),
            compute_growth("currency_price").alias("total_growth"),
        )
    )


def find_coverage_gaps(responses: DataFrame) -> DataFrame:
    """Find requested ticker-date pairs with missing or incomplete data, and the first reason."""

    def has_null_value(entries_col: str) -> Column:
        return F.exists(
            entries_col, lambda entry: F.isnotnull(entry) & F.isnull(entry["value"])
        )

    requests = (
        responses.filter("endpoint = 'quote' AND request_date IS NOT NULL")
        .selectExpr("request_key AS ticker", "request_date AS date")
        .groupBy(*QUOTE_KEY)
        .agg(F.expr("count(*) AS attempts"))
    )
    quotes = get_latest_quotes(
        parse_quotes(responses).withColumn("null_prices", has_null_value("prices"))
    )
    rates = get_latest_rates(parse_rates(responses)).withColumn(
        "null_rates", has_null_value("rates")
    )
    requests_with_quotes = requests.join(
        quotes.select(*QUOTE_KEY, "null_prices"), list(QUOTE_KEY), "left"
    )
    requests_with_currency = with_currency(
        requests_with_quotes, get_latest_currencies(parse_currencies(responses)), "left"
    )
    requests_with_rates = lookup_join(
        requests_with_currency, rates.select(*RATES_KEY, "null_rates"), RATES_KEY
    )
    gap_rules = {
        "no_quote": F.isnull("null_prices"),
        "no_currency": F.isnull("ticker_currency"),
        "no_rates": F.isnull("null_rates"),
        "null_value": F.expr("null_prices OR null_rates"),
    }
    gaps = validate(requests_with_rates, gap_rules).filter("broken_rule IS NOT NULL")
    return gaps.selectExpr(*QUOTE_KEY, "broken_rule AS reason", "attempts")
