"""Incrementally update the price report as quotes, currencies and rates arrive in any order."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.dedup import filter_newer
from quayside.operators.execution import (
    materialize,
    repartition_by_keys,
    run_concurrently,
)
from quayside.operators.joins import (
    get_distinct_keys,
    lookup_join,
    semi_join,
    anti_join,
)
from quayside.plans import prices
from quayside.plans.responses import FETCH_ORDER
from quayside.session import create_scratch_folder
from quayside.sinks.keyed import KeyedTable, RowFilter
from quayside.sources.tables import stream_table
from quayside.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_batches

_ENTRIES_TYPE = "ARRAY<STRUCT<key: STRING, value: DOUBLE>>"
_VERSION_FIELDS = "fetched_at TIMESTAMP, response_id BIGINT"
_QUOTE_SCHEMA = f"ticker STRING, date DATE, prices {_ENTRIES_TYPE}, {_VERSION_FIELDS}"
_CURRENCY_SCHEMA = f"ticker STRING, ticker_currency STRING, {_VERSION_FIELDS}"
_RATES_SCHEMA = (
    f"ticker_currency STRING, date DATE, rates {_ENTRIES_TYPE}, {_VERSION_FIELDS}"
)


class _StateUpdate(NamedTuple):
    """A feed's state table and the ``fresh`` rows that a batch will upsert into it.

    The ``is_changed`` column of ``fresh`` flags rows whose value differs from the stored one.
    """

    state: KeyedTable
    fresh: DataFrame

    def current(
        self, key_filter: RowFilter, pruning_keys: DataFrame | None
    ) -> DataFrame:
        """Return the feed's rows that match ``key_filter``, with the batch applied."""
        keys = self.state.keys
        retained = anti_join(
            self.state.read(key_filter, pruning_keys),
            get_distinct_keys(self.fresh, keys),
            keys,
        )
        upserts = key_filter(self.fresh).select(*retained.columns, "is_changed")
        return upserts.union(retained.withColumn("is_changed", F.lit(False))).drop(
            *FETCH_ORDER
        )

    def current_for(self, df: DataFrame, key: str) -> DataFrame:
        """Return the feed's rows whose ``key`` occurs in ``df``, with the batch applied."""
        lookup_keys = get_distinct_keys(df, [key])
        return self.current(
            lambda feed: semi_join(feed, lookup_keys, [key]), lookup_keys
        )

    def changed(self, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Return the distinct ``keys`` of the changed rows, with ``flag_col`` set to true."""
        return get_distinct_keys(self.fresh.filter("is_changed"), keys).withColumn(
            flag_col, F.lit(True)
        )


def stream_price_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_price_report`` as the price report over all data received so far.

    A batch rewrites rows only for quotes whose prices, currency or rates it changes.
    """
    out_dir = out_dir or create_scratch_folder(spark)

    def open_feed_state(name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(spark, f"{out_dir}/state/{name}", schema, keys, indexed=True)

    path = f"{out_dir}/live_price_report"
    report = KeyedTable(spark, path, prices.REPORT_SCHEMA, prices.QUOTE_KEY)
    states = [
        open_feed_state("quotes", _QUOTE_SCHEMA, "date", "ticker"),
        open_feed_state("currencies", _CURRENCY_SCHEMA, "ticker"),
        open_feed_state("rates", _RATES_SCHEMA, "date", "ticker_currency"),
    ]

    def process_batch(batch: DataFrame) -> None:
        upserts = run_concurrently(
            spark,
            *[partial(materialize, feed) for feed in prices.get_latest_feeds(batch)],
        )
        if report.exists():
            updates = run_concurrently(
                spark,
                *[
                    partial(_compute_state_update, *feed)
                    for feed in zip(states, upserts)
                ],
            )
            upserts, affected = [
                update.fresh for update in updates
            ], _get_affected_quotes(*updates)
        else:
            affected = prices.with_rates(*upserts)
        affected = materialize(repartition_by_keys(affected, *report.keys))
        report.merge(prices.build_price_report(affected), cleared=affected)
        # Write the state last, so a batch retried before this point detects the same changes.
        run_concurrently(
            spark, *[partial(state.merge, df) for state, df in zip(states, upserts)]
        )

    responses = stream_table(spark, data_dir, "api_responses", trigger.files_per_batch)
    price_responses = responses.filter("endpoint IN ('quote', 'ticker', 'rates')")
    run_batches(price_responses, process_batch, out_dir, "price_report", trigger)
    return report.read()


def _compute_state_update(state: KeyedTable, arrived: DataFrame) -> _StateUpdate:
    (value_col,) = set(state.schema.names) - {*state.keys, *FETCH_ORDER}
    existing = state.find(get_distinct_keys(arrived, state.keys))
    newer = filter_newer(arrived, existing, state.keys, FETCH_ORDER)
    upserts = newer.withColumn(
        "is_changed", ~F.equal_null(value_col, f"replaced.{value_col}")
    )
    return _StateUpdate(state, materialize(upserts.drop("replaced")))


def _get_affected_quotes(
    quotes: _StateUpdate, currencies: _StateUpdate, rates: _StateUpdate
) -> DataFrame:
    """Return the quotes affected by any change, with their rates, or null if none match any more.

    Each state table is filtered to the relevant tickers and dates before it is shuffled for a join.
    Quotes for all other dates are scanned only when a currency changes.
    """
    changes = [
        quotes.changed(prices.QUOTE_KEY, "new_quote"),
        currencies.changed(["ticker"], "new_currency"),
        rates.changed(["date"], "new_day"),
    ]

    def filter_by_changed_keys(df: DataFrame) -> DataFrame:
        for changed_keys in changes:
            df = lookup_join(df, changed_keys, changed_keys.columns[:-1])
        return df.filter("new_quote OR new_currency OR new_day")

    dates = None
    if currencies.fresh.filter("is_changed").isEmpty():
        dates = quotes.fresh.select("date").union(rates.fresh.select("date"))
    candidates = quotes.current(filter_by_changed_keys, dates).select(
        *prices.QUOTE_KEY, "prices", "is_changed"
    )
    candidates = materialize(lookup_join(candidates, changes[1], ["ticker"]))
    quotes_with_currency = prices.with_currency(
        candidates, currencies.current_for(candidates, "ticker")
    )
    daily_rates = rates.current_for(candidates, "date").withColumnRenamed(
        "is_changed", "new_rates"
    )
    quotes_with_rates = lookup_join(quotes_with_currency, daily_rates, prices.RATES_KEY)
    return quotes_with_rates.filter("is_changed OR new_currency OR new_rates")
