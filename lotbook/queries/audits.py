"""Data quality audits for stored prices and manually entered lots."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotbook.analytics import lot_audits, price_audits, repairs
from lotbook.operators.prices import get_price_watermarks
from lotbook.queries.inputs import AS_OF, Inputs
from lotbook.sources.scratch import checkpoint


def provider_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each ticker's stored closes and the providers' current closes."""
    data = Inputs(spark, data_dir)
    return price_audits.provider_drift(data.closes, data.offered)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's stored price history."""
    return price_audits.price_gaps(Inputs(spark, data_dir).read("raw_prices"))


def price_repair_plan(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Build the backfill plan that a repair run would use to fill price gaps and correct provider drift."""
    return repairs.build_backfill_plan(
        price_gaps(spark, data_dir), checkpoint(provider_drift(spark, data_dir)), today
    )


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for splits, inferred from persistent price jumps that match a common split ratio."""
    return repairs.split_adjusted_closes(Inputs(spark, data_dir).closes)


def stale_prices(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Find held tickers with missing or stale prices, which are candidates for the exclusion list."""
    data = Inputs(spark, data_dir)
    return price_audits.find_stale_prices(
        data.lots, get_price_watermarks(data.read("raw_prices")), as_of
    )


def bar_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid bars and persistent price jumps that suggest an unadjusted split."""
    return price_audits.find_bar_anomalies(Inputs(spark, data_dir).prices)


def trade_price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered buy and sell prices far outside the market range at the time of the trade."""
    data = Inputs(spark, data_dir)
    return lot_audits.find_trade_price_anomalies(data.lots, data.prices)


def duplicate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lots that were entered more than once under different IDs."""
    return lot_audits.find_duplicate_lots(Inputs(spark, data_dir).read("raw_positions"))


def symbol_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each symbol without prices to the most likely ticker that has prices."""
    data = Inputs(spark, data_dir)
    return lot_audits.symbol_typo_matches(
        data.lots, get_price_watermarks(data.read("raw_prices")).select("ticker")
    )
