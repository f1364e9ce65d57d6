"""Queries for listed companies and their profiles."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import tickers
from lotbook.queries.inputs import AS_OF, Inputs
from lotbook.sources.providers import parse_listings


def listing_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all listing payloads into one table of companies."""
    return parse_listings(Inputs(spark, data_dir).read("listing_payloads"))


def build_ticker_dimension(
    spark: SparkSession,
    data_dir: str,
    watch_list: DataFrame | None = None,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Enrich the listings in `watch_list` with sector, industry and size. Defaults to all symbols in the lots."""
    data = Inputs(spark, data_dir)
    if watch_list is None:
        watch_list = data.read("raw_positions").selectExpr("sym AS ticker")
    return tickers.ticker_dimension(
        listing_universe(spark, data_dir), data.profiles, as_of, watch_list
    )


def market_cap_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts and market caps by exchange, sector and market-cap class."""
    return tickers.summarize_market_caps(
        listing_universe(spark, data_dir), Inputs(spark, data_dir).profiles
    )
