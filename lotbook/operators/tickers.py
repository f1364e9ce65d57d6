"""The ticker dimension: listed companies with their sector, industry and market cap."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.dates import date_literal
from lotbook.functions.market import market_cap_class
from lotbook.functions.numbers import nan_as_null
from lotbook.operators.joins import lookup


def company_profiles(company_info: DataFrame) -> DataFrame:
    """Return each ticker's sector, industry, market cap and market-cap class.

    Falls back to `info_market_cap` only when `fast_market_cap` is null; NaN means no market cap and becomes null.
    """
    return company_info.selectExpr(
        "ticker",
        "sector",
        "industry",
        f"{nan_as_null('coalesce(fast_market_cap, info_market_cap)')} AS market_cap",
        f"{market_cap_class('market_cap')} AS market_cap_class",
    )


def ticker_dimension(
    listings: DataFrame,
    profiles: DataFrame,
    as_of: dt.date,
    watch_list: DataFrame | None = None,
) -> DataFrame:
    """Join listings to their company profiles, keeping only the tickers in `watch_list` if it is provided."""
    listed = listings.select("cik", "name", "ticker", "exchange")
    if watch_list is not None:
        listed = lookup(
            listed, watch_list.select("ticker").distinct(), ["ticker"], "left_semi"
        )
    return lookup(listed, profiles, ["ticker"]).selectExpr(
        "*", f"{date_literal(as_of)} AS as_of_date"
    )


def summarize_market_caps(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate ticker count and market cap by exchange, sector and class, counting each ticker once per exchange."""
    listed = (
        listings.filter("ticker IS NOT NULL").select("exchange", "ticker").distinct()
    )
    return (
        lookup(listed, profiles, ["ticker"])
        .groupBy("exchange", "sector", "market_cap_class")
        .agg(expr("count(*) AS tickers"), expr("sum(market_cap) AS total_market_cap"))
    )
