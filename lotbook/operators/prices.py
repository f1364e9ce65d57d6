"""The price table and derived datasets used for valuations and statistics."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotbook.conventions import MAX_PLAUSIBLE_RETURN
from lotbook.functions.dates import date_literal, days_between, month_of
from lotbook.operators.joins import apply_bloom_filter
from lotbook.operators.staging import (
    HAS_OPEN,
    NEWEST_VERSION,
    STAGED_PRICE_COLUMNS,
    group_bars_by_period,
    get_candidate_versions,
)
from lotbook.schemas import PRICE_VALUES

# Staged prices have one row per ticker and date, so the date range bounds each window partition regardless of skew.
TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY date"


def price_table(raw_prices: DataFrame, *, with_month: bool = False) -> DataFrame:
    """Return staged bars with each ticker's latest flagged. A null-dated bar is latest only if it is the only bar.

    Flag rows are unioned with the versions, so one shuffle deduplicates, flags and clusters the bars by month.
    `with_month` adds the `month` column, so the output can be written partitioned by month without another sort.
    """
    flags = get_price_watermarks(raw_prices).selectExpr(
        "ticker", "max_date AS date", "true AS is_flag"
    )
    versions = get_candidate_versions(raw_prices).unionByName(
        flags, allowMissingColumns=True
    )
    bars = group_bars_by_period(versions, raw_prices, month_of("date")).agg(
        expr("max(bar) AS bar"), expr("count(is_flag) > 0 AS is_latest_price")
    )
    staged = bars.selectExpr(
        *STAGED_PRICE_COLUMNS, "is_latest_price", "_period AS month"
    )
    return staged.select(
        "ticker",
        "date",
        *PRICE_VALUES,
        "is_latest_price",
        *(["month"] if with_month else []),
    )


def latest_versions(raw_prices: DataFrame) -> DataFrame:
    """Return the raw row for each ticker's latest bar in a single pass, without staging the other bars."""
    latest_bar_agg = expr(f"{NEWEST_VERSION} AS bar")
    latest = raw_prices.filter(HAS_OPEN).groupBy("ticker").agg(latest_bar_agg)
    return latest.selectExpr("ticker", "bar.*")


def get_latest_bars(raw_prices: DataFrame) -> DataFrame:
    """Return (ticker, date, close_price) for the bars that `price_table` flags as latest.

    Ranking versions requires a sort but computing watermarks does not, so most older rows are filtered out first.
    """
    candidates = apply_bloom_filter(
        raw_prices,
        get_price_watermarks(raw_prices).withColumnRenamed("max_date", "date"),
        "ticker, date",
    )
    return latest_versions(candidates).selectExpr(
        "ticker", "date", "close AS close_price"
    )


def get_price_watermarks(raw_prices: DataFrame) -> DataFrame:
    """Return each ticker's latest date with an open price as `max_date`, omitting tickers with no open prices."""
    return (
        raw_prices.filter(HAS_OPEN).groupBy("ticker").agg(expr("max(date) AS max_date"))
    )


def get_ticker_bars(prices: DataFrame, ticker: str) -> DataFrame:
    """Return one ticker's dated rows. With at most one row per day, the result is always small enough to broadcast."""
    return prices.filter(col("ticker") == ticker).filter("date IS NOT NULL")


def filter_dated_bars(prices: DataFrame) -> DataFrame:
    """Drop rows with a null ticker or date."""
    return prices.filter("ticker IS NOT NULL AND date IS NOT NULL")


def positive_closes(prices: DataFrame) -> DataFrame:
    """Return (ticker, date, close) for dated bars with a positive close, for computing ratios and returns."""
    return (
        filter_dated_bars(prices)
        .filter("close_price > 0")
        .selectExpr("ticker", "date", "close_price AS close")
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `previous_date` and the `daily_return` since then; both are null on a ticker's first bar."""
    return closes.selectExpr(
        "*",
        f"lag(date) OVER ({TICKER_DATE_WINDOW}) AS previous_date",
        f"close / lag(close) OVER ({TICKER_DATE_WINDOW}) - 1 AS daily_return",
    )


def plausible_returns(closes: DataFrame) -> DataFrame:
    """Compute daily returns, excluding outliers caused by stock splits and provider errors."""
    return with_returns(closes).filter(f"abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}D")


def forward_fill_closes(
    closes: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Forward-fill each ticker's close from its `price_date` to every calendar `date` in the range."""
    with_next_date = closes.selectExpr(
        "*", f"lead(date) OVER ({TICKER_DATE_WINDOW}) AS next_date"
    )
    fill_dates = days_between(
        f"greatest(date, {date_literal(start_date)})",
        f"least(next_date - 1, {date_literal(end_date)})",
    )
    return with_next_date.selectExpr(
        "ticker", "date AS price_date", "close", f"explode({fill_dates}) AS date"
    )
