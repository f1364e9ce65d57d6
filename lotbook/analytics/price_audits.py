"""Data quality checks for gaps, anomalies and drift in stored prices."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotbook.functions.dates import date_literal
from lotbook.functions.market import is_eod_ticker
from lotbook.operators.prices import filter_dated_bars
from lotbook.operators.staging import HAS_OPEN
from lotbook.sources.scratch import checkpoint

DRIFT_TOLERANCE = 0.001
STALE_AFTER_DAYS = 30
SPIKE_FACTOR = 5
LEVEL_SHIFT_FACTOR = 1.8

ADJACENT_CLOSE_WINDOW = "PARTITION BY ticker, close > 0 ORDER BY date"

SPIKE_CONDITION = f"""close > 0 AND before_1 IS NOT NULL AND after_1 IS NOT NULL AND (
    close >= {SPIKE_FACTOR} * greatest(before_1, after_1) OR least(before_1, after_1) >= {SPIKE_FACTOR} * close)"""

LEVEL_SHIFT_CONDITION = f"""close > 0 AND before_2 IS NOT NULL AND after_1 IS NOT NULL AND (
    least(close, after_1) >= {LEVEL_SHIFT_FACTOR}D * greatest(before_1, before_2)
    OR least(before_1, before_2) >= {LEVEL_SHIFT_FACTOR}D * greatest(close, after_1))"""

# Maps each anomaly type to a SQL predicate on the output of `with_adjacent_closes`.
BAR_ANOMALY_RULES = {
    "non_positive_price": "least(open_price, high_price, low_price, close) <= 0",
    "negative_volume": "traded_volume < 0",
    "high_below_low": "high_price < low_price",
    "close_outside_range": "close < low_price OR close > high_price",
    "spike": SPIKE_CONDITION,
    "level_shift": LEVEL_SHIFT_CONDITION,
}


def with_adjacent_closes(bars: DataFrame) -> DataFrame:
    """For each positive `close`, add the ticker's adjacent positive closes as `before_2`, `before_1` and `after_1`."""
    return bars.repartition("ticker").selectExpr(
        "*",
        f"lag(close, 2) OVER ({ADJACENT_CLOSE_WINDOW}) AS before_2",
        f"lag(close) OVER ({ADJACENT_CLOSE_WINDOW}) AS before_1",
        f"lead(close) OVER ({ADJACENT_CLOSE_WINDOW}) AS after_1",
    )


def find_bar_anomalies(prices: DataFrame) -> DataFrame:
    """Return one row per bar and anomaly: invalid values, one-day spikes and level shifts such as stock splits."""
    bars = with_adjacent_closes(
        filter_dated_bars(prices).withColumnRenamed("close_price", "close")
    )
    rule_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in BAR_ANOMALY_RULES.items()
    )
    rule_results = bars.selectExpr(
        "ticker", "date", f"explode(array({rule_exprs})) AS problem", "close"
    )
    return rule_results.filter("problem IS NOT NULL")


def price_gaps(raw_prices: DataFrame) -> DataFrame:
    """Find gaps between a ticker's bars, counting only days when other tickers in its market traded.

    The trading calendar for the two markets has at most two rows per day, so it is broadcast. Each ticker's
    trading days are packed into 64-bit bitmaps before the shuffle, and only run boundaries are unpacked.
    """
    bars = (
        filter_dated_bars(raw_prices)
        .filter(HAS_OPEN)
        .selectExpr("ticker", f"{is_eod_ticker('ticker')} AS market", "date")
    )
    market_window = "PARTITION BY market ORDER BY date"
    calendar = (
        bars.select("market", "date")
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER ({market_window}) AS day_no",
            f"lag(date) OVER ({market_window}) AS day_before",
            f"lead(date) OVER ({market_window}) AS day_after",
        )
    )
    calendar = broadcast(checkpoint(calendar))
    run_boundaries = (
        bars.join(calendar, ["market", "date"])
        .groupBy("ticker", "market", expr("day_no DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, day_no % 64)) AS days"))
        .selectExpr(
            "*",
            "days & ~shiftleft(days, 1) AS starts",
            "days & ~shiftrightunsigned(days, 1) AS ends",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(starts | ends, bit) = 1")
        .selectExpr(
            "ticker",
            "market",
            "64 * word + bit AS day_no",
            "getbit(starts, bit) = 1 AS is_start",
        )
    )
    ticker_window = "PARTITION BY ticker ORDER BY day_no"
    candidate_gaps = run_boundaries.join(calendar, ["market", "day_no"]).selectExpr(
        "ticker",
        f"lag(day_after) OVER ({ticker_window}) AS gap_start",
        "day_before AS gap_end",
        f"IF(is_start, day_no - lag(day_no) OVER ({ticker_window}) - 1, 0) AS missing_days",
    )
    return candidate_gaps.filter("missing_days > 0")


def find_stale_prices(
    lots: DataFrame, watermarks: DataFrame, as_of: dt.date
) -> DataFrame:
    """Find tickers with open lots whose prices are missing or stale, along with the exposure to each."""
    open_positions = (
        lots.filter("ticker IS NOT NULL AND close_date IS NULL")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS open_lots"),
            expr("count(DISTINCT holder) AS holders"),
            expr("sum(shares * buy_price) AS cost_basis"),
        )
    )
    staleness = open_positions.join(watermarks, "ticker", "left").selectExpr(
        "ticker",
        "IF(max_date IS NULL, 'never_priced', 'stale') AS status",
        "max_date AS last_date",
        f"datediff({date_literal(as_of)}, max_date) AS days_stale",
        "open_lots",
        "holders",
        "cost_basis",
    )
    return staleness.filter(f"last_date IS NULL OR days_stale > {STALE_AFTER_DAYS}")


def provider_drift(closes: DataFrame, provider_prices: DataFrame) -> DataFrame:
    """Summarise the differences between stored closes and current provider closes for each ticker.

    Providers restate history after splits and dividends, so a ticker that has drifted needs a full refresh.
    """
    provider_closes = (
        provider_prices.groupBy("ticker", "date")
        .agg(expr("max(close) AS offered"))
        .filter("offered > 0")
    )
    has_drift = f"abs(offered - close) > {DRIFT_TOLERANCE}D * close"
    return (
        closes.join(provider_closes, ["ticker", "date"])
        .groupBy("ticker")
        .agg(
            expr("count(*) AS compared_days"),
            expr(f"count_if({has_drift}) AS differing_days"),
            expr(f"min(IF({has_drift}, date, NULL)) AS first_differing_date"),
            expr("min(offered / close) AS min_ratio"),
            expr("max(offered / close) AS max_ratio"),
        )
    )
