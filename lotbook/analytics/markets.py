"""Per-ticker price statistics. `closes` must have positive prices and non-null dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from lotbook.operators.numbering import with_row_numbers
from lotbook.operators.prices import TICKER_DATE_WINDOW, filter_dated_bars, with_returns


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute each bar's return, cumulative growth since the ticker's first bar, and rank among that day's returns."""
    growth_expr = f"close / first(close) OVER ({TICKER_DATE_WINDOW} ROWS UNBOUNDED PRECEDING) AS growth"
    returns = with_returns(closes).selectExpr("*", growth_expr)
    ranked = with_row_numbers(
        returns, "place", [desc_nulls_last("daily_return"), "ticker"], within=["date"]
    )
    return ranked.selectExpr(
        "* EXCEPT (place)", "IF(daily_return IS NULL, NULL, place) AS day_rank"
    )


def resample_bars(prices: DataFrame) -> DataFrame:
    """Resample daily bars to weekly and monthly bars, using the last non-null close in each period.

    Repartitions by ticker first, so each row is shuffled once rather than once per grain.
    """
    periods_expr = "stack(2, 'week', date - weekday(date), 'month', trunc(date, 'month')) AS (grain, period_start)"
    return (
        filter_dated_bars(prices)
        .repartition("ticker")
        .selectExpr("*", periods_expr)
        .groupBy("ticker", "grain", "period_start")
        .agg(
            expr("count(*) AS trading_days"),
            expr("min_by(open_price, date) AS open"),
            expr("max(high_price) AS high"),
            expr("min(low_price) AS low"),
            expr("max_by(close_price, IF(close_price IS NULL, NULL, date)) AS close"),
            expr("sum(traded_volume) AS volume"),
        )
    )
