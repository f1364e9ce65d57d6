"""Backfill planning and split adjustment for issues found by the price audits."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, product

from lotbook.analytics.price_audits import LEVEL_SHIFT_CONDITION, with_adjacent_closes
from lotbook.functions.dates import date_literal
from lotbook.operators.joins import union_all

# Common ratios for splits and reverse splits. A level shift is treated as a split if it matches one within the
# tolerance, which allows for a normal daily price move. The tolerance bands of adjacent ratios do not overlap.
COMMON_SPLIT_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
SPLIT_TOLERANCE = 0.05


def build_backfill_plan(gaps: DataFrame, drift: DataFrame, today: dt.date) -> DataFrame:
    """Build backfill requests, each with a `reason`, for dates that the daily incremental fetch does not revisit.

    Providers restate a ticker's entire history at once, so a drifted ticker gets a full refresh that covers its gaps.
    """
    refresh_requests = drift.filter("differing_days > 0").selectExpr(
        "ticker", "'drift' AS reason", f"{date_literal(today)} AS window_end"
    )
    gap_requests = gaps.join(refresh_requests, "ticker", "left_anti").selectExpr(
        "ticker",
        "'gap' AS reason",
        "gap_start AS window_start",
        "gap_end AS window_end",
    )
    return union_all([gap_requests, refresh_requests])


def split_adjusted_closes(closes: DataFrame) -> DataFrame:
    """Back-adjust closes for detected splits. `split_ratio` (new shares per old share) is set on each ex-date."""
    ratio_exprs = ", ".join(f"{ratio}D, 1D / {ratio}" for ratio in COMMON_SPLIT_RATIOS)
    match_expr = f"get(filter(array({ratio_exprs}), ratio -> abs(before_1 / close / ratio - 1) <= {SPLIT_TOLERANCE}D), 0)"
    split_ratio_expr = (
        f"CASE WHEN {LEVEL_SHIFT_CONDITION} THEN {match_expr} END AS split_ratio"
    )
    with_splits = with_adjacent_closes(closes).selectExpr(
        "ticker", "date", "close", split_ratio_expr
    )
    later_bars_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_splits.withColumn(
        "since", product("split_ratio").over(later_bars_window)
    ).selectExpr(
        "* EXCEPT (since)", "try_divide(close, coalesce(since, 1D)) AS adjusted_close"
    )
