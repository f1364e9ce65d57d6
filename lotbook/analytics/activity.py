"""Approximate distinct holder and symbol counts from mergeable monthly HyperLogLog sketches."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.dates import date_literal

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_monthly_sketches(raw_lots: DataFrame) -> DataFrame:
    """Count lots and build HLL sketches of holders and symbols for each purchase month."""
    # HLL sketches ignore empty strings, which are valid values here, so prefix every value.
    sketch_aggs = (
        expr(f"hll_sketch_agg(concat(':', {column}), {HLL_LG_CONFIG_K}) AS {alias}")
        for alias, column in {"holders": "holder", "symbols": "sym"}.items()
    )
    dated_lots = raw_lots.filter("buy_date IS NOT NULL")
    return dated_lots.groupBy(expr("trunc(buy_date, 'month') AS month")).agg(
        expr("count(*) AS lots"), *sketch_aggs
    )


def activity_by_period(sketches: DataFrame) -> DataFrame:
    """Count lots and estimate distinct holders and symbols per month, per year and overall."""
    levels_expr = "stack(2, 'month', month, 'year', trunc(month, 'year')) AS (level, period_start)"
    period_totals = (
        sketches.selectExpr("*", levels_expr)
        .groupBy("level", "period_start")
        .agg(*_activity_aggregates())
    )
    grand_total = sketches.agg(expr("'total' AS level"), *_activity_aggregates())
    return period_totals.unionByName(grand_total, allowMissingColumns=True)


def activity_between(
    sketches: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Count lots and estimate distinct holders and symbols over all months overlapping the inclusive date range."""
    in_range = sketches.filter(
        f"month BETWEEN {date_literal(start_date.replace(day=1))} AND {date_literal(end_date)}"
    )
    return in_range.agg(*_activity_aggregates())


def _activity_aggregates() -> list[Column]:
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}"
        for name in ("holders", "symbols")
    )
    return [expr("coalesce(sum(lots), 0) AS lots"), *map(expr, estimate_exprs)]
