"""Portfolio exposure across open lots.

Exposure is measured at cost, `shares * buy_price`, on the type-cast raw lots, so it needs no prices
and includes delisted symbols. In this module, a lot is open if it has no sale date.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from lotbook.functions.market import label_or_unclassified
from lotbook.functions.numbers import percent, sum_or_zero
from lotbook.operators.joins import lookup
from lotbook.operators.lots import typed_lots

# Default and maximum number of symbols listed on the dashboard.
DEFAULT_TOP_SYMBOLS = 15
MAX_TOP_SYMBOLS = 50


@dataclass(frozen=True)
class Dashboard:
    """Dashboard data: selectable holders, a single row of headline metrics, and the top symbols by exposure."""

    holders: DataFrame
    headline: DataFrame
    top_symbols: DataFrame


def get_open_lots(
    raw_lots: DataFrame,
    holders: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return (holder, sym, value) for the open lots of `holders`, defaulting to all non-null holders."""
    open_lots = typed_lots(raw_lots).filter("close_date IS NULL AND holder IS NOT NULL")
    if holders is not None:
        open_lots = open_lots.filter(col("holder").isin(list(holders)))
    if exclude:
        open_lots = open_lots.filter(~col("holder").isin(list(exclude)))
    return open_lots.selectExpr("holder", "sym", "shares * buy_price AS value")


def build_dashboard(
    raw_lots: DataFrame,
    holders: Sequence[str] | None = None,
    top_n: int = DEFAULT_TOP_SYMBOLS,
) -> Dashboard:
    """Summarise the open lots of the selected holders. The returned holder list is not filtered by `holders`."""
    if not 1 <= top_n <= MAX_TOP_SYMBOLS:
        raise ValueError(f"top_n must be from 1 to {MAX_TOP_SYMBOLS}, not {top_n}")
    lots = get_open_lots(raw_lots, holders)
    metrics = lots.selectExpr(
        f"{sum_or_zero('value')} AS total_value",
        "count(*) AS open_positions",
        "count(DISTINCT sym) AS distinct_symbols",
        "count(DISTINCT holder) AS holders",
    )
    largest = (
        _totals(lots.filter("sym IS NOT NULL"), "sym")
        .orderBy(desc("open_market_value"), "sym")
        .limit(top_n)
    )
    sorted_sql = "sort_array(collect_list(struct(-open_market_value AS sort_key, sym, open_market_value)))"
    ranked = largest.selectExpr(f"posexplode({sorted_sql}) AS (place, symbol)").select(
        "place", "symbol.*"
    )
    top_symbols = ranked.withColumn(
        "headline", metrics.selectExpr("struct(*)").scalar()
    ).selectExpr(
        "place + 1 AS rank",
        "sym",
        "open_market_value",
        f"{percent('open_market_value', 'headline.total_value')} AS pct_of_portfolio",
        "headline.*",
    )
    return Dashboard(
        holders=get_open_lots(raw_lots).select("holder").distinct().orderBy("holder"),
        headline=metrics.selectExpr(
            "*", "concat('$', format_number(total_value, 0)) AS total_dollars"
        ),
        top_symbols=top_symbols,
    )


def exposure_by_symbol(lots: DataFrame) -> DataFrame:
    """Return each symbol's open cost and percentage of the total. The total includes lots with a null symbol."""
    return _with_percentages(_totals(lots.filter("sym IS NOT NULL"), "sym"), lots)


def exposure_by_holder(lots: DataFrame) -> DataFrame:
    """Return each holder's headline metrics, largest symbol weight and concentration (sum of squared weights)."""
    symbol_filter = "FILTER (WHERE sym IS NOT NULL)"
    holder_totals = (
        _totals(lots, "holder", "sym")
        .groupBy("holder")
        .agg(
            expr("sum(open_market_value) AS total"),
            expr("sum(open_positions) AS open_positions"),
            expr("count(sym) AS distinct_symbols"),
            expr(f"max(open_market_value) {symbol_filter} AS largest"),
            expr(
                f"sum(open_market_value * open_market_value) {symbol_filter} AS squares"
            ),
        )
    )
    return holder_totals.selectExpr(
        "holder",
        "total AS open_market_value",
        "open_positions",
        "distinct_symbols",
        "CASE WHEN total > 0 THEN largest / total END AS largest_weight",
        "CASE WHEN total > 0 THEN squares / total / total END AS concentration",
    )


def compute_allocation(lots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate open cost separately by sector, industry and market-cap class."""
    dimensions = {
        "sector": "sector",
        "industry": "industry",
        "cap_class": "market_cap_class",
    }
    labels = ", ".join(
        f"'{name}', {label_or_unclassified(column)}"
        for name, column in dimensions.items()
    )
    symbols = lookup(
        _totals(lots, "sym").withColumnRenamed("sym", "ticker"), profiles, ["ticker"]
    )
    allocation = (
        symbols.selectExpr(
            "*", f"stack({len(dimensions)}, {labels}) AS (dimension, label)"
        )
        .groupBy("dimension", "label")
        .agg(
            expr("sum(open_positions) AS open_positions"),
            expr("sum(open_market_value) AS open_market_value"),
        )
    )
    return _with_percentages(allocation, lots)


def _totals(lots: DataFrame, *keys: str) -> DataFrame:
    return lots.groupBy(*keys).agg(
        expr("count(*) AS open_positions"),
        expr(f"{sum_or_zero('value')} AS open_market_value"),
    )


def _with_percentages(subtotals: DataFrame, lots: DataFrame) -> DataFrame:
    with_total = subtotals.withColumn("total", lots.selectExpr("sum(value)").scalar())
    return with_total.selectExpr(
        "* EXCEPT (total)",
        f"{percent('open_market_value', 'total')} AS pct_of_portfolio",
    )
