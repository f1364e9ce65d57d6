"""Portfolio and lot performance over time. `closes` must have positive prices and non-null dates."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, product

from lotbook.conventions import BENCHMARK
from lotbook.functions.dates import date_literal
from lotbook.functions.market import label_or_unclassified
from lotbook.operators.joins import salted_lookup
from lotbook.operators.numbering import with_row_numbers
from lotbook.operators.prices import (
    TICKER_DATE_WINDOW,
    get_ticker_bars,
    forward_fill_closes,
)
from lotbook.operators.series import (
    repartition_by_holder,
    join_ticker_series,
    explode_series,
)
from lotbook.sources.scratch import checkpoint

# Maximum calendar days from a purchase to its benchmark entry, to allow for weekends and holidays.
ENTRY_GRACE_DAYS = 5

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# A KLL sketch of this size has a rank error of about 0.1%.
SKETCH_SIZE = 2048


def portfolio_daily_value(history: DataFrame) -> DataFrame:
    """Aggregate daily cost and value per holder, with subtotals for the lots that have a benchmark value."""
    valued_lots = history.dropna(
        subset=["holder", "last_date", "cost_basis", "market_value"]
    )
    return valued_lots.groupBy("holder", expr("last_date AS date")).agg(
        expr("count(*) AS lots"),
        expr("sum(cost_basis) AS cost_basis"),
        expr("sum(market_value) AS market_value"),
        expr("count(benchmark_market_value) AS compared_lots"),
        expr(
            "sum(IF(benchmark_market_value IS NULL, NULL, market_value)) AS compared_market_value"
        ),
        expr("sum(benchmark_market_value) AS benchmark_market_value"),
    )


def filled_daily_value(
    lots: DataFrame, closes: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Value each holder's portfolio on every weekday in the range, forward-filling closes over holidays and gaps."""
    valid_lots = lots.filter(
        "holder IS NOT NULL AND ticker IS NOT NULL AND buy_date IS NOT NULL AND shares > 0"
    )
    # Prepend a null sentinel bar so each held ticker also has rows for the days before its first close.
    sentinel_bars = valid_lots.selectExpr(
        "ticker", f"{date_literal(dt.date.min)} - 1 AS date"
    ).distinct()
    weekday_closes = (
        forward_fill_closes(
            closes.unionByName(sentinel_bars, allowMissingColumns=True),
            start_date,
            end_date,
        )
        .filter("weekday(date) < 5")
        .selectExpr("ticker", "date", "close", "price_date < date AS is_carried")
    )
    lot_series = repartition_by_holder(
        join_ticker_series(valid_lots, weekday_closes, "buy_date", "close_date"),
        valid_lots,
    )
    return (
        explode_series(lot_series, "date", "close", "is_carried")
        .groupBy("holder", "date")
        .agg(
            expr("count(*) AS lots"),
            expr("count_if(close IS NULL) AS unpriced_lots"),
            expr("count_if(close IS NOT NULL AND is_carried) AS carried_lots"),
            expr("sum(shares * close) AS market_value"),
        )
    )


def time_weighted_returns(lots: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute each holder's daily growth, cumulative growth and ratio to the running peak.

    Daily growth compares the same lots at consecutive closes, so buys and sells do not affect it.
    """
    valid_lots = lots.filter("holder IS NOT NULL AND shares > 0")
    lot_series = repartition_by_holder(
        join_ticker_series(valid_lots, closes, "buy_date", "close_date"), valid_lots
    )
    daily_growth = (
        _spans(lot_series)
        .groupBy("holder", "date")
        .agg(
            expr("count(*) AS lots"),
            expr("sum(shares * close) / sum(shares * earlier_close) AS day_growth"),
        )
    )
    running_window = (
        Window.partitionBy("holder")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    compounded = daily_growth.withColumn(
        "total_growth", product("day_growth").over(running_window)
    )
    with_peak = compounded.withColumn(
        "peak", F.max("total_growth").over(running_window)
    )
    return with_peak.selectExpr(
        "* EXCEPT (peak)", "total_growth / greatest(peak, 1D) AS peak_ratio"
    )


def sector_gain_attribution(
    lots: DataFrame, closes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate close-to-close gains and losses on held lots by month and sector."""
    sector_lots = salted_lookup(
        lots.filter("shares IS NOT NULL"), profiles.select("ticker", "sector"), "ticker"
    )
    sector_lots = sector_lots.withColumn(
        "sector", expr(label_or_unclassified("sector"))
    )
    daily_pnl = _spans(
        join_ticker_series(sector_lots, closes, "buy_date", "close_date")
    ).selectExpr(
        "trunc(date, 'month') AS month",
        "sector",
        "shares * (close - earlier_close) AS move",
    )
    return daily_pnl.groupBy("month", "sector").agg(
        expr("count(*) AS lot_days"),
        expr("sum(greatest(move, 0D)) AS gains"),
        expr("sum(least(move, 0D)) AS losses"),
    )


def lot_peak_and_trough(
    lots: DataFrame, closes: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute each lot's highest close, lowest close and maximum drawdown (as a close-to-peak ratio) while held."""
    lot_series = join_ticker_series(
        lots, closes, "buy_date", f"coalesce(close_date, {date_literal(as_of)})"
    )
    drawdown_ratio_expr = """
        aggregate(close, struct(0D AS peak, 1D AS worst),
                  (seen, price) -> struct(greatest(seen.peak, price) AS peak,
                                          least(seen.worst, price / greatest(seen.peak, price)) AS worst)).worst"""
    return lot_series.filter("size(date) > 0").selectExpr(
        "id",
        "CAST(size(date) AS BIGINT) AS bars",
        "date[array_position(close, array_max(close)) - 1] AS peak_date",
        "array_max(close) AS peak_close",
        "date[array_position(close, array_min(close)) - 1] AS trough_date",
        "array_min(close) AS trough_close",
        f"IF(peak_date <= trough_date, trough_close / peak_close, {drawdown_ratio_expr}) AS worst_ratio",
    )


def benchmark_ranking(
    lot_values: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Rank holders by the value of their lots relative to an equivalent investment in the benchmark.

    The entry price is the first open on or shortly after the buy date, and the exit price is the latest close
    as of the lot's valuation date. Both lookup tables have at most one row per calendar day, so they are broadcast.
    """
    benchmark_bars = (
        get_ticker_bars(prices, benchmark)
        .filter("open_price > 0 AND close_price > 0")
        .selectExpr(
            "*",
            f"greatest(lag(date) OVER ({TICKER_DATE_WINDOW}) + 1, date - {ENTRY_GRACE_DAYS}) AS enters_from",
            f"coalesce(lead(date) OVER ({TICKER_DATE_WINDOW}) - 1, date) AS exits_until",
            "max(date) OVER (PARTITION BY ticker) AS final_date",
        )
    )
    entry_prices = benchmark_bars.selectExpr(
        "explode(sequence(enters_from, date)) AS buy_date",
        "date AS entry_date",
        "open_price AS entry",
        "final_date",
    )
    exit_prices = benchmark_bars.selectExpr(
        "explode(sequence(date, exits_until)) AS exit_day", "close_price AS exit"
    )
    benchmarked_lots = (
        lot_values.filter(
            "holder IS NOT NULL AND market_value IS NOT NULL AND cost_basis > 0"
        )
        .join(broadcast(entry_prices), "buy_date")
        .filter("entry_date <= last_date")
        .join(broadcast(exit_prices), expr("exit_day = least(last_date, final_date)"))
    )
    holder_totals = benchmarked_lots.groupBy("holder").agg(
        expr("count(*) AS lots"),
        expr("sum(cost_basis) AS cost_basis"),
        expr("sum(market_value) AS market_value"),
        expr("sum(cost_basis / entry * exit) AS benchmark_value"),
    )
    relative_values = holder_totals.selectExpr(
        "*", "try_divide(market_value, benchmark_value) AS relative_value"
    )
    return with_row_numbers(
        checkpoint(relative_values), "rank", [desc("relative_value"), "holder"]
    )


def gain_percentiles(history: DataFrame) -> DataFrame:
    """Estimate daily percentiles of the value-to-cost ratio. Each task shuffles one sketch per day instead of rows."""
    valid_lots = history.filter(
        "last_date IS NOT NULL AND market_value IS NOT NULL AND cost_basis > 0"
    )
    daily_sketches = (
        valid_lots.selectExpr(
            "last_date AS date", "market_value / cost_basis AS multiple"
        )
        .groupBy("date")
        .agg(
            expr("count(*) AS lots"),
            expr(f"kll_sketch_agg_double(multiple, {SKETCH_SIZE}) AS sketch"),
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {q}D) AS {name}"
        for name, q in PERCENTILES.items()
    )
    return daily_sketches.selectExpr("date", "lots", *quantile_exprs)


def _spans(lot_series: DataFrame) -> DataFrame:
    """Explode to one row per lot and consecutive bar pair: the later `date` and `close`, plus `earlier_close`."""
    num_pairs = "greatest(size(date) - 1, 0)"
    shifted = lot_series.selectExpr(
        "* EXCEPT (date, close)",
        f"slice(date, 2, {num_pairs}) AS date",
        f"slice(close, 2, {num_pairs}) AS close",
        f"slice(close, 1, {num_pairs}) AS earlier_close",
    )
    return explode_series(shifted, "date", "close", "earlier_close")
