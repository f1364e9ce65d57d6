"""Risk metrics computed from daily returns: beta, correlations and value at risk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from lotbook.conventions import BENCHMARK, TRADING_DAYS_PER_YEAR
from lotbook.functions.numbers import correlation, has_multiple_values
from lotbook.operators.prices import get_ticker_bars, plausible_returns, with_returns
from lotbook.operators.series import (
    repartition_by_holder,
    join_ticker_series,
    explode_series,
)
from lotbook.sources.scratch import checkpoint

MIN_PAIRED_DAYS = 30
MOST_HELD_TICKERS = 50
SCENARIO_DAYS = 250

# The loss exceeds the value at risk in one of this many scenarios, i.e. 95% confidence.
SCENARIOS_PER_EXCEEDANCE = 20


def ticker_betas(closes: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute each ticker's annualised volatility and its beta, daily alpha and correlation to the benchmark.

    Returns are joined on both their start and end dates, since markets have different holidays.
    """
    returns = plausible_returns(closes)
    index_returns = get_ticker_bars(returns, benchmark).selectExpr(
        "date", "previous_date", "daily_return AS index_return"
    )
    pairs = returns.filter(col("ticker") != benchmark).join(
        broadcast(index_returns), ["date", "previous_date"]
    )
    metrics = pairs.groupBy("ticker").agg(
        expr("count(*) AS days"),
        expr(
            f"IF({has_multiple_values('index_return')}, regr_slope(daily_return, index_return), NULL) AS beta"
        ),
        expr(
            f"IF({has_multiple_values('index_return')}, regr_intercept(daily_return, index_return), NULL) AS alpha"
        ),
        expr(f"{correlation('daily_return', 'index_return')} AS correlation"),
        expr(
            f"stddev_samp(daily_return) * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility"
        ),
    )
    return metrics.filter(f"days >= {MIN_PAIRED_DAYS}")


def most_held_tickers(lots: DataFrame, limit: int = MOST_HELD_TICKERS) -> list[str]:
    """Return the tickers with the most unsold lots, breaking ties by ticker name."""
    lot_counts = (
        lots.filter("ticker IS NOT NULL AND close_date IS NULL")
        .groupBy("ticker")
        .count()
    )
    return [
        row.ticker for row in lot_counts.orderBy(desc("count"), "ticker").take(limit)
    ]


def correlation_matrix(closes: DataFrame, tickers: list[str]) -> DataFrame:
    """Compute pairwise correlation and covariance for a short list of tickers, over days both have a return.

    The ticker filter is pushed down to the price scan, so no other ticker is staged.
    """
    returns = plausible_returns(closes.filter(col("ticker").isin(tickers)))
    by_date = returns.groupBy("date").agg(
        expr("sort_array(collect_list(struct(ticker, daily_return))) AS moves")
    )
    pairs = by_date.selectExpr("moves", "posexplode(moves) AS (place, a)").selectExpr(
        "a", "explode(slice(moves, place + 2, size(moves))) AS b"
    )
    matrix = pairs.groupBy(
        expr("a.ticker AS ticker_a"), expr("b.ticker AS ticker_b")
    ).agg(
        expr("count(*) AS days"),
        expr(f"{correlation('a.daily_return', 'b.daily_return')} AS correlation"),
        expr("covar_samp(a.daily_return, b.daily_return) AS covariance"),
    )
    return matrix.filter(f"days >= {MIN_PAIRED_DAYS}")


def scenario_losses(
    lot_values: DataFrame, closes: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each holder's `market_value` and historical simulation `losses`, sorted in descending order.

    The scenarios are the benchmark's latest trading days. Missing returns are treated as zero.
    """
    returns = (
        with_returns(closes)
        .filter("daily_return IS NOT NULL")
        .select("ticker", "date", "daily_return")
    )
    scenarios = checkpoint(
        get_ticker_bars(returns, benchmark)
        .select("date")
        .orderBy(desc("date"))
        .limit(SCENARIO_DAYS)
    )
    holdings = checkpoint(
        lot_values.filter(
            "is_open_position AND holder IS NOT NULL AND market_value > 0"
        )
        .groupBy("holder", "ticker")
        .agg(expr("sum(market_value) AS market_value"))
    )
    key = "holder, ticker"
    holding_returns = join_ticker_series(
        holdings, returns.join(broadcast(scenarios), "date"), key=key
    )
    losses = (
        explode_series(
            repartition_by_holder(holding_returns, holdings, key),
            "date",
            "daily_return",
        )
        .groupBy("holder", "date")
        .agg(expr("0 - sum(market_value * daily_return) AS loss"))
        .groupBy("holder")
        .agg(expr("collect_list(loss) AS moved"))
    )
    totals = holdings.groupBy("holder").agg(expr("sum(market_value) AS market_value"))
    losses_expr = "coalesce(moved, array())"
    padded_expr = f"concat({losses_expr}, array_repeat(0D, {scenarios.count()} - size({losses_expr})))"
    holders = totals.join(losses, "holder", "left")
    return holders.selectExpr(
        "holder", "market_value", f"sort_array({padded_expr}, false) AS losses"
    )


def value_at_risk(losses: DataFrame) -> DataFrame:
    """Compute the one-day 95% value at risk and expected shortfall from the output of `scenario_losses`."""
    tail_expr = f"slice(losses, 1, CAST(ceil(size(losses) / {SCENARIOS_PER_EXCEEDANCE}) AS INT)) AS tail"
    return (
        losses.filter("size(losses) > 0")
        .selectExpr("holder", "market_value", tail_expr)
        .selectExpr(
            "holder",
            "market_value",
            "array_min(tail) AS value_at_risk",
            "aggregate(tail, 0D, (total, loss) -> total + loss) / size(tail) AS expected_shortfall",
        )
    )
