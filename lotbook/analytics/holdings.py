"""Holdings and gain/loss reports aggregated from lots."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.functions.dates import date_literal
from lotbook.functions.numbers import percent, sum_or_zero
from lotbook.operators.joins import lookup
from lotbook.operators.lots import typed_lots
from lotbook.operators.prices import forward_fill_closes

TOP_HOLDINGS = 15
MAX_SHORT_TERM_DAYS = 365


def gain_loss_rollup(lot_values: DataFrame) -> DataFrame:
    """Roll up cost, value and gains of valued lots to each `level`: account, holder and grand total."""
    # A rollup of empty input has no grand total, so add a placeholder row that doesn't affect the aggregates.
    placeholder = lot_values.sparkSession.sql("SELECT false AS is_lot")
    padded_lots = lot_values.selectExpr("*", "true AS is_lot").unionByName(
        placeholder, allowMissingColumns=True
    )
    totals = padded_lots.rollup("holder", "account").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'account' WHEN 1 THEN 'holder' ELSE 'total' END AS level"
        ),
        expr("count_if(is_lot) AS lots"),
        expr("count_if(is_lot AND gain_loss IS NULL) AS unvalued_lots"),
        expr(
            f"{sum_or_zero('cost_basis', where='gain_loss IS NOT NULL')} AS cost_basis"
        ),
        expr(
            f"{sum_or_zero('market_value', where='gain_loss IS NOT NULL')} AS market_value"
        ),
        expr(
            f"{sum_or_zero('gain_loss', where='is_open_position')} AS unrealised_gain"
        ),
        expr(
            f"{sum_or_zero('gain_loss', where='NOT is_open_position')} AS realised_gain"
        ),
    )
    return totals.filter("lots > 0 OR level = 'total'").selectExpr(
        "level", "* EXCEPT (level)"
    )


def open_holdings(lot_values: DataFrame) -> DataFrame:
    """Aggregate open, priced lots by holder and ticker, across accounts."""
    is_valid = "is_open_position AND holder IS NOT NULL AND cost_basis IS NOT NULL AND shares > 0 AND last_price > 0"
    sum_aggs = (
        expr(f"sum({name}) AS {name}")
        for name in ("shares", "cost_basis", "market_value")
    )
    return (
        lot_values.filter(is_valid)
        .groupBy("holder", "ticker")
        .agg(expr("count(*) AS lots"), *sum_aggs)
    )


def largest_holdings(holdings: DataFrame, top_n: int = TOP_HOLDINGS) -> DataFrame:
    """Return each holder's top N holdings by market value, with their `rank`. Each task keeps only its local top N."""
    rank_expr = "row_number() OVER (PARTITION BY holder ORDER BY market_value DESC, ticker) AS rank"
    return holdings.selectExpr("*", rank_expr).filter(f"rank <= {top_n}")


def top_holdings(holdings: DataFrame, top_n: int = TOP_HOLDINGS) -> DataFrame:
    """Return each holder's largest holdings with their average cost and weight in the full portfolio."""
    totals = holdings.groupBy("holder").agg(expr("sum(market_value) AS total"))
    return (
        largest_holdings(holdings, top_n)
        .join(totals, "holder")
        .selectExpr(
            "holder",
            "rank",
            "ticker",
            "lots",
            "shares",
            "cost_basis / shares AS average_cost",
            "market_value",
            f"{percent('market_value', 'total')} AS weight_pct",
        )
    )


def month_end_holdings(
    lots: DataFrame,
    closes: DataFrame,
    first_month_end: dt.date,
    last_month_end: dt.date,
) -> DataFrame:
    """Snapshot positions by account and ticker at each month end in the range, valued at the as-of close."""
    first_month = f"trunc(greatest(buy_date, {date_literal(first_month_end)}), 'month')"
    last_month = f"trunc(least(add_months(close_date, -1), {date_literal(last_month_end)}), 'month')"
    held_lots = lots.dropna(subset=["buy_date", "buy_price"]).filter(
        f"shares > 0 AND {first_month} <= {last_month}"
    )
    positions = (
        held_lots.selectExpr(
            "*",
            f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH)) AS month",
        )
        .groupBy(expr("last_day(month) AS month_end"), "holder", "account", "ticker")
        .agg(
            expr("sum(shares) AS shares"), expr("sum(shares * buy_price) AS cost_basis")
        )
    )
    prices = (
        forward_fill_closes(closes, first_month_end, last_month_end)
        .filter("date = last_day(date)")
        .selectExpr("ticker", "date AS month_end", "price_date", "close AS price")
    )
    return lookup(positions, prices, ["ticker", "month_end"]).selectExpr(
        "*", "shares * price AS market_value"
    )


def realised_gains_by_year(raw_lots: DataFrame) -> DataFrame:
    """Aggregate proceeds, cost, gains and losses of closed lots by holder, sale year and holding term."""
    sales = typed_lots(raw_lots).selectExpr(
        "holder",
        "year(close_date) AS sale_year",
        "datediff(close_date, buy_date) AS days_held",
        f"IF(days_held > {MAX_SHORT_TERM_DAYS}, 'long', 'short') AS term",
        "shares * close_price AS proceeds",
        "shares * buy_price AS cost_basis",
        "proceeds - cost_basis AS gain",
    )
    return (
        sales.filter("days_held >= 0 AND gain IS NOT NULL")
        .groupBy("holder", "sale_year", "term")
        .agg(
            expr("count(*) AS lots"),
            expr("sum(proceeds) AS proceeds"),
            expr("sum(cost_basis) AS cost_basis"),
            expr("sum(greatest(gain, 0D)) AS gains"),
            expr("sum(least(gain, 0D)) AS losses"),
            expr("avg(days_held) AS mean_days_held"),
        )
    )
