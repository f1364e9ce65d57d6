"""Current and point-in-time lot valuations."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotbook.functions.dates import date_literal, wall_time_literal
from lotbook.functions.numbers import percent
from lotbook.operators.joins import salted_lookup
from lotbook.operators.staging import HAS_OPEN, NEWEST_VERSION


def valuation_columns(
    last_price_sql: str, last_date_sql: str, *extra_measures: str
) -> list[str]:
    """Return the select expressions for a lot valuation, given SQL expressions for its price and date."""
    return [
        "id",
        "holder",
        "account",
        "ticker",
        "shares",
        "buy_date",
        "buy_price",
        "shares * buy_price AS cost_basis",
        "close_date",
        "close_price",
        f"{last_price_sql} AS last_price",
        f"{last_date_sql} AS last_date",
        "shares * last_price AS market_value",
        "market_value - cost_basis AS gain_loss",
        *extra_measures,
        "close_price IS NULL AS is_open_position",
        "last_edited AS position_last_edited",
    ]


def value_lots(lots: DataFrame, latest_bars: DataFrame) -> DataFrame:
    """Compute each lot's value and gain at its sale price, falling back to its ticker's latest close.

    Price and date fall back independently. Lots with no available price are kept, with null measures.
    """
    latest = latest_bars.selectExpr(
        "ticker", "date AS bar_date", "close_price AS bar_close"
    )
    columns = valuation_columns(
        "coalesce(close_price, bar_close)", "coalesce(close_date, bar_date)"
    )
    return salted_lookup(
        lots.filter("ticker IS NOT NULL"), latest, "ticker"
    ).selectExpr(*columns)


def lot_weights(lot_values: DataFrame) -> DataFrame:
    """Compute each lot's percentage of total cost basis and market value, separately for open and closed lots."""
    totals_by_status = lot_values.groupBy("is_open_position").agg(
        expr("sum(cost_basis) AS total_cost"), expr("sum(market_value) AS total_value")
    )
    return lot_values.join(broadcast(totals_by_status), "is_open_position").selectExpr(
        "id",
        "ticker",
        "is_open_position",
        "cost_basis",
        "market_value",
        f"{percent('cost_basis', 'total_cost')} AS cost_basis_pct",
        f"{percent('market_value', 'total_value')} AS market_value_pct",
    )


def compare_valuations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Left-join each lot in `after` to its previous valuation date and market value in `before`."""
    previous = before.selectExpr(
        "id", "last_date AS previous_date", "market_value AS previous_market_value"
    )
    current = after.select(
        "id", "holder", "ticker", "last_date", "last_price", "market_value", "gain_loss"
    )
    return current.join(previous, "id", "left")


def valuation_as_known_at(
    lots: DataFrame, raw_prices: DataFrame, as_of: dt.date, known_at: dt.datetime
) -> DataFrame:
    """Value the lots held at the end of `as_of` using the prices loaded before `known_at`.

    `restatement` is the change in that value caused by prices loaded since then.
    """
    as_of_sql = date_literal(as_of)
    bars = (
        raw_prices.filter(f"{HAS_OPEN} AND date <= {as_of_sql}")
        .groupBy("ticker")
        .agg(
            expr(
                f"{NEWEST_VERSION} FILTER (WHERE metafile_modified < {wall_time_literal(known_at)}) AS known"
            ),
            expr(f"{NEWEST_VERSION} AS restated"),
        )
    )
    open_lots = lots.filter(
        f"buy_date <= {as_of_sql} AND (close_date IS NULL OR close_date > {as_of_sql})"
    )
    return salted_lookup(open_lots, bars, "ticker").selectExpr(
        "id",
        "ticker",
        "known.date AS known_bar_date",
        "known.close AS known_price",
        "shares * known.close AS known_value",
        "restated.date AS current_bar_date",
        "restated.close AS current_price",
        "shares * (restated.close - known.close) AS restatement",
    )
