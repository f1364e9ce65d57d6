"""Data quality checks for errors in manually entered lots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.operators.joins import lookup
from lotbook.operators.lots import typed_lots

# A trade is compared with the latest bar up to this many calendar days before it.
TRADE_LOOKBACK_DAYS = 5

# Multipliers on the day's low and high. Trade prices outside the resulting range are flagged.
LOW_PRICE_FACTOR = 0.9
HIGH_PRICE_FACTOR = 1.1

# Salt join keys to reduce skew from similar lots. There is one bucket per bit of a 64-bit mask.
NUM_SALT_BUCKETS = 64
SALT_EXPR = f"CAST(pmod(xxhash64(id), {NUM_SALT_BUCKETS}) AS INT) AS salt"


def find_trade_price_anomalies(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Find buys and sells that are priced well outside the day's range or have no bar in the lookback window."""
    sides_expr = "stack(2, 'buy', buy_date, buy_price, 'sell', close_date, close_price) AS (side, trade_date, trade_price)"
    trades = lots.selectExpr("id", "ticker", SALT_EXPR, sides_expr).dropna(
        subset=["ticker", "trade_date", "trade_price"]
    )
    join_keys = ["ticker", "trade_date", "salt"]
    lookback_dates = (
        trades.select(*join_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {TRADE_LOOKBACK_DAYS})) AS days_back")
        .selectExpr(*join_keys, "trade_date - days_back AS date")
    )
    latest_bars = (
        lookback_dates.join(
            prices.dropna(subset=["low_price", "high_price"]), ["ticker", "date"]
        )
        .groupBy(*join_keys)
        .agg(
            expr("max(date) AS bar_date"),
            expr("max_by(low_price, date) AS low"),
            expr("max_by(high_price, date) AS high"),
        )
    )
    problem_expr = f"""CASE WHEN bar_date IS NULL THEN 'no_bar'
                       WHEN trade_price < {LOW_PRICE_FACTOR}D * low THEN 'below_range'
                       WHEN trade_price > {HIGH_PRICE_FACTOR}D * high THEN 'above_range' END AS problem"""
    checked_trades = lookup(trades, latest_bars, join_keys).selectExpr(
        "id", "side", "* EXCEPT (id, side, salt)", problem_expr
    )
    return checked_trades.filter("problem IS NOT NULL")


def find_duplicate_lots(raw_lots: DataFrame) -> DataFrame:
    """Find lots that record the same purchase, ignoring case and surrounding spaces, with each group's smallest id."""
    string_cols = ["holder", "account", "sym"]
    value_cols = ["shares", "buy_date", "buy_price"]
    purchases = (
        typed_lots(raw_lots)
        .dropna(subset=["sym", *value_cols])
        .selectExpr(
            "id",
            SALT_EXPR,
            *(f"lower(trim({name})) AS {name}" for name in string_cols),
            *value_cols,
        )
    )
    duplicate_groups = (
        purchases.groupBy(*string_cols, *value_cols)
        .agg(
            *map(
                expr,
                [
                    "min(id) AS first_id",
                    "count(*) AS group_size",
                    "bit_or(shiftleft(1L, salt)) AS salts",
                ],
            )
        )
        .filter("group_size > 1")
        .selectExpr(
            "*",
            f"explode(filter(sequence(0, {NUM_SALT_BUCKETS - 1}), bit -> getbit(salts, bit) = 1)) AS salt",
        )
    )
    duplicates = lookup(
        purchases,
        duplicate_groups,
        [*string_cols, *value_cols, "salt"],
        "inner",
        match_nulls=True,
    )
    return duplicates.select("id", "first_id", "group_size")


def symbol_typo_matches(lots: DataFrame, priced_tickers: DataFrame) -> DataFrame:
    """Match each unpriced symbol to priced tickers within edit distance 1, ignoring case and surrounding spaces.

    Joins on deletion variants to avoid pairwise comparison. Two strings are one edit apart if deleting a
    character from one gives the other, or deleting the same position from both gives the same string.
    Tickers are aggregated per join key before the join, so even a hot key has only one row.
    """
    symbol_counts = (
        lots.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(expr("count(*) AS lots"))
    )
    unpriced = symbol_counts.join(priced_tickers, "ticker", "left_anti")
    candidates = (
        _spellings(priced_tickers.select("ticker"), as_is="shorter", shortened="longer")
        .groupBy("kind", "place", "text")
        .agg(expr("count(*) AS candidates"), expr("min(ticker) AS suggestion"))
    )
    matches_by_distance = (
        lookup(
            _spellings(unpriced, as_is="longer", shortened="shorter"),
            candidates,
            ["kind", "place", "text"],
        )
        .selectExpr(
            "*",
            "CASE WHEN candidates IS NOT NULL THEN IF(kind = 'same', 0, 1) END AS distance",
        )
        .groupBy("ticker", "lots", "distance")
        .agg(
            expr("min(suggestion) AS suggestion"),
            expr("coalesce(sum(candidates), 0) AS candidates"),
        )
    )
    best_match = expr(
        "min_by(struct(suggestion, distance, candidates), coalesce(distance, 2)) AS closest"
    )
    return (
        matches_by_distance.groupBy("ticker", "lots")
        .agg(best_match)
        .selectExpr("ticker AS sym", "lots", "closest.*")
    )


def _spellings(tickers: DataFrame, as_is: str, shortened: str) -> DataFrame:
    """Generate join keys (kind, place, text) for each `ticker`. Symbols one edit apart share exactly one key.

    `kind` describes the priced ticker relative to the entered symbol: 'same', 'changed' (one substitution),
    'longer' or 'shorter'. `as_is` is the kind for the full symbol and `shortened` the kind for its
    single-character deletions, so full symbols on one side join to deletion variants on the other.
    """
    normalised = tickers.selectExpr(
        "*",
        "upper(trim(ticker)) AS name",
        """transform(array_repeat(0, length(name)),
                     (_, place) -> concat(left(name, place), substr(name, place + 2))) AS cuts""",
    )
    format_key = "struct('{}' AS kind, {} AS place, {} AS text)".format
    keys_expr = f"""concat(
        array({format_key("same", 0, "name")}, {format_key(as_is, 0, "name")}),
        transform(cuts, (cut, place) -> {format_key("changed", "place", "cut")}),
        transform(array_distinct(cuts), cut -> {format_key(shortened, 0, "cut")}))"""
    return normalised.selectExpr(*tickers.columns, f"inline({keys_expr})")
