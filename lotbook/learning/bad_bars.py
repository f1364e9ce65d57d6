"""Anomaly scoring of bars against per-ticker baselines.

Fixed rules catch invalid values. A close that is 15% off for one day is possible, but for a low-volatility
ticker it is almost certainly a provider error. Baselines use quantiles, which are robust to such outliers.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.analytics.price_audits import (
    BAR_ANOMALY_RULES,
    ADJACENT_CLOSE_WINDOW,
    with_adjacent_closes,
)
from lotbook.functions.numbers import nan_as_null
from lotbook.operators.joins import lookup
from lotbook.operators.prices import filter_dated_bars
from lotbook.operators.series import join_ticker_series

# Log-scale features of each bar. Real moves persist, so a price is compared with the neighbour closest in value.
SIGNALS = {
    "close": "least(abs(ln(close) - ln(before_1)), abs(ln(close) - ln(after_1)))",
    "open": "least(abs(ln(open_price) - ln(before_1)), abs(ln(open_price) - ln(close)))",
    "range": "ln(high_price) - ln(low_price)",
    "volume": "log1p(traded_volume)",
}

# Bars that violate these rules are definitely invalid and have no meaningful log-scale signals.
INVALID_BAR_RULES = ("non_positive_price", "negative_volume", "high_below_low")

# Lower bound on a signal's spread, so that a constant-price ticker is not flagged on every tick.
MIN_SPREAD = 0.002

# Deviation from the baseline, in spreads, that scores 0.5. It is high because real moves are heavy-tailed.
EVEN_ODDS_DEVIATION = 6

# An incoming close is compared with the median of this many stored closes, since one may itself be an error.
RECENT_CLOSES = 3


def compute_bar_signals(prices: DataFrame) -> DataFrame:
    """Compute each dated bar's SIGNALS, rule violation flags and `is_repeat` (same values as the previous bar)."""
    ohlcv = "struct(open_price, high_price, low_price, close, traded_volume)"
    return with_adjacent_closes(
        filter_dated_bars(prices).withColumnRenamed("close_price", "close")
    ).selectExpr(
        "ticker",
        "date",
        f"{ohlcv} <=> lag({ohlcv}) OVER ({ADJACENT_CLOSE_WINDOW}) AS is_repeat",
        f"{_violates_any_rule(INVALID_BAR_RULES)} AS is_impossible",
        f"{_violates_any_rule(BAR_ANOMALY_RULES)} AS breaks_fixed_rule",
        *(f"{expr} AS {name}" for name, expr in SIGNALS.items()),
    )


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of each signal and the rate of repeated bars, per ticker."""
    sorted_signals = (
        F.expr(f"sort_array(collect_list({name})) AS {name}") for name in SIGNALS
    )
    by_ticker = signals.groupBy("ticker").agg(
        *sorted_signals, F.expr("avg(CAST(is_repeat AS INT)) AS repeat_rate")
    )
    deciles = "transform(array(1, 5, 9), tenths -> get({0}, CAST(size({0}) * tenths DIV 10 AS INT))) AS usual_{0}"
    return by_ticker.selectExpr("ticker", *map(deciles.format, SIGNALS), "repeat_rate")


def score_bars(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each bar's anomaly `score` from 0 to 1, with the most anomalous `signal` and its `deviation` in spreads.

    High scores without `breaks_fixed_rule` indicate errors that the fixed rules miss.
    """
    deviations = {
        name: f"abs({name} - usual_{name}[1]) / {_spread(name)}" for name in SIGNALS
    }
    deviations["repeat"] = "IF(is_repeat, -2 * ln(greatest(repeat_rate, 1e-4)), 0D)"
    candidates = (
        f"struct(coalesce({expr}, 0D) AS deviation, '{name}' AS signal)"
        for name, expr in deviations.items()
    )
    max_deviations = lookup(signals, baselines, ["ticker"]).selectExpr(
        "*", f"greatest({', '.join(candidates)}) AS worst"
    )
    return max_deviations.selectExpr(
        "ticker",
        "date",
        f"IF(is_impossible, 1D, {_anomaly_score('worst.deviation')}) AS score",
        "IF(is_impossible, 'impossible', worst.signal) AS signal",
        "worst.deviation",
        "breaks_fixed_rule",
    )


def screen_bars(
    incoming: DataFrame,
    baselines: DataFrame,
    closes: DataFrame,
    probe_factor: float = 1.5,
) -> DataFrame:
    """Score each raw bar independently before loading, using the stored `baselines` and `closes`.

    The close is compared with the latest stored closes before it, adjusted for elapsed trading days, and the
    daily range with the baseline range. `probe_score` is the score the row would get if all its prices were
    multiplied by `probe_factor`. Both scores are null when there is no reference data.
    """
    bars = incoming.selectExpr("ticker", "date AS day", "struct(*) AS bar")
    recent_closes = f"sort_array(slice(reverse(close), 1, {RECENT_CLOSES}))"
    with_expected = join_ticker_series(
        bars, closes, "DATE '0001-01-01'", "day - 1", key="bar"
    ).selectExpr(
        "ticker",
        "bar",
        f"get({recent_closes}, least(size(close), {RECENT_CLOSES}) DIV 2) AS expected",
        "greatest(datediff(day, try_element_at(date, -1)) * 5 / 7, 1) AS days_since",
    )

    def build_score_expr(factor: float) -> str:
        close_diff = (
            f"abs(ln({factor}D * bar.close) - ln(expected)) / sqrt(days_since + 1)"
        )
        range_diff = "abs(ln(bar.high) - ln(bar.low) - usual_range[1])"
        deviations = (
            f"{close_diff} / (usual_close[1] + {_spread('close')})",
            f"{range_diff} / {_spread('range')}",
        )
        max_deviation = f"greatest({', '.join(map(nan_as_null, deviations))})"
        is_invalid = f"least(bar.open, bar.high, bar.low, bar.close) <= 0 OR bar.high < {nan_as_null('bar.low')}"
        return (
            f"IF({is_invalid} OR bar.volume < 0, 1D, {_anomaly_score(max_deviation)})"
        )

    scores = (
        f"{build_score_expr(1.0)} AS score",
        f"{build_score_expr(probe_factor)} AS probe_score",
    )
    return lookup(with_expected, baselines, ["ticker"]).selectExpr("bar.*", *scores)


def _spread(signal: str) -> str:
    return f"greatest((usual_{signal}[2] - usual_{signal}[0]) / 2, {MIN_SPREAD}D)"


def _anomaly_score(deviation: str) -> str:
    return f"1 - 1 / (1 + pow({deviation} / {EVEN_ODDS_DEVIATION}, 4))"


def _violates_any_rule(rule_names: Iterable[str]) -> str:
    return f"({' OR '.join(f'({BAR_ANOMALY_RULES[name]})' for name in rule_names)}) IS TRUE"
