"""Forecast a ticker's volatility, measured as its mean absolute daily return, for the next calendar month.

The forecast is a weighted sum of last month's volatility, a short rolling average and the long-run average.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.operators.prices import plausible_returns
from lotbook.sources.frames import create_small_df

MIN_RETURNS = 10
RECENT_MONTHS = 3
FEATURES = ("previous", "recent", "long_run")

# Strength of the shrinkage towards equal weights, in ticker-months. It only matters for small training sets.
PRIOR_STRENGTH = 1.0
IRLS_ITERATIONS = 3


def monthly_movements(closes: DataFrame) -> DataFrame:
    """Compute each ticker's `actual` monthly volatility along with FEATURES, which use earlier months only."""
    monthly_volatility = (
        plausible_returns(closes)
        .groupBy("ticker", expr("trunc(date, 'month') AS month"))
        .agg(expr("avg(abs(daily_return)) AS actual"), expr("count(*) AS returns"))
        .filter(f"returns >= {MIN_RETURNS}")
    )
    window_spec = "PARTITION BY ticker ORDER BY month"
    features = monthly_volatility.selectExpr(
        "ticker",
        "month",
        "actual",
        f"IF(lag(month) OVER ({window_spec}) = add_months(month, -1), lag(actual) OVER ({window_spec}), NULL) AS previous",
        f"avg(actual) OVER ({window_spec} ROWS BETWEEN {RECENT_MONTHS} PRECEDING AND 1 PRECEDING) AS recent",
        f"avg(actual) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS long_run",
    )
    return features.filter("previous IS NOT NULL")


def fit_movement_model(training: DataFrame) -> DataFrame:
    """Return one row of feature weights, minimising absolute error by iteratively reweighted least squares (IRLS).

    Each iteration runs a single aggregation that returns a 3x4 matrix.
    """
    prior = np.full(len(FEATURES), 1 / len(FEATURES))
    weights = prior
    product_exprs = ", ".join(
        f"sum(trust * {a} * {b})" for a in FEATURES for b in (*FEATURES, "actual")
    )
    for _ in range(IRLS_ITERATIONS):
        sample_weight_expr = f"1 / greatest(abs(actual - {_weighted_feature_sum(weights)}), long_run / 10) AS trust"
        weighted_samples = training.filter("long_run > 0").selectExpr(
            "*", sample_weight_expr
        )
        product_sums, scale = weighted_samples.selectExpr(
            f"array({product_exprs})", "avg(trust * long_run * long_run)"
        ).first()
        if scale is None:
            break
        moments = np.reshape(product_sums, (len(FEATURES), -1)) / scale
        ridge_penalty = PRIOR_STRENGTH * np.eye(len(FEATURES))
        weights = np.linalg.solve(
            moments[:, :-1] + ridge_penalty, moments[:, -1] + ridge_penalty @ prior
        )
    return create_small_df(
        training.sparkSession,
        [weights],
        ", ".join(f"{name} double" for name in FEATURES),
    )


def forecast_movements(features: DataFrame, model: DataFrame) -> DataFrame:
    """Apply a fitted or stored model and return (ticker, month, previous, actual, forecast)."""
    forecast_expr = f"greatest({_weighted_feature_sum(model.select(*FEATURES).first())}, 0D) AS forecast"
    return features.selectExpr("ticker", "month", "previous", "actual", forecast_expr)


def error_report(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the mean absolute error of the forecasts against a previous-month baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(previous - actual)) AS previous_month_error",
    )


def _weighted_feature_sum(weights) -> str:
    return f"({' + '.join(f'{float(weight)}D * {name}' for weight, name in zip(weights, FEATURES))})"
