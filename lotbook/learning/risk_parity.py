"""Risk parity weights that equalise the risk contributions of each holder's largest holdings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from lotbook.learning.matrices import kept_returns
from lotbook.operators.joins import lookup
from lotbook.operators.series import Batches, collect_ticker_series
from lotbook.sources.scratch import checkpoint_to_parquet

# Added to the covariance diagonal (each ticker's sum of squared returns) so a ticker with no returns has non-zero risk.
RISK_FLOOR = 1e-4
NEWTON_TOLERANCE = 1e-7
MAX_NEWTON_STEPS = 500


def risk_parity_weights(largest_holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the current and risk parity weight of each holding. Each holder must have only a few holdings.

    Covariance here is uncentred and unscaled: the sum of the products of two tickers' returns on shared dates.
    It is computed once per distinct pair held, so return series are never shuffled with the holdings.
    """
    portfolios = largest_holdings.groupBy("holder").agg(
        expr("sort_array(collect_list(struct(ticker, market_value))) AS holdings")
    )
    pairs = portfolios.selectExpr("*", "posexplode(holdings) AS (row, own)").selectExpr(
        "holder",
        "row",
        "own.*",
        "posexplode(slice(holdings.ticker, 1, row + 1)) AS (column, other)",
    )
    covariances = _joint_risks(pairs.select("ticker", "other"), closes)
    cells_expr = expr(
        "collect_list(struct(row, column, coalesce(risk, 0D) AS risk, ticker, market_value)) AS cells"
    )
    matrices = (
        lookup(pairs, covariances, ["ticker", "other"])
        .groupBy("holder")
        .agg(cells_expr)
    )
    return matrices.mapInArrow(
        _compute_weight_batches,
        "holder string, ticker string, current_weight double, target_weight double",
    )


def equal_risk_weights(covariances: np.ndarray) -> np.ndarray:
    """Minimise x'Sx / 2 - sum(log x) for each matrix S by damped Newton steps (Spinu, 2013), then scale x to sum to 1."""
    identity = np.eye(covariances.shape[-1])
    weights = np.linalg.diagonal(covariances) ** -0.5
    weights *= np.sqrt(
        len(identity) / np.einsum("...i,...ij,...j", weights, covariances, weights)
    )[..., None]
    for _ in range(MAX_NEWTON_STEPS):
        gradient = np.einsum("...ij,...j", covariances, weights) - 1 / weights
        step = np.linalg.solve(
            covariances + identity * weights[..., None] ** -2, gradient[..., None]
        )[..., 0]
        weights -= step / (1 + np.abs(step / weights).max(axis=-1, keepdims=True))
        if np.abs((gradient * step).sum(axis=-1)).max() < NEWTON_TOLERANCE**2:
            return weights / weights.sum(axis=-1, keepdims=True)
    raise ArithmeticError("the equal-risk weights did not converge")


def _joint_risks(pairs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute each pair's dot product of returns. Missing days are zero-filled so series align by start date offset."""
    gaps_expr = "zip_with(date, slice(array_prepend(date, date[0]), 1, size(date)), (day, last) -> datediff(day, last) - 1)"
    dense_returns_expr = f"flatten(zip_with({gaps_expr}, daily_return, (gap, move) -> array_append(array_repeat(0D, gap), move))) moves"
    series = checkpoint_to_parquet(
        collect_ticker_series(kept_returns(closes)).selectExpr(
            "ticker", "date[0] AS since", dense_returns_expr
        )
    )
    # The pairs are small but expensive to process, so set the partition count explicitly.
    pairs = pairs.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "ticker", "other"
    ).distinct()
    paired_series = pairs.join(series, "ticker").join(
        series.toDF("other", "other_since", "other_moves"), "other"
    )
    products_expr = "transform(moves, (move, day) -> move * coalesce(get(other_moves, day + shift), 0D))"
    return paired_series.withColumn(
        "shift", datediff("since", "other_since")
    ).selectExpr(
        "ticker",
        "other",
        f"aggregate({products_expr}, 0D, (total, product) -> total + product) AS risk",
    )


def _compute_weight_batches(batches: Batches) -> Batches:
    """Compute weights per batch, padding small portfolios with uncorrelated holdings that do not affect weight ratios."""
    for batch in batches:
        holder_indices = batch["cells"].value_parent_indices().to_numpy()
        cells = pa.RecordBatch.from_struct_array(batch["cells"].flatten())
        row, column, covariance, market_value = (
            cells[name].to_numpy() for name in ("row", "column", "risk", "market_value")
        )
        matrices = np.zeros((len(batch), row.max() + 1, row.max() + 1))
        matrices[holder_indices, row, column] = matrices[
            holder_indices, column, row
        ] = covariance
        diagonal_indices = np.flatnonzero(row == column)
        holder_indices = holder_indices[diagonal_indices]
        market_value = market_value[diagonal_indices]
        target_weights = equal_risk_weights(
            matrices + RISK_FLOOR * np.eye(row.max() + 1)
        )[holder_indices, row[diagonal_indices]]
        yield pa.record_batch(
            {
                "holder": batch["holder"].take(holder_indices),
                "ticker": cells["ticker"].take(diagonal_indices),
                "current_weight": market_value
                / np.bincount(holder_indices, market_value)[holder_indices],
                "target_weight": target_weights
                / np.bincount(holder_indices, target_weights)[holder_indices],
            }
        )
