"""Estimation of the leading daily factor, which best explains returns across all tickers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lotbook.learning.matrices import to_epoch_days, kept_returns, build_return_matrix
from lotbook.operators.series import (
    Batches,
    slice_batches,
    collect_ticker_series,
    explode_series,
)
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import checkpoint

SUBSPACE_SIZE = 64
RESIDUAL_TOLERANCE = 1e-10
MOST_PASSES = 100


@dataclass(frozen=True)
class Factor:
    """The factor's unit-length `values` (date, factor) and the `loadings` (ticker, days, loading)."""

    values: DataFrame
    loadings: DataFrame


def fit_leading_factor(closes: DataFrame, subspace_size: int = SUBSPACE_SIZE) -> Factor:
    """Compute the first singular vector of the tickers-by-days return matrix, without centring or scaling.

    Only days-by-`subspace_size` matrices leave the executors, regardless of the number of tickers.
    The sign is chosen so that the sum of the loadings is non-negative.
    """
    series = checkpoint(collect_ticker_series(kept_returns(closes)))
    returns = explode_series(series, "date", "daily_return")
    totals = (
        returns.groupBy("date")
        .agg(expr("sum(daily_return) AS total"))
        .toArrow()
        .sort_by("date")
    )
    factor = (
        _leading_direction(series, to_epoch_days(totals["date"]), subspace_size)
        if len(totals)
        else np.zeros(0)
    )
    if factor @ totals["total"].to_numpy() < 0:
        factor = -factor
    values = create_small_df(
        closes.sparkSession,
        zip(totals["date"].to_pylist(), factor),
        "date date, factor double",
    )
    loadings = (
        returns.join(broadcast(values), "date")
        .groupBy("ticker")
        .agg(expr("count(*) AS days"), expr("sum(daily_return * factor) AS loading"))
    )
    return Factor(values, loadings)


def _leading_direction(
    series: DataFrame, calendar: np.ndarray, subspace_size: int
) -> np.ndarray:
    """Find the leading singular vector by subspace iteration, with one pass over the series per iteration."""
    product = np.random.default_rng(0).normal(
        size=(len(calendar), min(len(calendar), subspace_size))
    )
    for _ in range(MOST_PASSES):
        basis = np.linalg.qr(product).Q
        product = _gram_product(series, calendar, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        direction = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(product @ eigvecs[:, -1] - eigvals[-1] * direction)
            <= RESIDUAL_TOLERANCE * eigvals[-1]
        ):
            return direction
    raise ArithmeticError(
        f"the leading factor has too many near-equal rivals to settle in {MOST_PASSES} passes"
    )


def _gram_product(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ basis` for the return matrix A, summing within each partition and then by day."""

    def compute_partial_product(batches: Batches) -> Batches:
        product = np.zeros_like(basis)
        for batch in slice_batches(batches):
            returns = build_return_matrix(batch, calendar)
            product += returns.T @ (returns @ basis)
        yield pa.record_batch(
            {"day": np.arange(len(calendar)), "product": list(product)}
        )

    total = vector_to_array(Summarizer.sum(array_to_vector(col("product")))).alias(
        "product"
    )
    by_day = (
        series.mapInArrow(compute_partial_product, "day long, product array<double>")
        .groupBy("day")
        .agg(total)
    )
    return (
        pc.list_flatten(by_day.toArrow().sort_by("day")["product"])
        .to_numpy()
        .reshape(basis.shape)
    )
