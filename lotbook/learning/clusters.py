"""Risk profiles: k-means clustering of tickers by standardised beta and volatility.

A single k-means run can converge to a poor local optimum, and many runs over the full dataset would be
slow. Spark therefore first aggregates the points into a fine grid. Multiple initialisations are run on
that summary, and the best centres are then refined on the full dataset.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lotbook.functions.numbers import has_multiple_values
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import checkpoint

NUM_CLUSTERS = 4
NUM_INITIALISATIONS = 30

# Minimum relative error reduction required to keep iterating, which guarantees termination.
CONVERGENCE_TOLERANCE = 1e-3

# Grid cells per standard deviation near the mean. Cells widen further out to keep the cell count small.
GRID_DENSITY = 8

MODEL_SCHEMA = """cluster int, beta_centre double, volatility_centre double,
           beta_mean double, beta_deviation double, volatility_mean double, volatility_deviation double"""


@dataclass(frozen=True)
class RiskProfiles:
    """The fitted `model` (scaled centre and scaling parameters per cluster) and cluster assignments (`members`)."""

    model: DataFrame
    members: DataFrame


def fit_risk_profiles(betas: DataFrame) -> RiskProfiles:
    """Cluster the tickers with a non-null beta, numbering the clusters from 0 by ascending mean volatility."""
    features = checkpoint(
        betas.filter("beta IS NOT NULL").select("ticker", "beta", "volatility")
    )
    moments = (
        f"avg({name}), IF({has_multiple_values(name)}, stddev_pop({name}), 0D)"
        for name in ("beta", "volatility")
    )
    scaling = features.selectExpr(f"array({', '.join(moments)})").first()[0]
    points = _standardise_features(features, scaling)
    grid_keys = (expr(f"floor(asinh({axis}) * {GRID_DENSITY})") for axis in "xy")
    cells = (
        points.groupBy(*grid_keys)
        .agg(expr("array(avg(x), avg(y), count(*)) AS summary"))
        .collect()
    )
    summary = np.array([row.summary for row in sorted(cells)])
    centres = (
        _refine_centres(points, _select_initial_centres(summary[:, :2], summary[:, 2]))
        if cells
        else []
    )
    rows = [(cluster, *centre, *scaling) for cluster, centre in enumerate(centres)]
    model = create_small_df(betas.sparkSession, rows, MODEL_SCHEMA)
    return RiskProfiles(model, assign_risk_profiles(features, model))


def assign_risk_profiles(betas: DataFrame, model: DataFrame) -> DataFrame:
    """Return (ticker, beta, volatility, cluster), using the nearest centre of a fitted or stored model."""
    rows = sorted(model.collect())
    if not rows:
        return betas.selectExpr(
            "ticker", "beta", "volatility", "CAST(NULL AS INT) AS cluster"
        )
    assigned = _assign_clusters(
        _standardise_features(betas, rows[0][3:]), [row[1:3] for row in rows]
    )
    return assigned.select("ticker", "beta", "volatility", "cluster")


def _standardise_features(features: DataFrame, scaling: list[float]) -> DataFrame:
    return features.withColumn("scaling", lit(list(scaling))).selectExpr(
        "*",
        "coalesce(try_divide(beta - scaling[0], scaling[1]), 0D) AS x",
        "coalesce(try_divide(volatility - scaling[2], scaling[3]), 0D) AS y",
    )


def _assign_clusters(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Add the index of the nearest centre as `cluster`, and the squared `distance` to it."""
    candidates = ", ".join(
        f"struct(pow(x - {x}D, 2) + pow(y - {y}D, 2) AS distance, {x}D AS at_x, {y}D AS at_y, {index} AS cluster)"
        for index, (x, y) in enumerate(centres)
    )
    return points.selectExpr(
        "*", f"array_min(array({candidates})) AS nearest"
    ).selectExpr("*", "nearest.*")


def _refine_centres(
    points: DataFrame, centres: list[tuple[float, float]]
) -> list[tuple[float, float]]:
    """Run Lloyd's algorithm on all points, seeding each missing cluster with the farthest point."""
    error = np.inf
    while True:
        agg_exprs = (
            "avg(x) AS x",
            "avg(y) AS y",
            "sum(distance) AS error",
            "max(array(distance, x, y)) AS farthest",
        )
        rows = (
            _assign_clusters(points, centres)
            .groupBy("cluster")
            .agg(*map(expr, agg_exprs))
            .collect()
        )
        cluster_stats = sorted(rows, key=lambda row: (row.y, row.x))
        active_centres = [centres[row.cluster] for row in cluster_stats]
        distance, *farthest = max(row.farthest for row in cluster_stats)
        previous_error = error
        error = sum(row.error for row in cluster_stats)
        if len(cluster_stats) < NUM_CLUSTERS and distance > 0:
            centres = [*active_centres, tuple(farthest)]
        elif error == 0 or error >= previous_error * (1 - CONVERGENCE_TOLERANCE):
            break
        else:
            centres = [(row.x, row.y) for row in cluster_stats]
    return active_centres


def _select_initial_centres(
    cells: np.ndarray, weights: np.ndarray
) -> list[tuple[float, float]]:
    """Return the lowest-error centres from several seeded k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(0)
    runs = [
        _run_lloyd(cells, weights, _init_kmeans_plus_plus(cells, weights, rng))
        for _ in range(NUM_INITIALISATIONS)
    ]
    return [tuple(centre) for centre in min(runs, key=lambda run: run[0])[1].tolist()]


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < NUM_CLUSTERS and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            cells, cells[centre_indices]
        ).min(axis=0)
    return cells[centre_indices]


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    error = np.inf
    while True:
        distances = _squared_distances(cells, centres)
        previous_error = error
        error = weights @ distances.min(axis=0)
        if error >= previous_error * (1 - CONVERGENCE_TOLERANCE):
            break
        labels = distances.argmin(axis=0)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centres = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
    return error, centres


def _squared_distances(cells: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (cells[:, 0] - centres[:, :1]) ** 2 + (cells[:, 1] - centres[:, 1:]) ** 2
