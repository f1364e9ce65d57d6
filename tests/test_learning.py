"""Tests for results with no SQL equivalent, validated by brute force, defining equations or holdout accuracy."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from lotbook.analytics import activity, cash_flows, performance
from lotbook.analytics.portfolio_scores import CRITERIA
from lotbook.learning import bad_bars, clusters, factor, neighbours, sectors, volatility
from lotbook.learning.risk_parity import (
    RISK_FLOOR,
    equal_risk_weights,
    risk_parity_weights,
)
from lotbook.queries.index import QUERIES
from lotbook.queries.sql import load_sql_statements
from lotbook.schemas import LOT
from lotbook.sources.frames import create_small_df
from tests.compare import run_duckdb
from tests.samples import parse_date, make_df, lot, rows

SQL_STATEMENTS = load_sql_statements()


@pytest.fixture(params=["realistic", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def result(spark, query_name, data_dir) -> pd.DataFrame:
    return QUERIES[query_name](spark, data_dir).toArrow().to_pandas()


def run_reference_query(query_name, data_dir) -> pd.DataFrame:
    return run_duckdb(SQL_STATEMENTS[query_name], data_dir).to_pandas()


def load_returns_matrix(data_dir) -> pd.DataFrame:
    return run_reference_query("plausible_returns", data_dir).pivot(
        index="ticker", columns="date", values="daily_return"
    )


def generate_market_returns(
    num_tickers: int, num_days: int, groups: int = 4
) -> np.ndarray:
    """Generate synthetic returns as the sum of a market factor, the ticker's group factor and noise."""
    sample_normal = np.random.default_rng(5).normal
    group_returns = sample_normal(0, 0.008, (groups, num_days))[
        np.arange(num_tickers) % groups
    ]
    return (
        sample_normal(0, 0.008, num_days)
        + group_returns
        + sample_normal(0, 0.01, (num_tickers, num_days))
    )


def make_close_prices_df(spark, returns: np.ndarray):
    closes = 50 * np.cumprod(np.c_[np.ones(len(returns)), 1 + returns], axis=1)
    start_date = dt.date(2023, 7, 1)
    bars = [
        (f"T{n:04}", start_date + dt.timedelta(days=offset), close)
        for (n, offset), close in np.ndenumerate(closes)
    ]
    return create_small_df(spark, bars, "ticker string, date date, close double")


def test_money_weighted_return_gives_zero_npv_per_holder(spark, data_dir):
    lots_pdf = run_reference_query("position_gain_loss", data_dir).dropna(
        subset=["holder", "buy_date", "last_date"]
    )
    portfolios = lots_pdf.query(
        "cost_basis > 0 and market_value >= 0 and last_date > buy_date"
    ).groupby("holder")
    actual_pdf = result(spark, "money_weighted_return", data_dir).set_index("holder")
    assert len(actual_pdf) == portfolios.ngroups
    for holder, holder_pdf in portfolios:
        amounts = np.r_[-holder_pdf.cost_basis, holder_pdf.market_value]
        row = actual_pdf.loc[holder]
        years = np.array(
            [
                (date - holder_pdf.buy_date.min()).days / 365
                for date in [*holder_pdf.buy_date, *holder_pdf.last_date]
            ]
        )
        assert (row.lots, row.invested) == (
            len(holder_pdf),
            pytest.approx(holder_pdf.cost_basis.sum()),
        )
        assert row.solved == (
            (amounts / 0.01**years).sum() * (amounts / 11**years).sum() <= 0
        )
        if row.solved:
            present_values = amounts / (1 + row.rate) ** years
            assert (
                -0.99 <= row.rate <= 10
                and abs(present_values.sum()) <= 1e-8 * abs(present_values).sum()
            )
        else:
            assert np.isnan(row.rate)


def test_money_weighted_return_edge_cases(spark):
    start = dt.date(2023, 1, 1)
    cases = {
        "at the top": (1100, 365),
        "beyond": (5000, 365),
        "centuries": (100, 200_000),
        "wiped out": (0, 365),
    }
    lots = [
        (name, 100, value, start, start + dt.timedelta(days=days))
        for name, (value, days) in cases.items()
    ]
    schema = "holder string, cost_basis double, market_value double, buy_date date, last_date date"
    lot_values_df = create_small_df(spark, lots, schema)
    rates = [
        rate
        for _, rate in rows(
            cash_flows.money_weighted_returns(lot_values_df), "holder", "rate"
        )
    ]
    assert rates == [pytest.approx(10), None, pytest.approx(0), None]


def test_risk_parity_weights_equalise_risk_contributions(spark, data_dir):
    returns_pdf = load_returns_matrix(data_dir)
    weights_pdf = result(spark, "risk_parity_weights", data_dir)
    holdings_pdf = run_reference_query("top_holdings_per_holder", data_dir).merge(
        weights_pdf, "outer", ["holder", "ticker"], validate="1:1"
    )
    for _, holder_pdf in holdings_pdf.groupby("holder"):
        returns = returns_pdf.reindex(holder_pdf.ticker).fillna(0).to_numpy()
        weights = holder_pdf.target_weight.to_numpy()
        risk_contributions = weights * (
            (returns @ returns.T + RISK_FLOOR * np.eye(len(holder_pdf))) @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-9
        )
        np.testing.assert_allclose(
            holder_pdf.current_weight,
            holder_pdf.market_value / holder_pdf.market_value.sum(),
        )


def test_equal_risk_weights_handle_identical_inverse_and_zero_returns():
    rng = np.random.default_rng(2)
    for _ in range(200):
        returns = rng.choice([-1, 0, 1, 1], (15, 2)) @ rng.normal(0, 0.2, (2, 400))
        risk_matrix = returns @ returns.T + RISK_FLOOR * np.eye(15)
        weights = equal_risk_weights(risk_matrix)
        risk_contributions = weights * (risk_matrix @ weights)
        assert weights.min() > 0
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-6
        )


def test_holdings_without_returns_get_equal_weights(spark):
    holdings_df = create_small_df(
        spark,
        [("h", "X", 1), ("h", "Y", 3)],
        "holder string, ticker string, market_value double",
    )
    weights_df = risk_parity_weights(
        holdings_df, make_close_prices_df(spark, generate_market_returns(1, 5))
    )
    assert rows(weights_df, "current_weight", "target_weight") == [
        (0.25, 0.5),
        (0.75, 0.5),
    ]


def first_component_loadings(returns: np.ndarray) -> np.ndarray:
    loadings = returns @ np.linalg.svd(returns, full_matrices=False).Vh[0]
    return loadings * np.sign(loadings.sum())


def test_factor_loadings_match_exact_svd(spark, data_dir):
    returns_pdf = load_returns_matrix(data_dir)
    loadings_pdf = result(spark, "leading_return_factor", data_dir).sort_values(
        "ticker"
    )
    factor_pdf = result(spark, "leading_factor_values", data_dir).sort_values("date")
    assert list(loadings_pdf.days) == list(returns_pdf.count(axis=1))
    np.testing.assert_allclose(
        loadings_pdf.loading,
        first_component_loadings(returns_pdf.fillna(0).to_numpy()),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        returns_pdf.fillna(0).to_numpy() @ factor_pdf.factor,
        loadings_pdf.loading,
        atol=1e-10,
    )


def test_factor_converges_to_svd_when_days_exceed_subspace_size(spark):
    returns = generate_market_returns(40, 90)
    loadings = rows(
        factor.fit_leading_factor(
            make_close_prices_df(spark, returns), subspace_size=12
        ).loadings,
        "ticker",
        "loading",
    )
    np.testing.assert_allclose(
        [loading for _, loading in loadings],
        first_component_loadings(returns),
        atol=1e-8,
    )


def test_factor_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(factor, "MOST_PASSES", 2)
    with pytest.raises(ArithmeticError):
        factor.fit_leading_factor(
            make_close_prices_df(spark, generate_market_returns(40, 90)),
            subspace_size=2,
        )


def test_constant_prices_have_zero_factor_loadings(spark):
    assert (
        rows(
            factor.fit_leading_factor(
                make_close_prices_df(spark, np.zeros((2, 9)))
            ).loadings,
            "days",
            "loading",
        )
        == [(9, 0)] * 2
    )


def assert_similarity_near_optimal(
    actual_pdf: pd.DataFrame, returns_pdf: pd.DataFrame, shortfall: float
):
    unit_vectors = returns_pdf.div(np.linalg.norm(returns_pdf, axis=1), axis=0)
    similarity_matrix = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    actual_pdf = actual_pdf.sort_values(
        ["ticker", "similarity", "neighbour"], ascending=[True, False, True]
    )
    assert list(actual_pdf["rank"]) == [1, 2, 3, 4, 5] * len(returns_pdf)
    assert not actual_pdf.duplicated(["ticker", "neighbour"]).any()
    np.testing.assert_allclose(
        actual_pdf.similarity,
        [
            similarity_matrix.at[pair]
            for pair in zip(actual_pdf.ticker, actual_pdf.neighbour)
        ],
    )
    assert (
        actual_pdf.similarity.mean()
        >= np.sort(similarity_matrix)[:, -5:].mean() - shortfall
    )


def test_approximate_neighbours_are_near_optimal(spark, data_dir):
    returns_pdf = load_returns_matrix(data_dir)
    eligible_pdf = returns_pdf[
        (returns_pdf.count(axis=1) >= 60) & (returns_pdf.abs().sum(axis=1) > 0)
    ].fillna(0)
    assert_similarity_near_optimal(
        result(spark, "approx_similar_tickers", data_dir),
        eligible_pdf,
        shortfall=neighbours.MAX_SIMILARITY_SHORTFALL,
    )


@pytest.mark.parametrize("tickers", [1, 3])
def test_neighbour_search_returns_all_pairs_for_few_tickers(spark, tickers):
    neighbours_df = neighbours.find_similar_tickers(
        make_close_prices_df(spark, generate_market_returns(tickers, 70))
    )
    assert rows(neighbours_df, "ticker", "neighbour") == list(
        itertools.permutations([f"T{n:04}" for n in range(tickers)], 2)
    )


def test_neighbours_across_blocks_are_near_optimal_with_many_duplicate_series(spark):
    returns = generate_market_returns(600, 200, groups=8)
    returns[:200] = returns[0]
    actual_pdf = (
        neighbours.find_similar_tickers(
            make_close_prices_df(spark, returns), block_size=50
        )
        .toArrow()
        .to_pandas()
    )
    assert_similarity_near_optimal(
        actual_pdf,
        pd.DataFrame(returns, [f"T{n:04}" for n in range(600)]),
        shortfall=0.05,
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def standardise_features(members_pdf: pd.DataFrame) -> np.ndarray:
    points = members_pdf[["beta", "volatility"]].to_numpy()
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_clusters_are_near_best_kmeans_inertia_and_ordered_by_volatility(
    spark, data_dir
):
    members_pdf = result(spark, "ticker_risk_clusters", data_dir)
    assert sorted(members_pdf.ticker) == sorted(
        run_reference_query("ticker_beta", data_dir).dropna(subset="beta").ticker
    )
    mean_volatility = members_pdf.groupby("cluster").volatility.mean()
    assert (
        list(mean_volatility.index) == [0, 1, 2, 3]
        and mean_volatility.is_monotonic_increasing
    )
    points = standardise_features(members_pdf)
    best_inertia = np.inf
    for seed in range(100):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(20):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_inertia = min(best_inertia, within_cluster_sum_of_squares(points, labels))
    assert (
        within_cluster_sum_of_squares(points, members_pdf.cluster.to_numpy())
        <= 1.1 * best_inertia
    )


@pytest.mark.parametrize(
    "volatilities, expected",
    [
        ([0.1] * 3, [0, 0, 0]),
        ([0.3, 0.1, 0.3, 0.1, 0.1], [1, 0, 1, 0, 0]),
        ([0.1, 0.1001, 0.1002, 90], [0, 1, 2, 3]),
    ],
)
def test_few_distinct_points_get_separate_clusters_regardless_of_partitioning(
    spark, volatilities, expected
):
    points = [(str(index), 1.0, value) for index, value in enumerate(volatilities)]
    for ordered_points in (points, points[::-1]):
        betas_df = create_small_df(
            spark, ordered_points, "ticker string, beta double, volatility double"
        )
        fit_result = clusters.fit_risk_profiles(betas_df)
        assert [
            cluster for _, cluster in rows(fit_result.members, "ticker", "cluster")
        ] == expected


def test_persisted_model_assigns_clusters_to_new_tickers(spark, data_dirs, warehouse):
    members_df = QUERIES["ticker_risk_clusters"](
        spark, data_dirs["realistic"], store_in=warehouse.folder.root
    )
    new_tickers_df = members_df.selectExpr(
        "concat('new ', ticker) AS ticker", "beta + 1e-9 AS beta", "volatility"
    )
    assigned_df = clusters.assign_risk_profiles(
        new_tickers_df, warehouse.read("model.risk_profiles")
    )
    assert rows(assigned_df, "volatility", "cluster") == rows(
        members_df, "volatility", "cluster"
    )


def test_screening_ranks_fifty_percent_price_errors_above_actual_prices(
    spark, data_dirs
):
    scores_pdf = result(spark, "screen_landed_bars", data_dirs["realistic"])
    assert len(scores_pdf) == len(
        run_reference_query("unloaded_prices", data_dirs["realistic"])
    )
    scores_pdf = scores_pdf.query("close > 0").dropna()
    assert (
        len(scores_pdf) > 200
        and (
            scores_pdf.probe_score.to_numpy()[:, None] > scores_pdf.score.to_numpy()
        ).mean()
        > 0.93
    )


def test_sector_holdout_accuracy_beats_majority_class_baseline(spark, data_dirs):
    predictions_pdf = result(spark, "sector_imputation", data_dirs["realistic"])
    holdout_pdf = predictions_pdf.dropna(subset="known_sector")
    assert (holdout_pdf.ticker < "G").all() and predictions_pdf.confidence.between(
        0, 1
    ).all()
    assert (
        holdout_pdf.predicted_sector == holdout_pdf.known_sector
    ).mean() > holdout_pdf.known_sector.value_counts(True).max()


def test_holdout_and_unlabelled_tickers_get_sectors_from_training_set(spark, data_dir):
    return_counts = (
        run_reference_query("positive_closes", data_dir)
        .groupby("ticker")
        .daily_return.count()
    )
    labels = (
        run_reference_query("company_profiles", data_dir).set_index("ticker").sector
    )
    sector_by_ticker = {
        ticker: labels.get(ticker) or None
        for ticker in return_counts[return_counts >= 60].index
    }
    train_labels = {
        ticker: sector
        for ticker, sector in sector_by_ticker.items()
        if sector and ticker >= "G"
    }
    predictions_pdf = result(spark, "sector_imputation", data_dir)
    assert sorted(zip(predictions_pdf.ticker, predictions_pdf.known_sector)) == sorted(
        sector_by_ticker.items() - train_labels.items()
    )
    assert set(predictions_pdf.predicted_sector) <= (
        set(train_labels.values()) or {None}
    )


def test_sector_predictions_use_only_price_features(spark):
    labels = [
        (f"T{n:04}", "misleading" if n < 8 else f"group {n % 4}") for n in range(40)
    ]
    profiles_df = create_small_df(spark, labels, "ticker string, sector string")
    labelled_df = sectors.labelled_moves(
        make_close_prices_df(spark, generate_market_returns(40, 150)), profiles_df
    )
    test_df = labelled_df.where("ticker < 'T0008'")
    train_df = labelled_df.where("ticker >= 'T0008'")
    predictions_df = sectors.predict_sectors(
        test_df, sectors.fit_sector_model(train_df)
    )
    assert rows(predictions_df, "ticker", "predicted_sector") == [
        (f"T{n:04}", f"group {n % 4}") for n in range(8)
    ]
    untrained_predictions_df = sectors.predict_sectors(
        test_df, sectors.fit_sector_model(train_df.limit(0))
    )
    assert (
        rows(untrained_predictions_df, "predicted_sector", "confidence")
        == [(None, 0)] * 8
    )


def test_volatility_forecasts_cover_holdout_months_and_beat_naive_baseline(
    spark, data_dir
):
    returns_pdf = run_reference_query("plausible_returns", data_dir)
    monthly_abs_returns = returns_pdf.daily_return.abs().groupby(
        [returns_pdf.ticker, pd.to_datetime(returns_pdf.date).dt.to_period("M")]
    )
    mean_abs_returns = monthly_abs_returns.mean()[
        monthly_abs_returns.count() >= 10
    ].to_dict()
    expected = [
        (
            ticker,
            month.start_time.date(),
            pytest.approx(mean_abs_returns[ticker, month - 1]),
            pytest.approx(actual),
        )
        for (ticker, month), actual in mean_abs_returns.items()
        if month.year >= 2024 and (ticker, month - 1) in mean_abs_returns
    ]
    forecasts_pdf = result(spark, "volatility_forecast", data_dir).sort_values(
        ["ticker", "month"]
    )
    assert (
        list(forecasts_pdf.drop(columns="forecast").itertuples(index=False, name=None))
        == expected
    )
    assert (
        np.isfinite(forecasts_pdf.forecast).all()
        and (forecasts_pdf.forecast >= 0).all()
    )
    mae = (
        forecasts_pdf[["forecast", "previous"]]
        .sub(forecasts_pdf.actual, axis=0)
        .abs()
        .mean()
    )
    assert len(forecasts_pdf) < 200 or mae.forecast < mae.previous


def test_volatility_forecast_has_no_lookahead_bias(spark):
    base_returns = generate_market_returns(6, 270)
    shocked_returns = np.c_[base_returns[:, :214], 3 * base_returns[:, 214:]]
    forecasts = []
    for returns in (base_returns, shocked_returns):
        monthly_df = volatility.monthly_movements(make_close_prices_df(spark, returns))
        model = volatility.fit_movement_model(monthly_df.where("month < '2024-01-01'"))
        forecasts.append(
            rows(
                volatility.forecast_movements(
                    monthly_df.where("month = '2024-02-01'"), model
                ),
                "forecast",
            )
        )
    np.testing.assert_allclose(*forecasts)


def test_injected_anomalies_that_pass_validation_score_highest(spark):
    # Inject synthetic single-day anomalies: one close, one volume and one high.
    prices_df = make_close_prices_df(spark, generate_market_returns(3, 200)).selectExpr(
        "ticker",
        "date",
        "close * (1 + hash(date) % 9 / 2000) AS open_price",
        "close * IF(ticker = 'T0002' AND date = '2023-11-01', 1.3, 1.01) AS high_price",
        "close * 0.99 AS low_price",
        "close * IF(ticker = 'T0000' AND date = '2023-09-01', 1.15, 1) AS close_price",
        "(1000L + hash(date) % 300) * IF(ticker = 'T0001' AND date = '2023-10-01', 100, 1) AS traded_volume",
    )
    signals_df = bad_bars.compute_bar_signals(prices_df)
    scores_df = bad_bars.score_bars(signals_df, bad_bars.fit_baselines(signals_df))
    assert rows(scores_df.where("score > 0.5"), "ticker", "date", "signal") == [
        ("T0000", parse_date("2023-09-01"), "close"),
        ("T0001", parse_date("2023-10-01"), "volume"),
        ("T0002", parse_date("2023-11-01"), "range"),
    ]


def test_every_dated_bar_is_scored_and_known_spikes_score_high(spark, data_dir):
    scores_pdf = result(spark, "bad_bar_scores", data_dir)
    assert len(scores_pdf) == len(
        run_reference_query("stage_prices", data_dir).dropna(subset=["ticker", "date"])
    )
    labelled_pdf = scores_pdf.merge(
        run_reference_query("bar_sanity_checks", data_dir), "left", ["ticker", "date"]
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and labelled_pdf[labelled_pdf.problem.isna()].score.median() < 0.1
    )
    spikes_pdf = labelled_pdf.query("problem == 'spike'")
    assert len(spikes_pdf) and (spikes_pdf.score > 0.9).all()


def test_portfolio_scores_are_percentiles_within_size_peer_groups(spark, data_dir):
    scores_pdf = result(spark, "portfolio_scores", data_dir).sort_values(
        ["market_value", "holder"]
    )
    assert sorted(scores_pdf.holder) == sorted(
        set(run_reference_query("top_holdings_per_holder", data_dir).holder)
    )
    assert scores_pdf.peer_group.is_monotonic_increasing
    assert (scores_pdf.effective_sectors <= scores_pdf.effective_holdings + 1e-9).all()
    metrics = [
        scores_pdf.total_return,
        -scores_pdf.volatility,
        np.sqrt(scores_pdf.effective_holdings * scores_pdf.effective_sectors),
    ]
    for criterion, metric in zip(CRITERIA, metrics):
        peer_groups = metric.round(9).groupby(scores_pdf.peer_group)
        np.testing.assert_allclose(
            scores_pdf[criterion],
            100 * (peer_groups.rank() - 0.5) / peer_groups.transform("count"),
        )
    np.testing.assert_allclose(
        scores_pdf.score, scores_pdf[list(CRITERIA)].mean(axis=1)
    )


def test_approximate_distinct_counts_are_within_five_percent(spark, data_dir):
    lots_pdf = run_reference_query("lot_rows", data_dir).dropna(subset="buy_date")
    actual_pdf = result(spark, "approx_active_counts", data_dir)
    prefix_lengths = {"month": 7, "year": 4, "total": 0}
    assert actual_pdf.groupby("level").lots.sum().to_dict() == dict.fromkeys(
        prefix_lengths, len(lots_pdf)
    )
    for period in actual_pdf.itertuples():
        period_lots_pdf = lots_pdf[
            lots_pdf.buy_date.astype(str).str.startswith(
                str(period.period_start)[: prefix_lengths[period.level]]
            )
        ]
        assert period.lots == len(period_lots_pdf)
        assert [period.holders, period.symbols] == pytest.approx(
            [period_lots_pdf.holder.nunique(), period_lots_pdf.sym.nunique()], rel=0.05
        )


def test_monthly_sketches_support_arbitrary_month_ranges(spark):
    lots = [
        lot(1, "", None, bought="01-31"),
        lot(2, "a", None, bought="02-01"),
        lot(3, "a", "B", bought="03-01"),
    ]
    sketches_df = activity.build_monthly_sketches(make_df(spark, lots, LOT))
    assert rows(
        activity.activity_between(sketches_df, parse_date("01-15"), parse_date("02-29"))
    ) == [(2, 2, 0)]
    assert rows(
        activity.activity_between(sketches_df, parse_date("02-01"), parse_date("12-31"))
    ) == [(2, 1, 1)]


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    history_pdf = (
        run_reference_query("gain_loss_history", data_dir)
        .dropna(subset=["last_date", "market_value"])
        .query("cost_basis > 0")
    )
    multiples_by_date = (history_pdf.market_value / history_pdf.cost_basis).groupby(
        history_pdf.last_date
    )
    actual_pdf = result(spark, "approx_gain_percentiles", data_dir).set_index("date")
    assert actual_pdf.lots.to_dict() == multiples_by_date.count().to_dict()
    for (date, multiples), percentile in itertools.product(
        multiples_by_date, (5, 25, 50, 75, 95)
    ):
        ranks = (
            np.flatnonzero(
                np.sort(multiples) == actual_pdf.at[date, f"p{percentile:02}"]
            )
            + 1
        )
        assert (
            np.abs(ranks - percentile / 100 * len(multiples)).min()
            <= 0.005 * len(multiples) + 1
        )


def test_percentiles_stay_accurate_when_daily_rows_exceed_sketch_capacity(spark):
    row_count = 400_000
    select_exprs = [
        "DATE '2024-01-02' AS last_date",
        "id + 1D AS market_value",
        "1D AS cost_basis",
    ]
    history_df = spark.range(row_count).selectExpr(*select_exprs)
    ((_, lot_count, *estimates),) = rows(performance.gain_percentiles(history_df))
    assert lot_count == row_count and all(
        estimate.is_integer() for estimate in estimates
    )
    assert estimates == pytest.approx(
        [quantile * row_count for quantile in performance.PERCENTILES.values()],
        abs=0.005 * row_count,
    )
