"""Fit models to returns. Pass a warehouse path as `store_in` to save them in its `model` layer for later scoring."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotbook.analytics.holdings import largest_holdings, open_holdings
from lotbook.analytics.risk import ticker_betas
from lotbook.learning import (
    bad_bars,
    clusters,
    factor,
    neighbours,
    risk_parity,
    sectors,
    volatility,
)
from lotbook.plans import screening
from lotbook.queries.inputs import RUN_TIME, Inputs
from lotbook.relations import RAW_PRICES, TICKER_BASELINES
from lotbook.sources.scratch import checkpoint
from lotbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each holder's largest holdings."""
    data = Inputs(spark, data_dir)
    return risk_parity.risk_parity_weights(
        checkpoint(largest_holdings(open_holdings(data.lot_values))), data.closes
    )


def leading_return_factor(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Return each ticker's loading on the factor that explains the most variance in returns."""
    data = Inputs(spark, data_dir)
    fitted = factor.fit_leading_factor(data.closes)
    data.warehouse(at=store_in).store("model.return_factor", fitted.values)
    return fitted.loadings


def leading_factor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading factor's value on each date."""
    return factor.fit_leading_factor(Inputs(spark, data_dir).closes).values


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by return similarity."""
    return neighbours.find_similar_tickers(Inputs(spark, data_dir).closes)


def ticker_risk_clusters(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Cluster tickers into four risk profiles by beta and volatility."""
    data = Inputs(spark, data_dir)
    fitted = clusters.fit_risk_profiles(ticker_betas(data.closes))
    data.warehouse(at=store_in).store("model.risk_profiles", fitted.model)
    return fitted.members


def sector_imputation(
    spark: SparkSession,
    data_dir: str,
    hold_out_before: str = "G",
    store_in: str | None = None,
) -> DataFrame:
    """Predict a sector for each unlabelled ticker and each ticker in the holdout set."""
    data = Inputs(spark, data_dir)
    features = checkpoint(sectors.labelled_moves(data.closes, data.profiles))
    is_train = col("known_sector").isNotNull() & (col("ticker") >= hold_out_before)
    warehouse = data.warehouse(at=store_in)
    model = warehouse.store(
        "model.sector_moves", sectors.fit_sector_model(features.filter(is_train))
    )
    predictions = checkpoint(sectors.predict_sectors(features.filter(~is_train), model))
    _store_metrics(
        warehouse,
        "model.sector_accuracy",
        sectors.accuracy_report(predictions, features.filter(is_train)),
    )
    return predictions


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: dt.date = dt.date(2024, 1, 1),
    store_in: str | None = None,
) -> DataFrame:
    """Return forecast and actual volatility per ticker from the month of `test_from` on, training on earlier months."""
    data = Inputs(spark, data_dir)
    features = checkpoint(volatility.monthly_movements(data.closes))
    is_test = col("month") >= test_from.replace(day=1)
    warehouse = data.warehouse(at=store_in)
    model = warehouse.store(
        "model.movement_blend", volatility.fit_movement_model(features.filter(~is_test))
    )
    forecasts = volatility.forecast_movements(features.filter(is_test), model)
    _store_metrics(
        warehouse, "model.movement_errors", volatility.error_report(forecasts)
    )
    return forecasts


def bad_bar_scores(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Score each bar against its ticker's baseline to identify likely provider errors."""
    data = Inputs(spark, data_dir)
    signals = checkpoint(bad_bars.compute_bar_signals(data.prices))
    baselines = data.warehouse(at=store_in).store(
        TICKER_BASELINES, bad_bars.fit_baselines(signals)
    )
    return bad_bars.score_bars(signals, baselines)


def screen_landed_bars(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Fit and store ticker baselines, then score landed rows that are not yet loaded for likely provider errors."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(RAW_PRICES)
    model_store = data.warehouse(at=store_in)
    screening.learn_habits(warehouse, model_store)
    scored = screening.score_incoming_bars(
        warehouse, data.unloaded_prices(RUN_TIME), model_store
    )
    return scored.selectExpr(
        "metafile_name AS file_path", "ticker", "date", "close", "score", "probe_score"
    )


def _store_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Store and log a model's single row of evaluation metrics."""
    log.info("%s: %s", name, warehouse.store(name, metrics).first().asDict())
