"""Screen prices for anomalies before loading: fit per-ticker baselines once, then score new rows against them."""

from pyspark.sql import DataFrame

from lotbook.learning.bad_bars import compute_bar_signals, fit_baselines, screen_bars
from lotbook.operators.prices import positive_closes
from lotbook.operators.staging import stage_prices
from lotbook.relations import RAW_PRICES, TICKER_BASELINES
from lotbook.sources.warehouse import Warehouse


def learn_habits(
    warehouse: Warehouse, model_store: Warehouse | None = None
) -> DataFrame:
    """Fit per-ticker baselines on the raw prices and save them to `model_store`, which defaults to `warehouse`."""
    return (model_store or warehouse).store(
        TICKER_BASELINES,
        fit_baselines(compute_bar_signals(stage_prices(warehouse.read(RAW_PRICES)))),
    )


def score_incoming_bars(
    warehouse: Warehouse, incoming_bars: DataFrame, model_store: Warehouse | None = None
) -> DataFrame:
    """Score incoming bars against the stored baselines, without refitting or modifying any table."""
    closes = positive_closes(stage_prices(warehouse.read(RAW_PRICES)))
    return screen_bars(
        incoming_bars, (model_store or warehouse).read(TICKER_BASELINES), closes
    )
