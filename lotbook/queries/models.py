"""Queries that build, validate and refresh the staging and entity models."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from lotbook.conventions import BENCHMARK
from lotbook.operators import changes, quality, staging, valuation
from lotbook.operators.history import history_totals
from lotbook.operators.joins import union_all
from lotbook.operators.prices import price_table
from lotbook.plans import build, positions
from lotbook.plans.audit import store_failures
from lotbook.plans.daily import run_jobs
from lotbook.plans.history_table import rebuild_history, refresh_history, store_history
from lotbook.plans.partitions import MONTH
from lotbook.plans.price_table import merge_prices, store_prices
from lotbook.queries.inputs import AS_OF, RUN_TIME, INITIAL_TABLES, Inputs
from lotbook.relations import (
    EXCLUSIONS,
    LOT_VALUES,
    PRICE_FACT,
    PRICE_VERSIONS,
    RAW_LOTS,
    RAW_PRICES,
    STAGED_LOTS,
)

log = logging.getLogger(__name__)

BOUGHT_SHARE_OF_VOLUME = """
WITH bought AS (
    SELECT ticker, count(*) AS lots, sum(shares) AS shares_bought
    FROM staging.stage_positions
    WHERE buy_date BETWEEN :first_day AND :last_day
    GROUP BY ticker
), traded AS (
    SELECT ticker, sum(traded_volume) AS traded_volume
    FROM entity.price_fact
    WHERE date BETWEEN :first_day AND :last_day
    GROUP BY ticker
)
SELECT *, try_divide(shares_bought, traded_volume) * 100 AS volume_pct
FROM bought LEFT JOIN traded USING (ticker)
"""


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw prices, keeping the most recently loaded bar per ticker and date."""
    return Inputs(spark, data_dir).prices


def stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lots, excluding delisted symbols."""
    data = Inputs(spark, data_dir)
    return staging.stage_lots(data.read("raw_positions"), data.read("delisted"))


def price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price fact table, with each ticker's latest bar flagged."""
    data = Inputs(spark, data_dir)
    return store_prices(data.warehouse(), data.read("raw_prices")).drop(MONTH)


def position_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current value and gain or loss of each lot."""
    data = Inputs(spark, data_dir)
    return data.warehouse().store(LOT_VALUES, data.lot_values)


def gain_loss_history(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Write and return the gain/loss history: one row per lot and trading day held, with benchmark values."""
    data = Inputs(spark, data_dir)
    return store_history(
        data.warehouse(), data.lots, data.opens_and_closes, as_of, benchmark
    ).drop(MONTH)


def lot_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's share of total cost and value, computed separately for open and closed lots."""
    return valuation.lot_weights(Inputs(spark, data_dir).lot_values)


def valuation_as_known_at(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2023, 12, 29),
    known_at: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Return a point-in-time valuation from the prices loaded by `known_at`, and how later loads restated it."""
    data = Inputs(spark, data_dir)
    return valuation.valuation_as_known_at(
        data.lots, data.read("raw_prices"), day, known_at
    )


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each bar with its validity period."""
    data = Inputs(spark, data_dir)
    return data.warehouse().store(
        PRICE_VERSIONS, changes.price_versions(data.read("raw_prices"))
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality rule in the valuation and price tables."""
    data = Inputs(spark, data_dir)
    return union_all(
        quality.rule_report(df, quality.RULES[name]).selectExpr(
            _relation_column_sql(name), "*"
        )
        for name, df in {LOT_VALUES: data.lot_values, PRICE_FACT: data.prices}.items()
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that fail each data quality rule and return their identifying columns."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    failures = union_all(
        store_failures(warehouse, name, df).selectExpr(_relation_column_sql(name), "*")
        for name, df in {
            LOT_VALUES: data.lot_values,
            PRICE_FACT: price_table(data.read("raw_prices")),
        }.items()
    )
    return failures.select("relation", "rule", "id", "ticker", "date", "close_price")


def build_models(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build all models with non-blocking quality checks and return summary metrics per relation."""
    summary = _build_and_summarize(
        Inputs(spark, data_dir), as_of, benchmark, blocking=False
    )
    return summary.select(
        "relation", "kind", "row_count", "control_total", "rule_failures"
    )


def build_models_blocking(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build the models, skipping those downstream of a table that fails a quality rule."""
    summary = _build_and_summarize(
        Inputs(spark, data_dir), as_of, benchmark, blocking=True
    )
    return summary.select("relation", "status", "row_count", "broken_rules")


def daily_refresh(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Ingest the missing prices, rebuild the models, and return the change in each lot's value."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(*INITIAL_TABLES)
    run_jobs(warehouse, data.zone, data.offered, data.exclusion_csv(), run_time)
    return valuation.compare_valuations(
        before=data.lot_values, after=warehouse.read(LOT_VALUES)
    )


def query_stored_layers(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2023, 1, 1),
    last_day: dt.date = AS_OF,
) -> DataFrame:
    """Query the warehouse layers in SQL for shares bought as a percentage of each ticker's traded volume."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    warehouse.store(STAGED_LOTS, stage_positions(spark, data_dir))
    store_prices(warehouse, data.read("raw_prices"))
    return warehouse.sql(
        BOUGHT_SHARE_OF_VOLUME, {"first_day": first_day, "last_day": last_day}
    )


def merge_price_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed bars into the price fact table and return each row with its merge action."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    store_prices(warehouse, data.read("raw_prices"))
    price_changes = merge_prices(warehouse, data.unloaded_prices(RUN_TIME))
    return changes.with_actions(warehouse.read(PRICE_FACT).drop(MONTH), price_changes)


def refresh_history_incrementally(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Incrementally refresh the history for edited lots and newly landed bars, and return totals per lot."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(RAW_LOTS, EXCLUSIONS)
    store_prices(warehouse, data.read("raw_prices"))
    rebuild_history(warehouse, run_time.date())
    try:
        positions.save_positions(warehouse, data.read("edited_positions"), run_time)
    except positions.SaveRefused as error:
        log.warning("the lots stay as they were: %s", error)
    merge_prices(warehouse, data.unloaded_prices(run_time))
    return history_totals(refresh_history(warehouse, run_time.date()))


def _build_and_summarize(
    data: Inputs, as_of: dt.date, benchmark: str, blocking: bool
) -> DataFrame:
    warehouse = data.warehouse(RAW_PRICES, RAW_LOTS)
    report = build.build_models(
        warehouse, data.exclusion_csv(), as_of, benchmark, blocking=blocking
    )
    return build.build_summary(warehouse, report)


def _relation_column_sql(name: str) -> str:
    return f"'{name.split('.')[1]}' AS relation"
