"""Queries for editing lots and reporting the exposure of open lots."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import exposure
from lotbook.operators.lots import assign_ids, edit_changes, typed_lots
from lotbook.plans import positions
from lotbook.queries.inputs import RUN_TIME, Inputs
from lotbook.relations import RAW_LOTS

log = logging.getLogger(__name__)

# Nominees hold lots on behalf of others and are excluded from the breakdown by symbol by default.
NOMINEES = ("Quorvane Nominees",)


def save_positions(
    spark: SparkSession, data_dir: str, saved_at: dt.datetime = RUN_TIME
) -> DataFrame:
    """Save the edited lots and return the stored table, which is unchanged if the save is rejected."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(RAW_LOTS)
    try:
        return positions.save_positions(
            warehouse, data.read("edited_positions"), saved_at
        )
    except positions.SaveRefused as error:
        log.warning("the lots stay as they were: %s", error)
        return positions.read_positions(warehouse)


def position_edit_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lots that saving the edit would insert, update or delete."""
    data = Inputs(spark, data_dir)
    return edit_changes(
        assign_ids(typed_lots(data.read("edited_positions"))),
        typed_lots(data.read("raw_positions")),
    )


def exposure_dashboard(
    spark: SparkSession,
    data_dir: str,
    holders: Sequence[str] | None = None,
    top_n: int = exposure.DEFAULT_TOP_SYMBOLS,
) -> DataFrame:
    """Return the top symbols by open exposure, with the headline metrics on each row."""
    return exposure.build_dashboard(
        Inputs(spark, data_dir).read("raw_positions"), holders, top_n
    ).top_symbols


def exposure_headline(
    spark: SparkSession, data_dir: str, holders: Sequence[str] | None = None
) -> DataFrame:
    """Return only the dashboard's headline metrics, with the total also in whole dollars."""
    return exposure.build_dashboard(
        Inputs(spark, data_dir).read("raw_positions"), holders
    ).headline


def open_lot_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's holder filter."""
    return exposure.build_dashboard(
        Inputs(spark, data_dir).read("raw_positions")
    ).holders


def exposure_by_symbol(
    spark: SparkSession,
    data_dir: str,
    holders: Sequence[str] | None = None,
    without: Sequence[str] = NOMINEES,
) -> DataFrame:
    """Return the cost of the selected holders' open lots by symbol, as an amount and a percentage."""
    lots = exposure.get_open_lots(
        Inputs(spark, data_dir).read("raw_positions"), holders, without
    )
    return exposure.exposure_by_symbol(lots)


def exposure_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and concentration of each holder's open lots."""
    return exposure.exposure_by_holder(
        exposure.get_open_lots(Inputs(spark, data_dir).read("raw_positions"))
    )


def allocation_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of open lots by sector, by industry and by market-cap class."""
    data = Inputs(spark, data_dir)
    return exposure.compute_allocation(
        exposure.get_open_lots(data.read("raw_positions")), data.profiles
    )
