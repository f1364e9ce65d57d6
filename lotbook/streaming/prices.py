"""Current bars and load metrics, maintained incrementally from a stream of raw price rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lotbook.operators.staging import HAS_OPEN, current_versions
from lotbook.plans.partitions import is_among, partition_values
from lotbook.schemas import RAW_PRICE
from lotbook.sources.warehouse import Table, Warehouse
from lotbook.streaming.runner import run_stream

CURRENT_BARS = "live.current_bars"
DAILY_LOADS = "live.daily_loads"
FILE_LOADS = "live.file_loads"

LATE_AFTER_DAYS = 7


def upsert_current_bars(warehouse: Warehouse, raw_prices_df: DataFrame) -> DataFrame:
    """Upsert the current version of each bar, reading and rewriting only the date partitions that a batch affects."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> list[Table]:
        target_table = warehouse.table(CURRENT_BARS, RAW_PRICE, "date")
        affected_dates = partition_values(batch_df, "date")
        merged_df = current_versions(
            warehouse.read(target_table)
            .filter(is_among("date", affected_dates))
            .unionByName(batch_df)
        )
        # Cluster bars by source file so the lineage columns compress well, both on disk and in the next shuffle.
        sorted_df = merged_df.sortWithinPartitions(
            "date", "metafile_modified", "metafile_name", "ticker"
        )
        return [
            warehouse.draft(
                CURRENT_BARS, sorted_df, target_table, replacing=affected_dates
            )
        ]

    return run_stream(raw_prices_df, warehouse, CURRENT_BARS, upsert_batch)


def monitor_loads(warehouse: Warehouse, raw_prices_df: DataFrame) -> DataFrame:
    """Track row, file, missing-open and late-row counts and the latest bar date per UTC load day.

    Metrics are accumulated per day and file, so a file that spans batches is counted only once.
    """

    def update_metrics(batch_df: DataFrame, _batch_id: int) -> list[Table]:
        batch_metrics_df = batch_df.selectExpr(
            "CAST(metafile_modified AS DATE) AS load_day",
            "metafile_name",
            "1L AS row_count",
            f"IF({HAS_OPEN}, 0L, 1L) AS null_open_rows",
            f"IF(datediff(load_day, date) > {LATE_AFTER_DAYS}, 1L, 0L) AS late_rows",
            "date AS newest_bar_date",
        )
        combined_df = warehouse.read_or_empty(
            FILE_LOADS, batch_metrics_df.schema
        ).unionByName(batch_metrics_df)
        file_loads_table = warehouse.draft(
            FILE_LOADS, combined_df.groupBy("load_day", "metafile_name").agg(*_totals())
        )
        daily_totals_df = (
            warehouse.read(file_loads_table)
            .groupBy("load_day")
            .agg(expr("count(*) AS files"), *_totals())
        )
        daily_metrics_df = daily_totals_df.select(
            "load_day",
            "row_count",
            "files",
            "null_open_rows",
            "late_rows",
            "newest_bar_date",
        )
        return [warehouse.draft(DAILY_LOADS, daily_metrics_df), file_loads_table]

    return run_stream(raw_prices_df, warehouse, DAILY_LOADS, update_metrics)


def _totals() -> list[Column]:
    sums = [
        expr(f"sum({name}) AS {name}")
        for name in ("row_count", "null_open_rows", "late_rows")
    ]
    return [*sums, expr("max(newest_bar_date) AS newest_bar_date")]
