"""The load ledger: one row for each file that has been loaded into a target table."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from lotbook.functions.dates import wall_time_literal


def matches_target(target: str) -> Column:
    """Return a predicate matching ledger rows for the `target` table, given as `layer.name`."""
    layer, name = target.split(".")
    return (col("target_schema") == layer) & (col("target_table") == name)


def get_loaded_files(ledger: DataFrame, target: str) -> DataFrame:
    """Return each distinct `file_path` loaded into the target, with its `last_loaded` timestamp."""
    entries = ledger.filter(matches_target(target)).withColumnRenamed(
        "metafile_name", "file_path"
    )
    return entries.groupBy("file_path").agg(
        expr("max(metafile_modified) AS last_loaded")
    )


def get_load_status(files: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Flag whether each `file_path` is new to the target. Files are compared by path only, not by content."""
    joined = files.join(get_loaded_files(ledger, target), "file_path", "left")
    return joined.selectExpr(
        "file_path", "last_loaded IS NULL AS is_new", "last_loaded"
    )


def with_load_time(df: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Add the load timestamp as lineage to rows with a `metafile_name`. All files in a load share one timestamp."""
    return df.withColumn("metafile_modified", expr(wall_time_literal(load_time)))


def build_ledger_entries(
    files: DataFrame, target: str, load_time: dt.datetime
) -> DataFrame:
    """Build the ledger rows that record each `metafile_name` as loaded into the target."""
    layer, name = target.split(".")
    entries = files.select(
        lit(layer).alias("target_schema"),
        lit(name).alias("target_table"),
        "metafile_name",
    )
    return with_load_time(entries, load_time)


def reconcile_ledger(df: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Reconcile a table with its ledger, marking each file 'unrecorded', 'recorded_twice', 'no_rows' or 'ok'."""
    loaded = df.selectExpr("metafile_name", "true AS in_table")
    recorded = ledger.filter(matches_target(target)).selectExpr(
        "metafile_name", "false AS in_table"
    )
    counts = (
        loaded.union(recorded)
        .groupBy("metafile_name")
        .agg(
            expr("count_if(in_table) AS table_rows"),
            expr("count_if(NOT in_table) AS ledger_rows"),
        )
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN ledger_rows = 0 THEN 'unrecorded'
                WHEN ledger_rows > 1 THEN 'recorded_twice'
                WHEN table_rows = 0 THEN 'no_rows'
                ELSE 'ok' END AS status""",
    )
