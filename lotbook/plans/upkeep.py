"""Archival and compaction to keep reads of append-only tables fast."""

import datetime as dt

from pyspark.sql.functions import expr, monotonically_increasing_id

from lotbook.functions.dates import wall_time_literal
from lotbook.operators.joins import lookup, union_all
from lotbook.operators.staging import HAS_OPEN, VERSION_ORDER
from lotbook.relations import PRICE_ARCHIVE, RAW_PRICES
from lotbook.sources.scratch import Scratch
from lotbook.sources.warehouse import Table, Warehouse


def archive_superseded(
    warehouse: Warehouse,
    cut_off: dt.datetime,
    table_name: str = RAW_PRICES,
    archive_name: str = PRICE_ARCHIVE,
) -> int:
    """Archive raw price rows loaded before `cut_off` that staging no longer uses, and return the number moved.

    The current version of each bar is retained regardless of age, so staged prices are unaffected. Both tables
    are published together. The ledger is left unchanged so that no file is reloaded.
    """
    raw_table = warehouse.table(table_name)
    rows = warehouse.read(raw_table)
    is_old = f"metafile_modified < {wall_time_literal(cut_off)}"
    recent_rows = rows.filter(f"({is_old}) IS NOT TRUE")
    with Scratch(warehouse.spark) as scratch:
        # Add a row ID as a tiebreaker so that only one of several exact duplicates is the current version.
        old_rows = scratch.table(
            rows.filter(is_old).withColumn("row", monotonically_increasing_id())
        )
        versions = (
            union_all([old_rows, recent_rows])
            .filter(HAS_OPEN)
            .groupBy("ticker", "date")
        )
        current_ids = scratch.table(
            versions.agg(expr(f"max(struct({VERSION_ORDER}, row)).row AS row")).select(
                "row"
            )
        )
        archived_count = old_rows.count() - current_ids.dropna().count()
        if archived_count:
            retained, superseded = (
                lookup(old_rows, current_ids, ["row"], how).drop("row")
                for how in ("left_semi", "left_anti")
            )
            warehouse.publish(
                warehouse.draft(
                    archive_name,
                    superseded,
                    warehouse.table(archive_name, raw_table.schema),
                ),
                warehouse.draft(
                    table_name, recent_rows.union(retained), _new_table_like(raw_table)
                ),
            )
    return archived_count


def compact(warehouse: Warehouse, table_name: str) -> None:
    """Compact a table's accumulated loads into a single load of evenly sized files."""
    table = warehouse.table(table_name)
    rows = warehouse.read(table.as_filed).hint(
        "rebalance", *filter(None, [table.partitioned_by])
    )
    warehouse.publish(warehouse.draft(table_name, rows, _new_table_like(table)))


def _new_table_like(table: Table) -> Table:
    return Table(
        table.name,
        table.schema,
        table.partitioned_by,
        notes=table.notes,
        computed=table.computed,
        operands=table.operands,
    )
