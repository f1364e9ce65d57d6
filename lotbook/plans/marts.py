"""Report tables in the mart layer, partitioned so that each month can be read or overwritten independently."""

import datetime as dt

from pyspark.sql import DataFrame

from lotbook.analytics.holdings import month_end_holdings
from lotbook.functions.dates import month_ends
from lotbook.plans.partitions import is_among
from lotbook.relations import STATEMENTS
from lotbook.sources.warehouse import Warehouse


def store_statements(
    warehouse: Warehouse,
    lots: DataFrame,
    closes: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Overwrite only the statement partitions in the given month range, and return the full table."""
    month_end_dates = month_ends(first_month, last_month)
    statements = month_end_holdings(
        lots, closes, month_end_dates[0], month_end_dates[-1]
    )
    table = warehouse.table(STATEMENTS, statements.schema, partitioned_by="month_end")
    warehouse.publish(
        warehouse.draft(
            STATEMENTS,
            statements.hint("rebalance", "month_end"),
            table,
            replacing=month_end_dates,
        )
    )
    return warehouse.read(STATEMENTS)


def read_statements(warehouse: Warehouse, month: dt.date) -> DataFrame:
    """Read the statements for the month containing `month`, pruning all other partitions."""
    return warehouse.read(STATEMENTS).filter(
        is_among("month_end", month_ends(month, month))
    )
