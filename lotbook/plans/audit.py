"""Run a table's data quality rules and store the failing rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotbook.operators.quality import RULES, failing_rows
from lotbook.sources.warehouse import Warehouse


def failure_table_name(relation: str) -> str:
    """Return the name of the audit table for a relation's failing rows."""
    return f"audit.{relation.split('.')[1]}_failures"


def store_failures(warehouse: Warehouse, relation: str, df: DataFrame) -> DataFrame:
    """Overwrite the relation's audit table with the full rows that fail its quality rules."""
    failures = failing_rows(df, RULES[relation]).hint("rebalance", "rule")
    return warehouse.store(
        failure_table_name(relation), failures, partitioned_by="rule"
    )


def read_failures(warehouse: Warehouse, relation: str, rule: str) -> DataFrame:
    """Read the stored failures for one rule, using partition pruning to skip the others."""
    return warehouse.read(failure_table_name(relation)).filter(col("rule") == rule)
