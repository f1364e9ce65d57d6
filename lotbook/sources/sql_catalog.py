"""Register warehouse relations as `layer.name` views in the Spark catalog."""

import threading

from pyspark.sql import SparkSession

from lotbook.functions.parsing import quoted, text_literal

VIEW_COMMENT_PREFIX = "Points into the lotbook warehouse at "

# View names are shared across the session, so threads must hold this lock to register or resolve them.
CATALOG_LOCK = threading.RLock()


def quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def is_warehouse_view(spark: SparkSession, name: str, root: str) -> bool:
    """Return whether `name` is a view over the warehouse at `root`."""
    return _get_table_comment(spark, name) == VIEW_COMMENT_PREFIX + root


def register_view(spark: SparkSession, name: str, query: str, root: str) -> None:
    """Create or replace a view, creating its database if needed. Fail if a non-lotbook relation has that name."""
    layer = name.split(".")[0]
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(layer)} LOCATION {text_literal(f'{root}/{layer}')}"
    )
    create_clause = (
        "CREATE OR REPLACE"
        if _get_table_comment(spark, name).startswith(VIEW_COMMENT_PREFIX)
        else "CREATE"
    )
    spark.sql(
        f"{create_clause} VIEW {quote_table_name(name)} COMMENT {text_literal(VIEW_COMMENT_PREFIX + root)} AS {query}"
    )


def _get_table_comment(spark: SparkSession, name: str) -> str:
    return (
        spark.catalog.tableExists(quote_table_name(name))
        and spark.catalog.getTable(quote_table_name(name)).description
        or ""
    )
