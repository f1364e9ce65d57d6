"""Lookup join with broadcasting based on measured table size and optional salting for skewed keys."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

BROADCAST_CONFIG_KEY = "spark.lotbook.llm.broadcastBytes"
BROADCAST_BYTES = 16 << 20


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Join `df` to a materialized lookup table with a flat schema, using null-safe key equality.

    The lookup table is scanned to estimate its size and broadcast if it fits the `BROADCAST_CONFIG_KEY` threshold.
    Otherwise both sides are shuffled. For skewed keys, set `spread_by` to a column that varies within a key:
    it is used to salt the join key, and each lookup row is replicated only to the salts where its key occurs.
    """
    conf = df.sparkSession.conf
    if _estimate_size_bytes(lookup_df) <= int(
        conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES))
    ):
        return _join(df, broadcast(lookup_df), join_keys, how)
    if spread_by is None:
        return _join(df, lookup_df, join_keys, how)
    salted_df = df.withColumn(
        "_salt",
        pmod(xxhash64(spread_by), int(conf.get("spark.sql.shuffle.partitions"))),
    )
    salted_lookup_df = _join(
        salted_df.select(*join_keys, "_salt").distinct(), lookup_df, join_keys, "inner"
    )
    return _join(salted_df, salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def _join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined_df.drop(*aliases.values())


def _estimate_size_bytes(df: DataFrame) -> int:
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_size_expr = " + ".join([str(8 + 8 * len(df.columns)), *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
