"""Join and union helpers that preserve parallelism under key skew."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

LOOKUP_SALTS = 8
ROWS_PER_SALT = 500
MAX_SALTS = 4096
MAX_SALTED_KEYS = 10_000
BLOOM_FILTER_WORDS = 2**17


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup table that has at most one row per join key.

    Adaptive query execution (AQE) broadcasts the table if it is small at runtime, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, which an
    aggregate on the join key does not. Null-safe equality hashes differently from the plain key, so
    it forces a separate shuffle of the lookup table.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(" AND ".join(f"{key} IS NOT NULL" for key in on))
    key_aliases = {key: f"_table_{key}" for key in on}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, by: str = "id"
) -> DataFrame:
    """Left-join a lookup table, salting every key into a fixed number of buckets by hashing the `by` columns.

    No extra pass is needed to detect hot keys. This handles skew that is too small in bytes for AQE
    to detect, and AQE can still split large buckets further.
    """
    salted = rows.selectExpr("*", f"pmod(xxhash64({by}), {LOOKUP_SALTS}) AS salt")
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {LOOKUP_SALTS - 1})) AS salt"
    )
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` (comma-separated SQL expressions) is not in `keys_df`, without shuffling `rows`.

    Rows with the same key are kept or dropped together, and matching keys, including null, are always kept. The keys
    are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the number of keys.
    """
    word_index = f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
        "left_semi",
    )


class KeySalter:
    """Salts the hot values of a key column in proportion to their row counts.

    AQE detects skew from a stage's compressed input size, so it underestimates rows that compress well
    or that each explode into hundreds. Only the most frequent keys are salted, which bounds the
    broadcast size; any other key has at most 1 / MAX_SALTED_KEYS of the rows and keeps salt 0.
    """

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self._hot_keys = broadcast(
            rows.groupBy(key)
            .count()
            .filter(f"count > {ROWS_PER_SALT}")
            .orderBy(desc("count"), key)
            .limit(MAX_SALTED_KEYS)
            .selectExpr(
                f"{key} AS _hot_key",
                f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts",
            )
        )

    def spread(self, rows: DataFrame, by: str) -> DataFrame:
        """Assign each row a `salt` by hashing the `by` columns, so it is deterministic across retries."""
        return self._with_salt(rows, f"pmod(xxhash64({by}), coalesce(_salts, 1))")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per `salt` of its key, for joining to the output of `spread`."""
        return self._with_salt(rows, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def dealt(self, salted: DataFrame) -> DataFrame:
        """Repartition by key and salt, with an explicit partition count so that small inputs are not coalesced."""
        spark = salted.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
        num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
        return salted.repartition(num_partitions, self.key, "salt")

    def fan_out(
        self, salted: DataFrame, other: DataFrame, where: str = "true"
    ) -> DataFrame:
        """Left-join `salted` to `other` on key, salt and `where`, leaving each partition sorted by key."""
        key_aliases = {key: f"_other_{key}" for key in (self.key, "salt")}
        replicated = (
            self.dealt(self.replicate(other))
            .withColumnsRenamed(key_aliases)
            .hint("merge")
        )
        condition = expr(
            " AND ".join(
                [
                    *(f"{key} = {alias}" for key, alias in key_aliases.items()),
                    f"({where})",
                ]
            )
        )
        return (
            self.dealt(salted)
            .join(replicated, condition, "left")
            .drop(*key_aliases.values())
        )

    def _with_salt(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = rows.join(
            self._hot_keys, expr(f"{self.key} <=> _hot_key"), "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_hot_key, _salts)", f"{salt_sql} AS salt"
        )
