"""Tests for query plans and skew handling: hot key splitting, result correctness and scan pruning."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id
from lotbook.operators.joins import ROWS_PER_SALT, KeySalter, lookup, salted_lookup
from lotbook.operators.staging import stage_lots, stage_prices
from lotbook.queries.index import QUERIES
from lotbook.queries.sql import load_sql_statements
from lotbook.schemas import EXCLUSION, LOT, RAW_PRICE
from lotbook.sources.frames import create_small_df
from tests.compare import assert_same_rows, run_duckdb
from tests.samples import loaded, lot, rows
from tests.stops import losing_executors


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_against_aggregate_uses_skew_join(spark, set_conf, capsys):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 40_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    keys_df = create_small_df(spark, [(None, 1), ("a", 2)], "key string, n int")
    assert rows(lookup(keys_df.select("key"), keys_df, ["key"])) == [
        ("a", 2),
        (None, None),
    ]
    assert rows(lookup(keys_df.select("key"), keys_df, ["key"], match_nulls=True)) == [
        ("a", 2),
        (None, 1),
    ]


def test_salting_splits_only_hot_keys_and_preserves_matches(spark):
    skewed_df = spark.range(10 * ROWS_PER_SALT).selectExpr(
        "id", "IF(id % 2 = 0, -1, id) AS key"
    )
    salter = KeySalter(skewed_df, "key")
    salted_df = salter.spread(skewed_df, by="id")
    replicated_df = salter.replicate(skewed_df.select("key").distinct())
    assert (
        salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
        < 1.2 * ROWS_PER_SALT
    )
    assert rows(replicated_df.groupBy("key").count().filter("count > 1")) == [(-1, 5)]
    assert salted_df.join(replicated_df, ["key", "salt"]).count() == skewed_df.count()


def test_salted_lookup_distributes_hot_key_across_partitions(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(4000).selectExpr("id", "IF(id = 0, NULL, 'hot') AS key")
    joined_df = salted_lookup(
        skewed_df, skewed_df.groupBy("key").agg(expr("count(*) AS size")), "key"
    )
    assert rows(joined_df.groupBy("key", "size").count()) == [
        ("hot", 3999, 3999),
        (None, None, 1),
    ]
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize(
    "name", ["daily_returns", "save_positions", "gain_loss_history"]
)
def test_results_are_correct_after_executor_loss(spark, data_dirs, set_conf, name):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    with losing_executors(spark):
        actual = QUERIES[name](spark, data_dirs["awkward"]).toArrow()
    assert_same_rows(
        actual, run_duckdb(load_sql_statements()[name], data_dirs["awkward"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "stage_prices",
        "lot_weights",
        "fetch_batch_summary",
        "symbol_typo_matches",
        "time_weighted_returns",
        "price_gaps",
    ],
)
def test_core_plans_avoid_python_udfs_and_use_equi_joins(
    spark, data_dirs, capsys, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dirs["realistic"]), capsys)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow")
    )


def test_plans_use_partial_aggregation_predicate_pushdown_and_column_pruning(
    spark, data_dirs, set_conf, capsys
):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(
        QUERIES["stage_prices"](spark, data_dirs["realistic"]).filter("ticker = 'AAA'"),
        capsys,
    )
    assert (
        plan.index("Exchange")
        < plan.index("partial_max")
        < plan.index("EqualTo(ticker,AAA)")
    )
    plan = get_query_plan(
        QUERIES["daily_fetch_plan"](spark, data_dirs["realistic"]), capsys
    )
    assert "ReadSchema: struct<ticker:string,date:date,open:double>" in plan
