"""Tests for write-then-publish storage, its SQL interface, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from lotbook.plans.upkeep import compact
from lotbook.schemas import BAR, EXCLUSION
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import (
    Scratch,
    new_scratch_path,
    get_shared_folder,
    checkpoint_to_parquet,
)
from lotbook.sources.seeds import read_exclusions, write_exclusions
from lotbook.sources.warehouse import PUBLISHED_MARKER, Table, View, Warehouse
from tests.samples import bar, make_df, rows, write_parquet
from tests.stops import stopped_at


def test_drafts_are_invisible_until_published_atomically(spark, warehouse):
    warehouse.store("one.a", spark.range(1))
    drafts = [warehouse.draft(name, spark.range(2)) for name in ("one.a", "two.b")]
    reader = Warehouse(spark, warehouse.folder.root)
    pre_publish_df = reader.read("one.a")
    assert list(reader.relations()) == ["one.a"]
    warehouse.publish(*drafts)
    assert [
        df.count()
        for df in (pre_publish_df, reader.read("one.a"), reader.read("two.b"))
    ] == [1, 2, 2]


def test_loads_with_missing_or_truncated_commit_markers_are_ignored(spark, warehouse):
    def make_drafts(value):
        df = spark.range(value, value + 1)
        return [
            warehouse.draft(name, df, warehouse.table(name, df.schema))
            for name in ("one.a", "one.b")
        ]

    warehouse.publish(*make_drafts(1))
    with stopped_at(warehouse.folder, "write_text", call=2):
        warehouse.publish(*make_drafts(2))
    # Simulate a truncated commit marker.
    warehouse.folder.write_text(
        f"{make_drafts(3)[0].load_folder}/{PUBLISHED_MARKER}", '{"name": "one'
    )
    assert rows(warehouse.read("one.a")) == [(1,)]
    first_snapshot = warehouse.table("one.a")
    warehouse.publish(*make_drafts(4))
    assert (
        rows(warehouse.read("one.a")) == rows(warehouse.read("one.b")) == [(1,), (4,)]
    )
    assert rows(warehouse.read("one.a", since=first_snapshot)) == [(4,)]


def test_partitions_are_overwritten_selectively_and_preserved_by_compaction(
    spark, warehouse
):
    def make_range_df(*bounds):
        return spark.range(*bounds).selectExpr("id", "nullif(id % 3, 0) AS rest")

    warehouse.store("one.parts", make_range_df(6), partitioned_by="rest")
    draft = warehouse.draft(
        "one.parts",
        make_range_df(7, 8),
        warehouse.table("one.parts"),
        replacing=[1, None],
    )
    warehouse.publish(draft.noting(batch_id=7))
    assert (
        rows(warehouse.read("one.parts"))
        == rows(warehouse.sql("FROM one.parts"))
        == [(2, 2), (5, 2), (7, 1)]
    )
    compact(warehouse, "one.parts")
    compacted = warehouse.table("one.parts")
    assert (compacted.version, compacted.load_id, compacted.notes) == (
        2,
        1,
        {"batch_id": 7},
    )
    assert rows(
        spark.read.parquet(warehouse.folder.path(compacted.version_folder)), "id"
    ) == [(2,), (5,), (7,)]


def test_reading_unknown_table_raises_unless_schema_is_given(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("one.a")
    assert warehouse.read_or_empty("one.a", BAR).schema == BAR


@pytest.mark.parametrize("file", ["older.parquet", "older, [kept].parquet"])
def test_sql_resolves_tables_and_views_by_layer_and_reflects_updates(
    spark, warehouse, tmp_path, file
):
    write_parquet(tmp_path / file, [bar("OLD", "01-02")])
    union_sql = "SELECT ticker FROM {a} UNION ALL SELECT ticker FROM {b}"
    view = View("two.tickers", union_sql, {"a": "one.bars", "b": "one.none"})
    warehouse.publish(
        Table("one.bars", BAR, inherited=str(tmp_path / file)),
        Table("one.none", BAR),
        view,
    )
    assert rows(
        warehouse.sql(
            "SELECT * FROM two.tickers WHERE ticker != :unwanted", {"unwanted": "'"}
        )
    ) == [("OLD",)]
    new_bars_df = make_df(spark, [bar("NEW", "01-03")], BAR)
    warehouse.publish(
        warehouse.draft("one.bars", new_bars_df, onto=warehouse.table("one.bars"))
    )
    Warehouse(spark, str(tmp_path / "another")).store("one.bars", new_bars_df)
    assert rows(spark.table("two.tickers")) == [("NEW",), ("OLD",)]


def test_sql_access_does_not_overwrite_unrelated_catalog_table(spark, warehouse):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.numbers")
    warehouse.store("theirs.numbers", spark.range(1))
    with pytest.raises(AnalysisException, match="theirs"):
        warehouse.sql("SELECT 1")
    assert spark.table("theirs.numbers").count() == 3


def test_scratch_tables_are_deleted_on_exit_and_checkpoints_are_retained(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        checkpointed_df = checkpoint_to_parquet(scratch_df)
    assert not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_df.inputFiles()
    )
    assert checkpointed_df.count() == 3


def test_exclusion_list_round_trips_through_csv(spark, tmp_path):
    symbols = [
        "",
        " PAD ",
        "A,B",
        'Q"Q',
        "two\nlines",
        "back\\slash",
        "#1",
        "TWICE",
        "TWICE",
        "delisted_tickers",
    ]
    write_exclusions(
        create_small_df(spark, zip(symbols), EXCLUSION), str(tmp_path / "list")
    )
    assert rows(read_exclusions(spark, str(tmp_path / "list"))) == sorted(zip(symbols))


def make_mock_session(master, **conf):
    """Create a mock SparkSession with the given master URL and configuration."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_scratch_path(session, "trial").startswith("hdfs://cluster/shared/trial-")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert get_shared_folder(make_mock_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))
