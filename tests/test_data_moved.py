"""Test that jobs on large tables avoid unnecessary shuffling, sorting and writing without changing results."""

import datetime as dt
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from lotbook.operators import staging
from lotbook.operators.joins import apply_bloom_filter
from lotbook.operators.prices import get_latest_bars, latest_versions, price_table
from lotbook.operators.staging import stage_lots, stage_prices
from lotbook.plans import ingest
from lotbook.plans.daily import run_jobs
from lotbook.plans.upkeep import compact
from lotbook.relations import EXCLUSIONS, LOT_HISTORY, RAW_LOTS, RAW_PRICES
from lotbook.schemas import BAR, EXCLUSION, LOT, RAW_PRICE
from lotbook.sources.sheets import read_sheet, write_sheet
from lotbook.sources.warehouse import Table
from tests.samples import NOW, bar, parse_date, make_df, loaded, lot, rows

AS_OF = parse_date("03-31")
RUN_TIME = dt.datetime.combine(AS_OF, dt.time(1), dt.UTC)
DAYS = [f"{parse_date('01-02') + dt.timedelta(days):%m-%d}" for days in range(56)]
PRICES = [
    loaded(ticker, date, close=10 + index / 7)
    for ticker in ("AAA", "CSPX.AS")
    for index, date in enumerate(DAYS)
]
CONFLICTING_PRICES = [
    loaded(ticker, date, open, close, load)
    for ticker, loads in {
        "AAA": (1, 2),
        "CSPX.AS": (1, 2, 3, 4),
        None: (1, 2, 3),
    }.items()
    for date in ("01-02", "01-03", "02-01", None)
    for open, close in [(10, None), (10, 11), (9, 12), (None, 13), (10, float("nan"))]
    for load in loads
] + [
    loaded("UNDATED", None),
    loaded("AAA", "01-03", close=1, load=3),
    loaded("AAA", "03-01", open=None),
]
LOTS = [
    lot(1),
    lot(2, bought="02-05", sale_price=12, sold="02-09"),
    lot(3, sym="UNPRICED"),
    lot(4, bought=None),
]


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.publish(Table(EXCLUSIONS, EXCLUSION))
    warehouse.store(RAW_LOTS, make_df(spark, LOTS, LOT))
    warehouse.store(RAW_PRICES, make_df(spark, PRICES, RAW_PRICE))
    return warehouse


@pytest.fixture
def writes(monkeypatch):
    """Record the DataFrames written as Parquet, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_large_lots_df(spark):
    lots_df = make_df(spark, [lot(0)], LOT).selectExpr(
        "explode(sequence(1L, 1000L)) AS id", "* EXCEPT (id)"
    )
    return lots_df.withColumn("shares", lots_df.id**0.5)


def make_monthly_prices_df(spark):
    """Build one bar per month of 2023 for each of 500 tickers."""
    tickers_df = make_df(spark, PRICES[:1], RAW_PRICE).selectExpr(
        "explode(sequence(1, 500)) AS number", "*"
    )
    date_expr = "explode(sequence(DATE '2023-01-02', DATE '2023-12-02', INTERVAL 1 MONTH)) AS date"
    return tickers_df.selectExpr(
        "concat('T', number) AS ticker", date_expr, "* EXCEPT (number, ticker, date)"
    )


def get_partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]


def history_bytes_per_row(warehouse) -> float:
    version_dir = Path(
        warehouse.folder.root.removeprefix("file:"),
        warehouse.table(LOT_HISTORY).version_folder,
    )
    return (
        sum(file.stat().st_size for file in version_dir.rglob("*.parquet"))
        / warehouse.read(LOT_HISTORY).count()
    )


@pytest.mark.parametrize("crowded_rows, rivals", [(50, 42), (1000, 146)])
def test_staged_opens_and_closes_are_partitioned_by_ticker(
    spark, set_conf, monkeypatch, crowded_rows, rivals
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(staging, "CROWDED_ROWS", crowded_rows)
    raw_df = make_df(spark, CONFLICTING_PRICES, RAW_PRICE)
    staged_df = staging.stage_opens_and_closes(raw_df)
    assert staging.get_candidate_versions(raw_df).count() == rivals
    assert rows(staged_df) == rows(
        stage_prices(raw_df), "ticker", "date", "open_price", "close_price"
    )
    assert (
        staged_df.selectExpr("ticker", "spark_partition_id()").distinct().count() == 4
    )


@pytest.mark.parametrize("staged", [price_table, staging.current_versions])
def test_staging_scales_partition_count_to_limit_partition_size(
    spark, set_conf, monkeypatch, staged
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(staging, "ROWS_PER_PART", 50)
    sizes = get_partition_sizes(staged(make_monthly_prices_df(spark)))
    assert sum(sizes) == 6000 and max(sizes) < 250


def test_get_latest_bars_ranks_only_versions_from_latest_date(spark):
    raw_df = make_df(spark, PRICES + CONFLICTING_PRICES, RAW_PRICE)
    with mock.patch(
        "lotbook.operators.prices.latest_versions", wraps=latest_versions
    ) as rank_spy:
        latest_df = get_latest_bars(raw_df)
    assert rows(latest_df) == rows(latest_versions(raw_df), "ticker", "date", "close")
    assert set(rows(rank_spy.call_args.args[0], "ticker", "date")) == set(
        rows(latest_df, "ticker", "date")
    )


def test_daily_jobs_store_compact_history_including_fetched_day(
    spark, stocked, zone, tmp_path
):
    stocked.store(RAW_LOTS, make_large_lots_df(spark))
    (tmp_path / "delisted.csv").write_text("delisted_tickers\n")
    source_df = make_df(spark, [bar("AAA", "03-01", close=20)], BAR)
    assert run_jobs(
        stocked, zone, source_df, str(tmp_path / "delisted.csv"), RUN_TIME
    ).succeeded
    assert rows(
        stocked.read(LOT_HISTORY).filter("id = 9 AND month = '2024-03-01'"),
        "market_value",
    ) == [(60,)]
    assert 0 < history_bytes_per_row(stocked) < 8


def test_sheet_is_not_reparsed_downstream(spark, tmp_path, capsys):
    write_sheet(make_df(spark, LOTS, LOT).orderBy("id"), str(tmp_path / "sheet"))
    sheet_df = read_sheet(spark, str(tmp_path / "sheet"))
    assert [row.id for row in sheet_df.orderBy("row_no").collect()] == [
        "1",
        "2",
        "3",
        "4",
    ]
    assert "FileScan text" not in get_query_plan(sheet_df, capsys)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    matched_ids = {
        id
        for (id,) in rows(apply_bloom_filter(df, df.filter("id % 10 = 0"), "key"), "id")
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2100


def test_repair_compares_only_ticker_months_with_new_rows(spark, stocked, zone):
    source_df = make_df(
        spark, [bar("AAA", "01-02", close=20), bar("AAA", "2023-12-29")], BAR
    )
    with mock.patch.object(
        ingest, "restated_bars", wraps=ingest.restated_bars
    ) as compare_spy:
        _, changed_df = ingest.repair_and_rebuild(stocked, zone, source_df, NOW)
    assert dict(rows(changed_df, "action", "previous_close")) == {
        "added": None,
        "restated": 10,
    }
    assert [df.count() for df in compare_spy.call_args.args] == [30, 31]
