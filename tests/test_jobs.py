"""Tests for price ingestion, model builds and saving lots, including recovery from interrupted runs."""

import datetime as dt
from pathlib import Path

import pytest

from lotbook.operators.staging import stage_prices
from lotbook.plans.audit import read_failures
from lotbook.plans.build import build_models
from lotbook.plans.daily import run_jobs
from lotbook.plans.ingest import ingest_prices, watermark_table_name, repair_prices
from lotbook.plans.upkeep import archive_superseded
from lotbook.relations import (
    LOT_HISTORY,
    LOT_VALUES,
    PRICE_ARCHIVE,
    PRICE_FACT,
    RAW_LOTS,
    RAW_PRICES,
    STAGED_PRICES,
)
from lotbook.schemas import BAR, EDITED_LOT, FETCH_CONFIG, LOT, RAW_PRICE
from tests.samples import (
    LATER,
    NOW,
    bar,
    parse_date,
    make_df,
    loaded,
    lot,
    rows,
    write_lines,
)
from tests.stops import stopped_at


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.store(
        RAW_LOTS, make_df(spark, [lot(1, sym="AAA"), lot(2, sym="NEW")], LOT)
    )
    warehouse.store(
        RAW_PRICES, make_df(spark, [loaded("AAA", "01-03", close=11)], RAW_PRICE)
    )
    return warehouse


@pytest.fixture
def offered(spark):
    dates = ("01-02", "01-03", "01-04", "07-01", None)
    return make_df(
        spark,
        [
            bar(ticker, date, close=12)
            for ticker in ("AAA", "NEW", "OTHER")
            for date in dates
        ],
        BAR,
    )


@pytest.fixture
def exclusions(tmp_path):
    return write_lines(tmp_path / "delisted.csv", "delisted_tickers", "GONE")


def make_edited_lots_df(spark, *lots):
    return make_df(
        spark,
        [{"row_no": row_no, **record} for row_no, record in enumerate(lots)],
        EDITED_LOT,
    )


def test_daily_ingest_catches_up_and_partitions_by_utc_date(stocked, zone, offered):
    local_run_time = NOW.astimezone(dt.timezone(dt.timedelta(hours=-5)))
    report = ingest_prices(stocked, zone, offered, local_run_time)
    assert (rows(report.tickers), report.row_count, len(report.preview)) == (
        [("AAA",), ("NEW",)],
        5,
        5,
    )
    assert (
        report.landed_in.startswith("prices/year=2024/month=06/day=29/")
        and report.succeeded
    )
    assert rows(stocked.read(RAW_PRICES).groupBy("ticker").count()) == [
        ("AAA", 3),
        ("NEW", 3),
    ]


def test_watermarks_update_without_rescanning_previous_loads(
    spark, stocked, zone, offered
):
    first_load_dir = Path(
        stocked.folder.path(stocked.table(RAW_PRICES).load_folder).removeprefix("file:")
    )
    ingest_prices(stocked, zone, offered.filter("ticker = 'NEW'"), NOW)
    # Deliberately corrupt the first load so that rescanning it would fail.
    for file in first_load_dir.glob("*.parquet"):
        file.write_text("unreadable")
    assert ingest_prices(stocked, zone, offered, LATER).row_count == 3
    assert rows(stocked.read(watermark_table_name(RAW_PRICES))) == [
        ("AAA", parse_date("01-03")),
        ("NEW", parse_date("01-04")),
    ]
    stocked.store(RAW_PRICES, make_df(spark, [loaded("AAA", "01-02")], RAW_PRICE))
    assert (
        ingest_prices(stocked, zone, offered, LATER + dt.timedelta(hours=1)).row_count
        == 6
    )


def test_same_run_time_loads_distinct_requests_and_skips_duplicates(
    spark, warehouse, zone, offered
):
    for ticker in ("AAA", "NEW", "AAA"):
        request_df = make_df(
            spark, [{"run_id": 1, "tickers": [ticker], "period": "max"}], FETCH_CONFIG
        )
        ingest_prices(warehouse, zone, offered, NOW, requests=request_df)
    assert rows(warehouse.read(RAW_PRICES).groupBy("ticker").count()) == [
        ("AAA", 3),
        ("NEW", 3),
    ]


def test_first_run_skips_excluded_tickers(stocked, zone, offered, tmp_path):
    exclusions = write_lines(tmp_path / "delisted.csv", "delisted_tickers", "NEW")
    assert rows(
        run_jobs(
            stocked, zone, offered, exclusions, NOW, jobs=["ingest"]
        ).ingest.tickers
    ) == [("AAA",)]


def test_archiving_old_superseded_rows_is_idempotent_and_allows_further_loads(
    spark, stocked, zone, offered
):
    versions = [
        loaded("AAA", "01-02"),
        loaded("AAA", "01-02"),
        loaded("AAA", "01-03", open=None),
    ]
    versions += [loaded("NEW", "01-02", load=load) for load in (1, 5, 6)]
    staged_rows = rows(
        stage_prices(stocked.store(RAW_PRICES, make_df(spark, versions, RAW_PRICE)))
    )
    cutoff = dt.datetime(2024, 2, 5)
    with stopped_at(stocked.folder, "write_text", call=2):
        archive_superseded(stocked, cutoff)
    assert [archive_superseded(stocked, cutoff) for _ in range(2)] == [3, 0]
    assert rows(stocked.read(PRICE_ARCHIVE)) == rows(
        make_df(spark, versions[1:4], RAW_PRICE)
    )
    assert rows(stage_prices(stocked.read(RAW_PRICES))) == staged_rows
    assert (
        ingest_prices(stocked, zone, offered, NOW).row_count + 3
        == stocked.read(RAW_PRICES).count()
    )


def test_extra_tickers_are_fetched_even_if_not_held(warehouse, zone, offered):
    ingest_prices(warehouse, zone, offered, NOW, extra_tickers=["OTHER"])
    assert rows(warehouse.read(RAW_PRICES), "ticker") == [("OTHER",)] * 3


def test_retry_after_interruption_at_any_step_loads_batch_exactly_once(
    stocked, zone, offered
):
    for patch_target, method_name in [
        (zone.folder, "rename"),
        (zone, "discover"),
        (stocked, "publish"),
    ]:
        with stopped_at(patch_target, method_name):
            ingest_prices(stocked, zone, offered, NOW)
        assert stocked.read(RAW_PRICES).count() == 1
    for _ in range(2):
        ingest_prices(stocked, zone, offered, NOW)
        assert stocked.read(RAW_PRICES).count() == 6


@pytest.mark.parametrize("full_refresh", [False, True])
def test_batch_with_no_rows_or_missing_columns_writes_nothing(
    stocked, zone, landing, offered, full_refresh
):
    relations_before = stocked.relations()
    for batch_df in (
        offered.filter("ticker = 'OTHER'"),
        offered.drop("volume"),
        offered.drop("date"),
    ):
        report = ingest_prices(stocked, zone, batch_df, NOW, full_refresh=full_refresh)
        assert report.problems and not report.succeeded
    assert stocked.relations() == relations_before and not landing.exists()


def test_invalid_runs_are_reported_and_overlapping_runs_are_deduplicated(
    spark, warehouse, zone, offered
):
    runs = [
        {
            "run_id": 1,
            "tickers": ["AAA", "AAA"],
            "start_date": parse_date("01-02"),
            "end_date": parse_date("01-03"),
        },
        {
            "run_id": 2,
            "tickers": ["AAA"],
            "start_date": parse_date("01-04"),
            "period": "178d",
        },
        {"run_id": 3, "tickers": ["NEW"], "period": "fortnight"},
    ]
    report = ingest_prices(
        warehouse, zone, offered, NOW, requests=make_df(spark, runs, FETCH_CONFIG)
    )
    assert rows(report.invalid_runs) == [(3,)]
    assert rows(warehouse.read(RAW_PRICES), "ticker", "date") == [
        ("AAA", parse_date(f"01-0{n}")) for n in (2, 3, 4)
    ]


def test_repair_backfills_gaps_and_restates_drifted_history(
    spark, warehouse, zone, offered
):
    existing_prices = [
        loaded("AAA", "01-03", close=24),
        loaded("NEW", "01-02", close=12),
        loaded("NEW", "01-04", close=12),
    ]
    warehouse.store(RAW_PRICES, make_df(spark, existing_prices, RAW_PRICE))
    assert repair_prices(warehouse, zone, offered, NOW).row_count == 4
    repaired_df = stage_prices(warehouse.read(RAW_PRICES))
    assert (
        rows(repaired_df, "ticker", "close_price")
        == [("AAA", 12)] * 3 + [("NEW", 12)] * 3
    )
    assert repair_prices(warehouse, zone, offered, LATER).tickers.isEmpty()


def test_multi_file_batch_ranks_versions_same_as_single_file(
    spark, stocked, zone, exclusions, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conflicting_bars_df = make_df(
        spark, [bar("AAA", "01-04", open=price) for price in range(40, 0, -1)], BAR
    )
    report = run_jobs(stocked, zone, conflicting_bars_df, exclusions, NOW)
    assert report.ingest.load.loaded > 1
    assert rows(stocked.read(PRICE_FACT).filter("is_latest_price"), "open_price") == [
        (40,)
    ]


def test_jobs_give_same_result_when_run_separately_or_together(
    spark, stocked, zone, offered, exclusions
):
    assert (
        run_jobs(stocked, zone, offered, exclusions, NOW, jobs=["ingest"]).build is None
    )
    assert not run_jobs(stocked, zone, offered, exclusions, NOW).ingest.load.loaded
    assert rows(spark.table(LOT_VALUES), "id", "last_date", "gain_loss") == [
        (1, parse_date("01-04"), 2),
        (2, parse_date("01-04"), 2),
    ]
    assert spark.table(STAGED_PRICES).count() == 5
    with pytest.raises(ValueError, match="unknown jobs"):
        run_jobs(stocked, zone, offered, exclusions, NOW, jobs=["deploy"])


def test_failed_blocking_check_skips_downstream_tables_until_fixed(
    spark, stocked, exclusions
):
    stocked.store(
        RAW_PRICES,
        make_df(spark, [loaded("AAA", "01-03"), loaded("NEW", "01-03")], RAW_PRICE),
    )
    assert build_models(stocked, exclusions, NOW.date(), blocking=True).succeeded
    valuation_tables = [stocked.table(name) for name in (LOT_VALUES, LOT_HISTORY)]

    stocked.store(
        RAW_PRICES, make_df(spark, [loaded("AAA", "01-03", close=None)], RAW_PRICE)
    )
    report = build_models(stocked, exclusions, NOW.date(), blocking=True)
    assert not report.succeeded and report.skipped == (LOT_VALUES, LOT_HISTORY)
    assert [stocked.table(table.name) for table in valuation_tables] == valuation_tables
    assert rows(
        read_failures(stocked, PRICE_FACT, "not_null_close_price"),
        "ticker",
        "open_price",
    ) == [("AAA", 10)]

    stocked.store(
        RAW_PRICES, make_df(spark, [loaded("AAA", "01-03", close=20)], RAW_PRICE)
    )
    report = build_models(stocked, exclusions, NOW.date(), blocking=True)
    assert read_failures(stocked, PRICE_FACT, "not_null_close_price").isEmpty()
    assert [report.status(name) for name in (LOT_VALUES, LOT_HISTORY)] == [
        "failed",
        "passed",
    ]


def test_interrupted_build_leaves_no_partial_tables(stocked, exclusions):
    with stopped_at(stocked, "publish", call=4):
        build_models(stocked, exclusions, NOW.date())
    assert stocked.read(PRICE_FACT).count() == 1
    build_models(stocked, exclusions, NOW.date())
    assert rows(stocked.read(LOT_HISTORY), "id", "market_value") == [(1, 11), (2, None)]
