"""Tests for atomic, exactly-once loading of Parquet, CSV and JSON files."""

import json
from dataclasses import replace

import pytest

from lotbook.plans.load import (
    CSV_PRICE_FILES,
    JSON_PRICE_FILES,
    PRICE_FILES,
    Target,
    dry_run,
    detect_file_dialects,
    load_files,
)
from lotbook.relations import LOAD_LEDGER, RAW_PRICES
from lotbook.schemas import BAR, BIGINT, LEDGER, RAW_PRICE, STRING, build_schema
from lotbook.sources.landing import LandingZone
from lotbook.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.samples import LATER, NOW, bar, parse_date, rows, write_lines, write_parquet
from tests.stops import stopped_at

HEADER = ",".join(BAR.names)
FIRST, SECOND = (timestamp.replace(tzinfo=None) for timestamp in (NOW, LATER))


def write_landing_prices(landing, file_name, *tickers):
    write_parquet(
        landing / "prices" / file_name, [bar(ticker, "01-02") for ticker in tickers]
    )


def test_each_file_is_loaded_once_regardless_of_name_or_later_changes(
    warehouse, zone, landing
):
    write_landing_prices(landing, "a b+c%41 {é}.parquet", "A", "A")
    write_landing_prices(landing, "deep/ticker=X/b.parquet", None)
    write_landing_prices(landing, "c.parquet.tmp", "UNFINISHED")
    assert load_files(warehouse, zone, PRICE_FILES, NOW).loaded == 2

    write_landing_prices(landing, "deep/ticker=X/b.parquet", "REWRITTEN")
    relations_before = warehouse.relations()
    assert not load_files(warehouse, zone, PRICE_FILES, LATER).loaded
    assert warehouse.relations() == relations_before

    write_landing_prices(landing, "d.parquet", "D")
    assert load_files(warehouse, zone, PRICE_FILES, LATER).loaded == 1
    assert rows(
        warehouse.read(RAW_PRICES), "ticker", "metafile_name", "metafile_modified"
    ) == [
        *[("A", "prices/a b+c%41 {é}.parquet", FIRST)] * 2,
        ("D", "prices/d.parquet", SECOND),
        (None, "prices/deep/ticker=X/b.parquet", FIRST),
    ]
    assert warehouse.read(LOAD_LEDGER).count() == 3


def test_hidden_files_are_loaded_and_empty_files_are_rejected(warehouse, zone, landing):
    file_names = [".d/.e.parquet", "_c.parquet", "_late/b.parquet", "a.parquet"]
    for name in (*file_names, "_temporary/0/unfinished.parquet"):
        write_landing_prices(landing, name, name)
    (landing / "prices/empty.parquet").touch()
    for _ in range(2):
        assert list(
            load_files(warehouse, zone, replace(PRICE_FILES, subfolder=""), NOW).refused
        ) == ["prices/empty.parquet"]
    assert rows(warehouse.read(RAW_PRICES), "ticker", "metafile_name") == [
        (name, f"prices/{name}") for name in file_names
    ]


def test_full_refresh_with_rejected_file_leaves_warehouse_unchanged(
    warehouse, zone, landing
):
    write_landing_prices(landing, "a.parquet", "A")
    write_landing_prices(landing, "b.parquet", "B")
    load_files(warehouse, zone, PRICE_FILES, NOW)
    relations_before = warehouse.relations()
    # Simulate a corrupt file.
    write_lines(landing / "prices/b.parquet", "no longer Parquet")
    report = load_files(warehouse, zone, PRICE_FILES, LATER, full_refresh=True)
    assert (report.loaded, report.refusals) == (
        0,
        1,
    ) and warehouse.relations() == relations_before


def test_irregular_files_trigger_no_extra_spark_jobs(spark, warehouse, zone, landing):
    job_counts = []
    for subfolder, num_irregular_pairs in {"warm": 0, "plain": 0, "odd": 8}.items():
        write_parquet(landing / f"{subfolder}/good.parquet", [bar("A", "01-02")])
        for i in range(num_irregular_pairs):
            write_parquet(landing / f"{subfolder}/blank{i}.parquet", [bar("A", None)])
            write_parquet(
                landing / f"{subfolder}/other{i}.parquet",
                [],
                build_schema(**{f"n{i}": BIGINT}),
            )
        spark.sparkContext.setJobGroup(subfolder, subfolder)
        load_files(warehouse, zone, replace(PRICE_FILES, subfolder=subfolder), NOW)
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(subfolder))
        )
    assert job_counts[2] == job_counts[1]


def test_target_and_ledger_are_created_when_landing_zone_is_empty(warehouse, zone):
    load_files(warehouse, zone, PRICE_FILES, NOW)
    assert [warehouse.read(name).schema for name in (RAW_PRICES, LOAD_LEDGER)] == [
        RAW_PRICE,
        LEDGER,
    ]


@pytest.mark.parametrize("full_refresh", [False, True])
@pytest.mark.parametrize("step", [("draft", 2), ("publish", 1)])
def test_interrupted_load_commits_nothing_and_can_be_retried(
    warehouse, zone, landing, step, full_refresh
):
    write_landing_prices(landing, "a.parquet", "A")
    load_files(warehouse, zone, PRICE_FILES, NOW)
    write_landing_prices(landing, "b.parquet", "B")
    with stopped_at(warehouse, *step):
        load_files(warehouse, zone, PRICE_FILES, LATER, full_refresh=full_refresh)
    assert rows(warehouse.read(RAW_PRICES), "ticker") == [("A",)]
    load_files(warehouse, zone, PRICE_FILES, LATER, full_refresh=full_refresh)
    assert rows(warehouse.read(RAW_PRICES), "ticker") == [("A",), ("B",)]
    assert warehouse.read(LOAD_LEDGER).count() == 2


def test_load_spanning_multiple_scans_is_atomic(warehouse, zone, landing, monkeypatch):
    monkeypatch.setattr("lotbook.plans.load.FILES_PER_SCAN", 2)
    for ticker in "ABCD":
        write_landing_prices(landing, f"{ticker}.parquet", ticker)
    with stopped_at(warehouse, "draft", call=3):
        load_files(warehouse, zone, PRICE_FILES, NOW)
    assert warehouse.read(RAW_PRICES).isEmpty()
    assert (
        load_files(warehouse, zone, PRICE_FILES, NOW).loaded
        == warehouse.read(LOAD_LEDGER).count()
        == 4
    )
    assert rows(warehouse.read(RAW_PRICES), "ticker") == list(zip("ABCD"))


def test_concurrent_load_conflict_raises_without_duplicating_rows(
    spark, warehouse, zone, landing, monkeypatch
):
    write_landing_prices(landing, "a.parquet", "A")
    original_discover = zone.discover

    def discover_after_concurrent_load(*args):
        load_files(
            Warehouse(spark, warehouse.folder.root),
            LandingZone(spark, str(landing)),
            PRICE_FILES,
            NOW,
        )
        return original_discover(*args)

    monkeypatch.setattr(zone, "discover", discover_after_concurrent_load)
    with pytest.raises(ConcurrentModificationError):
        load_files(warehouse, zone, PRICE_FILES, LATER)
    assert rows(warehouse.read(RAW_PRICES), "ticker", "metafile_modified") == [
        ("A", FIRST)
    ]


def test_full_refresh_reloads_processed_files_without_affecting_other_targets(
    warehouse, zone, landing
):
    write_landing_prices(landing, "a.parquet", "OLD")
    for target in (PRICE_FILES, replace(PRICE_FILES, table="trial.copy")):
        load_files(warehouse, zone, target, NOW)
    write_landing_prices(landing, "a.parquet", "NEW")
    load_files(warehouse, zone, PRICE_FILES, LATER, full_refresh=True)
    assert rows(warehouse.read(RAW_PRICES), "ticker") == [("NEW",)]
    ledger_entries = rows(
        warehouse.read(LOAD_LEDGER), "target_schema", "metafile_modified"
    )
    assert ledger_entries == [("raw", SECOND), ("trial", FIRST)]
    assert not load_files(warehouse, zone, PRICE_FILES, LATER).loaded


@pytest.mark.parametrize("per_task", [2, 100])
def test_parquet_schema_mismatch_rejects_only_affected_files(
    warehouse, zone, landing, per_task, monkeypatch
):
    monkeypatch.setattr("lotbook.sources.footers.FOOTERS_PER_TASK", per_task)
    record = bar("A", "01-02")
    files = {
        "blank": (record | {"high": None}, BAR),
        "reordered": (record, build_schema(BAR[::-1])),
        "extra": (record, build_schema(BAR, remark=STRING)),
        "lacking": (record, build_schema(BAR[:-1])),
        "retyped": (record | {"volume": "many"}, build_schema(BAR[:-1], volume=STRING)),
    }
    for name, (file_record, schema) in files.items():
        write_parquet(landing / f"prices/{name}.parquet", [file_record], schema)
    # Simulate a corrupt upload.
    write_lines(landing / "prices/damaged.parquet", "not a Parquet file at all")

    report = load_files(warehouse, zone, PRICE_FILES, NOW)
    loaded_files = rows(warehouse.read(RAW_PRICES), "metafile_name")
    assert report.loaded == 2 and loaded_files == [
        ("prices/blank.parquet",),
        ("prices/reordered.parquet",),
    ]
    assert "volume" in report.refused["prices/lacking.parquet"]
    pending_files_df = dry_run(zone, warehouse.read(LOAD_LEDGER), [PRICE_FILES]).filter(
        "is_new"
    )
    assert (
        rows(pending_files_df, "file_path") == list(zip(sorted(report.refused)))
        and len(report.refused) == 4
    )


@pytest.mark.parametrize(
    "table, file_format", [("raw.a", "xlsx"), ("a", "csv"), ("raw.../a", "csv")]
)
def test_unsupported_formats_and_invalid_table_names_are_rejected(table, file_format):
    with pytest.raises(ValueError):
        Target(table, "folder", file_format)


def test_csv_columns_are_mapped_by_per_file_header(warehouse, zone, landing):
    # Deliberately malformed records.
    invalid_lines = [
        "B,2024-02-30,1,1,1,1,1",
        'B,2024-01-02,"1,200.50",1,1,1,1',
        "B,2024-01-02,1",
        "B,,,,,,,surplus",
        HEADER,
    ]
    write_lines(
        landing / "csv_prices/a.csv",
        HEADER,
        '" A,""1""",2024-01-02,1,2,3,4e1,5',
        "",
        *invalid_lines,
    )
    write_lines(
        landing / "csv_prices/b.csv",
        "note,volume,close,low,high,open,date,ticker",
        "x,,7,,,,,C",
    )
    write_lines(
        landing / "csv_prices/c.csv", "ticker,date,open,low,close", "D,2024-01-02,1,1,1"
    )
    write_lines(landing / "csv_prices/d.csv", HEADER)

    report = load_files(warehouse, zone, CSV_PRICE_FILES, NOW)
    assert report.refused == {"csv_prices/c.csv": "lacks columns: high, volume"}
    assert rows(warehouse.read(CSV_PRICE_FILES.table), *BAR.names) == [
        (' A,"1"', parse_date("01-02"), 1, 2, 3, 40, 5),
        ("C", None, None, None, None, 7, None),
    ]
    assert rows(warehouse.read(CSV_PRICE_FILES.quarantine), "line") == list(
        zip(sorted(invalid_lines))
    )
    assert rows(warehouse.read(LOAD_LEDGER), "metafile_name") == [
        (f"csv_prices/{name}.csv",) for name in "abd"
    ]


def test_csv_header_applies_to_all_file_splits(warehouse, zone, landing, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [f"{volume},1,1,1,1,2024-01-02,A" for volume in range(200)]
    header = ",".join(BAR.names[::-1])
    write_lines(landing / "csv_prices/long.csv", header, *lines, header)
    load_files(warehouse, zone, CSV_PRICE_FILES, NOW)
    assert rows(warehouse.read(CSV_PRICE_FILES.table), "volume") == list(
        zip(range(200))
    )
    assert rows(warehouse.read(CSV_PRICE_FILES.quarantine), "line") == [(header,)]


def test_json_values_must_match_schema_types(warehouse, zone, landing):
    # Deliberately malformed records.
    invalid_lines = [
        '{"ticker": 5}',
        '{"close": "5"}',
        '{"volume": 1.5}',
        '{"date": "2024-1-2"}',
        '{"open": 1',
        "{} {}",
        "[{}]",
    ]
    valid_lines = ['{"volume": 5.0, "Close": 1, "extra": [1], "ticker": "A"}', "{}"]
    write_lines(landing / "json_prices/a.json", *valid_lines, "", *invalid_lines)
    load_files(warehouse, zone, JSON_PRICE_FILES, NOW)
    assert rows(
        warehouse.read(JSON_PRICE_FILES.table), "ticker", "close", "volume"
    ) == [("A", None, 5), (None,) * 3]
    assert rows(warehouse.read(JSON_PRICE_FILES.quarantine), "line") == list(
        zip(sorted(invalid_lines))
    )


def test_csv_schema_inference_picks_narrowest_lossless_types(warehouse, zone, landing):
    target = Target("raw.fees", "fees", "csv")
    typical_lines = [f"{i};{i};2024-01-02;true;0700;;{i};1" for i in range(20)]
    type_widening_line = "20;1.5;;;AAPL;;n/a;12345678901234567890"
    write_lines(
        landing / "fees/a.csv",
        "id;fee (net);day;paid;row;blank;code;big",
        *typical_lines,
        type_widening_line,
    )
    load_files(warehouse, zone, target, NOW)
    write_lines(
        landing / "fees/b.csv", "blank,id", "now filled,21", "zero in front,022"
    )
    load_files(warehouse, zone, target, LATER)
    fees_df = warehouse.read(target.table)
    expected_types = [
        "bigint",
        "double",
        "date",
        "boolean",
        "string",
        "string",
        "string",
        "decimal(38,0)",
    ]
    assert [dtype for _, dtype in fees_df.dtypes[:8]] == expected_types
    assert rows(fees_df, "id", "row") == [
        *((fee_id, "0700") for fee_id in range(20)),
        (20, "AAPL"),
        (21, None),
    ]
    assert rows(warehouse.read(target.quarantine), "line") == [("zero in front,022",)]


def test_initial_load_merges_schemas_of_all_files(
    warehouse, zone, landing, monkeypatch
):
    monkeypatch.setattr("lotbook.plans.load.FILES_PER_SCAN", 2)
    records = [{"id": 1}, {"id": 2}, {"id": 3, "note": "x", "load_id": "y"}]
    for i, record in enumerate(records):
        schema = build_schema(**dict.fromkeys(record, STRING) | {"id": BIGINT})
        write_parquet(landing / f"fees/{i}.parquet", [record], schema)
        write_lines(
            landing / f"fees/{i}.csv",
            ",".join(record),
            ",".join(map(str, record.values())),
        )
        write_lines(landing / f"fees/{i}.json", json.dumps(record))
    # Simulate a corrupt upload whose name sorts first.
    write_lines(landing / "fees/!.parquet", "not a Parquet file at all")
    for file_format in ("parquet", "csv", "json"):
        report = load_files(
            warehouse, zone, Target(f"raw.{file_format}_fees", "fees", file_format), NOW
        )
        assert (report.loaded, report.refusals) == (3, file_format == "parquet")
        loaded_rows = rows(
            warehouse.read(f"raw.{file_format}_fees"), "id", "note", "load_id_"
        )
        assert loaded_rows == [(1, None, None), (2, None, None), (3, "x", "y")]


def test_columns_differing_by_case_stay_distinct_and_new_columns_evolve_schema(
    warehouse, zone, landing
):
    csv_target = Target("raw.sheets", "in", "csv")
    json_target = Target("raw.notes", "in", "json")
    for name, record in {"a": {"n": 1, "N": 2}, "b": {"n": 3, "new": 4}}.items():
        write_lines(
            landing / f"in/{name}.csv",
            ",".join(record),
            ",".join(map(str, record.values())),
        )
        write_lines(landing / f"in/{name}.json", json.dumps(record))
        for target in (csv_target, json_target):
            load_files(warehouse, zone, target, NOW)
    expected = [(1, 2, None), (3, None, 4)]
    assert rows(warehouse.read(csv_target.table), "n", "N_", "new") == expected
    assert rows(warehouse.sql("SELECT n_, N, new FROM raw.notes")) == expected


def test_csv_delimiters_and_multiline_fields_are_detected_per_file(
    warehouse, zone, landing
):
    target = Target("raw.notes", "notes", "csv", build_schema(n=BIGINT, note=STRING))
    write_lines(
        landing / "notes/a.csv", "\ufeffnote|n\r", '"a|b,""c""\r', "note|n", 'd"|1\r'
    )
    write_lines(landing / "notes/b.csv", 'n\t"x,y,z"\tnote', "2\t\tone, two")
    # Simulate a truncated line.
    write_lines(
        landing / "notes/c.csv", "n;note;more", '3;"cut', "4;whole;", '5;"a;b";'
    )
    load_files(warehouse, zone, target, NOW)
    expected = [(1, 'a|b,"c"\r\nnote|n\nd'), (2, "one, two"), (4, "whole"), (5, "a;b")]
    assert rows(warehouse.read(target.table), "n", "note") == expected
    assert rows(warehouse.read(target.quarantine), "line") == [('3;"cut',)]
    assert [dialect for _, dialect in rows(detect_file_dialects(zone, target))] == [
        "pipe",
        "tab",
        "semicolon",
    ]


def test_nested_json_values_are_preserved_as_variant(warehouse, zone, landing):
    target = Target("raw.notes", "notes", "JSON")
    write_lines(
        landing / "notes/a.json",
        '{"n": 1, "day": "2024-01-02", "tags": ["x"]}',
        '{"n": 2, "a.b": "7"}',
    )
    load_files(warehouse, zone, target, NOW)
    notes_df = warehouse.read(target.table)
    assert notes_df.dtypes[:4] == [
        ("a.b", "string"),
        ("day", "date"),
        ("n", "bigint"),
        ("tags", "variant"),
    ]
    assert rows(notes_df.selectExpr("n", "to_json(tags)")) == [(1, '["x"]'), (2, None)]


@pytest.mark.parametrize("multi_line", [True, None], ids=["named", "detected"])
def test_multiline_json_documents_are_supported(warehouse, zone, landing, multi_line):
    target = Target("raw.notes", "notes", "json", multi_line=multi_line)
    write_lines(landing / "notes/array.json", "[", '  {"n": 1.0},', '  {"n": 2}', "]")
    write_lines(landing / "notes/object.json", "{", '  "n": 3', "}")
    # Simulate a truncated upload.
    write_lines(landing / "notes/cut.json", "[", '  {"n": 4},')
    assert list(load_files(warehouse, zone, target, NOW).refused) == ["notes/cut.json"]
    assert rows(warehouse.read(target.table), "n") == [(1,), (2,), (3,)]


def test_source_columns_do_not_collide_with_internal_loader_columns(
    warehouse, zone, landing
):
    record = {"file_path": "a", "line": "b", "header": "c"}
    write_parquet(
        landing / "logs/x.parquet",
        [record],
        build_schema(**dict.fromkeys(record, STRING)),
    )
    write_lines(landing / "logs/x.csv", ",".join(record), ",".join(record.values()))
    write_lines(landing / "logs/x.json", json.dumps(record))
    for file_format in ("parquet", "csv", "json"):
        load_files(
            warehouse, zone, Target(f"raw.{file_format}_logs", "logs", file_format), NOW
        )
        loaded_rows = rows(
            warehouse.read(f"raw.{file_format}_logs"), *record, "metafile_name"
        )
        assert loaded_rows == [("a", "b", "c", f"logs/x.{file_format}")]


def test_existing_table_schema_takes_precedence_over_declared_schema(
    warehouse, zone, landing
):
    load_files(warehouse, zone, PRICE_FILES, NOW)
    write_parquet(landing / "prices/a.parquet", [{"n": 1}], build_schema(n=BIGINT))
    report = load_files(
        warehouse, zone, replace(PRICE_FILES, columns=build_schema(n=BIGINT)), LATER
    )
    assert (
        list(report.refused) == ["prices/a.parquet"]
        and warehouse.read(RAW_PRICES).isEmpty()
    )


def test_parquet_target_enforces_schema_from_initial_load(warehouse, zone, landing):
    target = Target("raw.counts", "counts")
    write_parquet(landing / "counts/b.parquet", [{"n": 1}], build_schema(n=BIGINT))
    load_files(warehouse, zone, target, NOW)
    write_parquet(landing / "counts/a.parquet", [{"m": 2}], build_schema(m=BIGINT))
    write_parquet(landing / "counts/c.parquet", [{"n": 3}], build_schema(n=BIGINT))
    assert list(load_files(warehouse, zone, target, LATER).refused) == [
        "counts/a.parquet"
    ]
    assert rows(warehouse.read(target.table), "n") == [(1,), (3,)]
