"""End-to-end tests for the CLI."""

import pytest

from lotbook.cli import main
from lotbook.relations import RAW_LOTS, RAW_PRICES
from lotbook.schemas import EDITED_LOT, LOT, RAW_PRICE
from tests.samples import (
    make_df,
    loaded,
    lot,
    rows,
    write_dataset,
    write_lines,
    write_parquet,
)


@pytest.fixture
def stored_in(spark, tmp_path):
    return ["--warehouse", str(tmp_path / "warehouse")]


def test_pipeline_runs_from_saved_lots_to_sql_result(
    spark, data_dirs, stored_in, landing, tmp_path, capsys
):
    write_parquet(
        tmp_path / "edit.parquet",
        [lot(None, sym="ZED", bought="2023-11-01") | {"row_no": 1}],
        EDITED_LOT,
    )
    exclusion_args = [
        "--exclusions",
        write_lines(tmp_path / "delisted.csv", "delisted_tickers", "GONE"),
    ]
    ingest_args = [
        *stored_in,
        "--landing",
        str(landing),
        "--replies",
        data_dirs["awkward"],
    ]

    assert main(["save", str(tmp_path / "edit.parquet"), *stored_in]) == 0
    assert (
        main(["daily", *ingest_args, *exclusion_args, "--run-time", "2024-01-01T01:00"])
        == 0
    )
    assert (
        main(["ingest", *ingest_args, "--tickers", "ZED", "AAB", "--period", "max"])
        == 0
    )
    assert (
        main(["ingest", *ingest_args, "--tickers", "ZED", "--period", "fortnight"]) == 1
    )
    assert main(["build", *stored_in, *exclusion_args, "--incremental"]) == 0

    query = "SELECT DISTINCT ticker FROM entity.price_fact WHERE date > :since"
    options = ["--parameter", "since", "2024-01-01", "--out", str(tmp_path / "answer")]
    assert main(["sql", query, *stored_in, *options]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "answer"))) == [("AAB",), ("ZED",)]
    assert main(["dashboard", *stored_in]) == 0 and "$10" in capsys.readouterr().out
    assert main(["archive", *stored_in, "--before", "2100-01-01"]) == 0
    assert (
        main(["screen", "prices", *stored_in, "--landing", str(landing), "--learn"])
        == 0
    )
    assert "probe_score" in capsys.readouterr().out


def test_dry_run_previews_load(stored_in, landing, capsys):
    write_lines(landing / "fees/a.csv", "id,fee", "1,2.5")
    command = [
        "load",
        "raw.fees",
        "fees",
        *stored_in,
        "--landing",
        str(landing),
        "--format",
        "csv",
    ]
    assert (
        main([*command, "--dry-run"]) == 0
        and "fees/a.csv|true" in capsys.readouterr().out
    )
    assert main(command) == 0
    assert (
        main([*command, "--dry-run"]) == 0
        and "id:bigint, fee:double" in capsys.readouterr().out
    )


def test_stream_emits_loss_alerts_for_saved_lots(stored_in, landing, tmp_path, capsys):
    write_parquet(
        tmp_path / "edit.parquet", [lot(7, "Ada") | {"row_no": 1}], EDITED_LOT
    )
    write_parquet(
        landing / "rows/a.parquet", [loaded("AAA", "01-05", close=5)], RAW_PRICE
    )
    assert main(["save", str(tmp_path / "edit.parquet"), *stored_in]) == 0
    assert (
        main(
            [
                "build",
                *stored_in,
                "--exclusions",
                write_lines(tmp_path / "none.csv", "delisted_tickers"),
            ]
        )
        == 0
    )
    assert (
        main(["stream", "alerts", "rows", *stored_in, "--landing", str(landing)]) == 0
    )
    assert (
        main(["sql", "SELECT * FROM live.loss_alerts", *stored_in]) == 0
        and "Ada" in capsys.readouterr().out
    )


def test_rejected_save_returns_nonzero_exit_code(stored_in, tmp_path):
    write_parquet(
        tmp_path / "edit.parquet",
        [lot(1) | {"row_no": row_no} for row_no in (1, 2)],
        EDITED_LOT,
    )
    assert main(["save", str(tmp_path / "edit.parquet"), *stored_in]) == 1


def test_query_runs_by_name(spark, data_dirs, capsys):
    assert main(["query", "open_lot_holders", data_dirs["awkward"]]) == 0
    assert "O'Neil" in capsys.readouterr().out


def test_sheet_export_edit_and_save_round_trip(spark, warehouse, tmp_path):
    names = [
        None,
        "",
        " pad ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "é",
        "a\\b",
        '"',
        "#x",
    ]
    lots = [lot(id, name, shares=0.1 + 0.2) for id, name in enumerate(names)] + [
        lot(20, shares=float("inf"))
    ]
    before = rows(warehouse.store(RAW_LOTS, make_df(spark, lots, LOT)))
    args = ["--warehouse", warehouse.folder.root]
    assert (
        main(["export", str(tmp_path / "sheet"), *args])
        == main(["save", str(tmp_path / "sheet"), *args])
        == 0
    )
    assert rows(warehouse.read(RAW_LOTS)) == before

    (export_path,) = (tmp_path / "sheet").glob("*.csv")
    (tmp_path / "edited.csv").write_bytes(
        export_path.read_bytes() + b",Zoe,,ZED,many,2024-02-30\r\n,Abe,,AAA,2\r\n"
    )
    assert main(["save", str(tmp_path / "edited.csv"), *args]) == 0
    assert rows(warehouse.read(RAW_LOTS))[:-2] == before
    assert rows(warehouse.read(RAW_LOTS), "id", "holder", "shares")[-2:] == [
        (21, "Zoe", None),
        (22, "Abe", 2),
    ]
    with pytest.raises(ValueError, match="lacks columns"):
        main(["save", write_lines(tmp_path / "other.csv", "id,fee", "1,2"), *args])


def test_ingest_accepts_landing_prefix_and_target_table(warehouse, landing, data_dirs):
    ingest_args = [
        "--warehouse",
        warehouse.folder.root,
        "--landing",
        str(landing),
        "--replies",
        data_dirs["awkward"],
    ]
    assert (
        main(
            [
                "ingest",
                *ingest_args,
                "--also",
                "ZED",
                "--prefix",
                "by hand",
                "--target",
                "trial.prices",
            ]
        )
        == 0
    )
    assert {
        name.split("/")[0]
        for (name,) in rows(warehouse.read("trial.prices"), "metafile_name")
    } == {"by hand"}
    assert warehouse.find(RAW_PRICES) is None


def test_dashboard_lists_every_holder(spark, warehouse, tmp_path, capsys):
    warehouse.store(
        RAW_LOTS, make_df(spark, [lot(id, f"holder {id:03}") for id in range(120)], LOT)
    )
    assert (
        main(["dashboard", "--warehouse", warehouse.folder.root]) == 0
        and "holder 119" in capsys.readouterr().out
    )
    assert (
        main(
            [
                "dashboard",
                "--warehouse",
                warehouse.folder.root,
                "--out",
                str(tmp_path / "board"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "board/holders")).count() == 120


def test_query_date_range_follows_input_data_and_parameters(spark, tmp_path, capsys):
    prices = [loaded("AAA", date) for date in ("2021-03-01", "2025-02-03")]
    data_dir = write_dataset(
        tmp_path, {"raw_prices": prices, "raw_positions": [lot(1, bought="2021-01-01")]}
    )
    assert (
        main(["query", "gain_loss_history", data_dir]) == 0
        and "2025-02-03" in capsys.readouterr().out
    )
    assert (
        main(
            [
                "query",
                "month_end_holdings",
                data_dir,
                "--parameter",
                "last_month",
                "2021-04-01",
            ]
        )
        == 0
    )
    assert "2021-03-31" in capsys.readouterr().out
