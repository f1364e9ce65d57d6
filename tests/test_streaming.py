"""Streams resume after interruptions, apply late-arriving corrections, and ignore replayed batches."""

import json
import os
from dataclasses import replace

import pytest

from lotbook.operators.staging import stage_lots
from lotbook.plans.load import PRICE_FILES, load_files
from lotbook.schemas import EOD_REPLY, EXCLUSION, LOT, RAW_PRICE
from lotbook.streaming.loading import load_landed_files
from tests.samples import (
    NOW,
    bar,
    parse_date,
    make_df,
    loaded,
    lot,
    rows,
    write_parquet,
)
from tests.stops import stopped_at


@pytest.fixture
def lots(spark):
    lot_records = [
        lot(1, bought="01-03"),
        lot(2, sym="BBB"),
        lot(3, sale_price=5, sold="01-05"),
    ]
    return stage_lots(make_df(spark, lot_records, LOT), make_df(spark, [], EXCLUSION))


def test_landed_files_are_appended_exactly_once_regardless_of_age(
    warehouse, zone, landing
):
    assert load_landed_files(warehouse, zone).isEmpty()
    write_parquet(landing / "prices/day=02/a b.parquet", [bar("A", "01-02")] * 2)
    write_parquet(landing / "prices/c.parquet.tmp", [bar("UNFINISHED", "01-02")])
    with stopped_at(warehouse, "publish"):
        load_landed_files(warehouse, zone)
    load_landed_files(warehouse, zone)
    write_parquet(landing / "prices/straggler.parquet", [bar(None, None)])
    os.utime(landing / "prices/straggler.parquet", (1e9, 1e9))
    assert rows(load_landed_files(warehouse, zone), "ticker", "metafile_name") == [
        *[("A", "prices/day=02/a b.parquet")] * 2,
        (None, "prices/straggler.parquet"),
    ]


def test_stream_loads_hidden_files_exactly_once(warehouse, zone, landing):
    for name in ("_c", "_late/b", "a"):
        write_parquet(landing / f"prices/{name}.parquet", [bar(name, "01-02")])
        loaded_df = load_landed_files(warehouse, zone)
    assert rows(loaded_df, "ticker") == [("_c",), ("_late/b",), ("a",)]


def test_batch_and_streaming_loaders_reject_each_others_tables(
    warehouse, zone, landing
):
    write_parquet(landing / "prices/a.parquet", [bar("A", "01-02")])
    load_files(warehouse, zone, PRICE_FILES, NOW)
    load_landed_files(warehouse, zone, table="raw.streamed")
    with pytest.raises(ValueError, match="fed by the batch loader"):
        load_landed_files(warehouse, zone)
    with pytest.raises(ValueError, match="fed by the file stream"):
        load_files(warehouse, zone, replace(PRICE_FILES, table="raw.streamed"), NOW)
