"""Streaming ingestion: provider responses to the landing zone, and landed files to the raw table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.operators.joins import union_all
from lotbook.plans.load import (
    FED_BY,
    PRICE_FILES,
    Target,
    check_table_writer,
    load_selected_files,
)
from lotbook.relations import UNREADABLE_REPLIES
from lotbook.schemas import BAR, RAW_PRICE
from lotbook.sources.frames import create_small_df
from lotbook.sources.landing import LandingZone
from lotbook.sources.providers import parse_eod_bars, find_malformed_replies
from lotbook.sources.scratch import checkpoint
from lotbook.sources.warehouse import Table, Warehouse
from lotbook.streaming.runner import hidden_files, run_stream, visible_rows

WRITER_NAME = "the file stream"

# In a streaming query this is the micro-batch timestamp, which Spark records and reuses on replay.
BATCH_TIME = "convert_timezone('UTC', localtimestamp())"


def load_landed_files(
    warehouse: Warehouse,
    zone: LandingZone,
    subfolder: str = PRICE_FILES.subfolder,
    table: str = PRICE_FILES.table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each landed Parquet file to the raw table exactly once, with lineage columns.

    The streaming checkpoint replaces the load ledger, so tables written by the batch loader are rejected.
    Files that the stream skips because of their names are loaded afterwards and tracked in the ledger.
    """
    check_table_writer(warehouse.find(table), WRITER_NAME)
    bars_df = visible_rows(zone, subfolder, BAR, files_per_batch)
    raw_prices_df = bars_df.select(
        "*",
        zone.file_path.alias("metafile_name"),
        expr(f"{BATCH_TIME} AS metafile_modified"),
    )

    def append_batch(batch_df: DataFrame, _batch_id: int) -> list[Table]:
        return [
            warehouse.draft(
                table, batch_df, onto=warehouse.table(table, RAW_PRICE)
            ).noting(**{FED_BY: WRITER_NAME})
        ]

    loaded_df = run_stream(raw_prices_df, warehouse, table, append_batch)
    if hidden_paths := hidden_files(zone, subfolder):
        hidden_files_df = create_small_df(
            zone.spark, zip(hidden_paths), "file_path string"
        )
        target = Target(table, subfolder, columns=BAR)
        load_selected_files(
            warehouse,
            zone,
            target,
            dt.datetime.now(dt.UTC),
            hidden_files_df,
            WRITER_NAME,
        )
        return warehouse.read(table)
    return loaded_df


def land_eod_replies(
    warehouse: Warehouse,
    zone: LandingZone,
    replies_df: DataFrame,
    subfolder: str = PRICE_FILES.subfolder,
) -> DataFrame:
    """Write bars from streamed EOD responses to the landing zone and return the quarantined malformed responses.

    Output names are derived from the batch timestamp and ID, which makes replays idempotent.
    """

    def land_batch(batch_df: DataFrame, batch_id: int) -> list[Table]:
        bars_df = checkpoint(parse_eod_bars(batch_df))
        if not bars_df.isEmpty():
            zone.land_bars(
                bars_df,
                subfolder,
                batch_df.select("received_at").first()[0],
                f"replies-{batch_id:08d}",
            )
        malformed_df = find_malformed_replies(batch_df)
        quarantine_table = warehouse.table(UNREADABLE_REPLIES, malformed_df.schema)
        return [
            warehouse.draft(UNREADABLE_REPLIES, malformed_df, onto=quarantine_table)
        ]

    return run_stream(
        replies_df.selectExpr("*", f"{BATCH_TIME} AS received_at"),
        warehouse,
        UNREADABLE_REPLIES,
        land_batch,
    )


def summarize_reply_outcomes(
    warehouse: Warehouse, zone: LandingZone, subfolder: str = PRICE_FILES.subfolder
) -> DataFrame:
    """Summarize landed bars and quarantined responses per ticker, based on the stored data."""
    bars_df = zone.bars(subfolder).selectExpr(
        "ticker", "date", "close", "true AS is_bar"
    )
    malformed_df = warehouse.read(UNREADABLE_REPLIES).selectExpr(
        "ticker", "false AS is_bar"
    )
    return (
        union_all([bars_df, malformed_df])
        .groupBy("ticker")
        .agg(
            expr("count_if(is_bar) AS bars"),
            expr("count_if(NOT is_bar) AS bad_replies"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("sum(close) AS close_sum"),
        )
    )
