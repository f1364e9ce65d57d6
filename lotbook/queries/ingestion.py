"""Queries for planning fetches, parsing provider and manually entered data, and ingesting prices."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import fetching
from lotbook.operators.ledger import reconcile_ledger
from lotbook.operators.lots import typed_lots
from lotbook.operators.prices import get_price_watermarks
from lotbook.operators.quality import csv_file_checks
from lotbook.plans.ingest import ingest_prices, repair_and_rebuild
from lotbook.plans.load import CSV_PRICE_FILES
from lotbook.plans.upkeep import archive_superseded
from lotbook.queries.inputs import AS_OF, RUN_TIME, INITIAL_TABLES, Inputs
from lotbook.relations import LOAD_LEDGER, PRICE_ARCHIVE, RAW_PRICES, UNREADABLE_REPLIES
from lotbook.schemas import BAR, LINEAGE, LOT, RAW_PRICE
from lotbook.sources import providers
from lotbook.sources.text_files import CsvLines

log = logging.getLogger(__name__)


def ingest_daily_prices(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Incrementally ingest prices for all held tickers and return the rows appended to the raw table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(*INITIAL_TABLES)
    raw_snapshot = warehouse.table(RAW_PRICES)
    ingest_prices(warehouse, data.zone, data.offered, run_time)
    run_folder = "regexp_extract(metafile_name, 'year=[0-9]+/month=[0-9]+/day=[0-9]+', 0) AS run_folder"
    new_rows = warehouse.read(RAW_PRICES, since=raw_snapshot)
    return new_rows.selectExpr(*BAR.names, run_folder, *LINEAGE.names)


def ingest_requested_prices(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Ingest all runs that specify tickers as one batch into an empty warehouse, and return its raw table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    ingest_prices(
        warehouse,
        data.zone,
        data.offered,
        run_time,
        requests=data.read("fetch_configs"),
    )
    return warehouse.read_or_empty(RAW_PRICES, RAW_PRICE)


def backfill_and_restate_prices(
    spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME
) -> DataFrame:
    """Backfill gaps and restated histories, rebuild the price table, and return the changed bars."""
    data = Inputs(spark, data_dir)
    _, changed_bars = repair_and_rebuild(
        data.warehouse(RAW_PRICES, LOAD_LEDGER), data.zone, data.offered, run_time
    )
    return changed_bars


def archive_superseded_prices(
    spark: SparkSession,
    data_dir: str,
    cut_off: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Archive old superseded rows, then return both raw and archived rows, tagged by `location`."""
    warehouse = Inputs(spark, data_dir).warehouse(RAW_PRICES, LOAD_LEDGER)
    archive_superseded(warehouse, cut_off)
    archived = warehouse.read_or_empty(PRICE_ARCHIVE, RAW_PRICE).selectExpr(
        "'archive' AS location", "*"
    )
    return archived.union(warehouse.read(RAW_PRICES).selectExpr("'raw'", "*"))


def daily_fetch_plan(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Return the date window that the daily job would request for each held ticker."""
    data = Inputs(spark, data_dir)
    return fetching.build_incremental_plan(
        fetching.get_held_tickers(data.lots),
        get_price_watermarks(data.read("raw_prices")),
        today,
    )


def fetch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group held tickers by price watermark, and into a single group for a full refresh."""
    data = Inputs(spark, data_dir)
    return fetching.build_fetch_groups(
        fetching.get_held_tickers(data.lots),
        get_price_watermarks(data.read("raw_prices")),
    )


def provider_requests(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = AS_OF,
    wide_size: int = fetching.TICKERS_PER_WIDE_REQUEST,
) -> DataFrame:
    """Build size-limited requests for each provider that together cover all held tickers."""
    data = Inputs(spark, data_dir)
    watermarks = get_price_watermarks(data.read("raw_prices"))
    return fetching.build_provider_requests(
        fetching.get_held_tickers(data.lots), watermarks, today, wide_size
    )


def fetch_plan(spark: SparkSession, data_dir: str, today: dt.date = AS_OF) -> DataFrame:
    """Convert run configs into requests (provider, ticker and date window), or flag them as 'invalid'."""
    return fetching.build_request_plan(
        Inputs(spark, data_dir).read("fetch_configs"), today
    )


def fetch_batch_summary(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Count the bars that each valid run would fetch and report whether it would pass the non-empty check."""
    return _preview_batches(spark, data_dir, today).summaries


def fetch_batch_preview(
    spark: SparkSession, data_dir: str, today: dt.date = AS_OF
) -> DataFrame:
    """Return up to five of the bars that each valid run would fetch."""
    return _preview_batches(spark, data_dir, today).previews


def wide_quotes_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format provider quotes to one row per ticker and day."""
    return providers.parse_wide_bars(Inputs(spark, data_dir).read("wide_quotes"))


def eod_payloads_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the end-of-day provider's JSON responses into bars. Malformed responses are quarantined and reported."""
    data = Inputs(spark, data_dir)
    responses = data.read("eod_payloads")
    warehouse = data.warehouse()
    if count := warehouse.store(
        UNREADABLE_REPLIES, providers.find_malformed_replies(responses)
    ).count():
        log.warning(
            "%d replies are no JSON array; see %s in %s",
            count,
            UNREADABLE_REPLIES,
            warehouse.folder.root,
        )
    return providers.parse_eod_bars(responses)


def unreadable_eod_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed end-of-day responses that must be refetched, with the reason for each."""
    return providers.find_malformed_replies(
        Inputs(spark, data_dir).read("eod_payloads")
    )


def landed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed CSV price file has data rows and all seven bar columns."""
    lines = _read_csv_lines(Inputs(spark, data_dir), CSV_PRICE_FILES.subfolder)
    return csv_file_checks(
        lines.select("file_path").distinct(), CsvLines.from_numbered(lines)
    )


def read_positions_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the manually maintained position CSVs to the lot schema, replacing invalid values with null."""
    csv_lines = CsvLines.from_numbered(
        _read_csv_lines(Inputs(spark, data_dir), "positions")
    )
    return typed_lots(csv_lines.text_columns(LOT.names).drop("line_no"))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load ledger against the raw price table, file by file."""
    data = Inputs(spark, data_dir)
    return reconcile_ledger(
        data.read("raw_prices"), data.read("load_ledger"), RAW_PRICES
    )


def _preview_batches(
    spark: SparkSession, data_dir: str, today: dt.date
) -> fetching.BatchPreview:
    requests = fetching.filter_valid_requests(fetch_plan(spark, data_dir, today))
    return fetching.preview_batches(Inputs(spark, data_dir).offered, requests)


def _read_csv_lines(data: Inputs, subfolder: str) -> DataFrame:
    return data.read("landed_lines").filter(
        f"startswith(file_path, '{subfolder}/') AND endswith(file_path, '.csv')"
    )
