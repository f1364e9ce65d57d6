"""The ingestion job: plan, fetch, validate, land and load a batch of prices."""

import datetime as dt
import logging
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from lotbook.analytics.price_audits import price_gaps, provider_drift
from lotbook.analytics.repairs import build_backfill_plan
from lotbook.functions.dates import month_of, utc_wall_time
from lotbook.operators import fetching
from lotbook.operators.changes import restated_bars
from lotbook.operators.joins import apply_bloom_filter
from lotbook.operators.prices import positive_closes, get_price_watermarks
from lotbook.operators.quality import batch_problems, missing_bar_columns
from lotbook.operators.staging import stage_lots, stage_prices
from lotbook.plans.load import PRICE_FILES, LoadReport, Target, load_files
from lotbook.plans.price_table import rebuild_prices
from lotbook.relations import EXCLUSIONS, RAW_LOTS, RAW_PRICES
from lotbook.schemas import EXCLUSION, LOT, RAW_PRICE
from lotbook.sources.frames import create_small_df
from lotbook.sources.landing import LandingZone
from lotbook.sources.scratch import checkpoint, checkpoint_to_parquet
from lotbook.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Bloom filter key. Batches cover consecutive days, so (ticker, month) is nearly as selective as (ticker, date).
TICKER_MONTH = f"CAST(ticker AS STRING), {month_of('date')}"


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run. If `problems` is non-empty, the batch was rejected and nothing changed."""

    tickers: DataFrame
    row_count: int
    preview: Sequence[Row]
    problems: Sequence[str]
    landed_in: str | None = None
    load: LoadReport = LoadReport()
    invalid_runs: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return not self.problems and not self.load.refused


def ingest_prices(
    warehouse: Warehouse,
    zone: LandingZone,
    provider_bars: DataFrame,
    run_time: dt.datetime,
    *,
    requests: DataFrame | None = None,
    full_refresh: bool = False,
    extra_tickers: Sequence[str] = (),
    target: Target = PRICE_FILES,
    watermark_source: str = RAW_PRICES,
) -> IngestReport:
    """Select a batch from `provider_bars`, write it to the landing zone and load it into the raw table.

    By default, incrementally ingest all held tickers plus `extra_tickers`, such as a benchmark that nobody
    holds. Pass `requests`, a table of run configs, to specify tickers and date windows instead. With
    `full_refresh`, fetch each ticker's full history and rebuild the raw table from all landed files.
    `target` sets the landing prefix and destination table. Watermarks come from the `watermark_source` table.

    Runs are idempotent per `run_time`: retrying an interrupted run completes it without creating duplicates.
    """
    run = _IngestRun(warehouse, zone, provider_bars, run_time, target, full_refresh)
    if requests is not None:
        request_plan = fetching.build_request_plan(requests, run.today)
        invalid_runs = fetching.invalid_runs(request_plan)
        if skipped_count := invalid_runs.count():
            log.warning(
                "%d runs give neither two dates nor a valid period and are not served",
                skipped_count,
            )
        plan = (
            fetching.filter_valid_requests(request_plan)
            .select("ticker", "window_start", "window_end")
            .distinct()
        )
        label = _build_batch_label(
            "requested",
            plan.selectExpr("bit_xor(xxhash64(to_json(struct(*))))").first(),
        )
        return replace(run.serve(plan, label), invalid_runs=invalid_runs)

    lots = stage_lots(
        warehouse.read_or_empty(RAW_LOTS, LOT),
        warehouse.read_or_empty(EXCLUSIONS, EXCLUSION),
    )
    extra_tickers_df = create_small_df(
        warehouse.spark, zip(extra_tickers), "ticker string"
    )
    tickers = fetching.get_held_tickers(lots.select("ticker").union(extra_tickers_df))
    if full_refresh:
        return run.serve(
            fetching.build_full_history_plan(tickers, run.today),
            _build_batch_label("full", extra_tickers),
        )
    stored_watermarks = warehouse.find(watermark_table_name(watermark_source))
    watermarks = _get_current_watermarks(warehouse, watermark_source, stored_watermarks)
    plan = fetching.build_incremental_plan(
        tickers, warehouse.read(watermarks), run.today
    )
    report = run.serve(plan, _build_batch_label("daily", extra_tickers))
    if watermarks is not stored_watermarks and not report.problems:
        warehouse.publish(watermarks)
    return report


def watermark_table_name(price_table: str) -> str:
    """Return the name of the table storing each ticker's latest raw price date as of the last daily run's start."""
    return f"meta.{price_table.replace('.', '__')}_marks"


def repair_prices(
    warehouse: Warehouse,
    zone: LandingZone,
    provider_bars: DataFrame,
    run_time: dt.datetime,
    target: Target = PRICE_FILES,
) -> IngestReport:
    """Backfill gaps in the stored prices and re-ingest the full history of tickers that providers have restated."""
    run = _IngestRun(warehouse, zone, provider_bars, run_time, target)
    stored_prices = warehouse.read_or_empty(target.table, RAW_PRICE)
    candidate_prices = stage_prices(
        apply_bloom_filter(stored_prices, provider_bars, TICKER_MONTH)
    )
    drift = checkpoint(provider_drift(positive_closes(candidate_prices), provider_bars))
    return run.serve(
        build_backfill_plan(price_gaps(stored_prices), drift, run.today), "repair"
    )


def repair_and_rebuild(
    warehouse: Warehouse,
    zone: LandingZone,
    provider_bars: DataFrame,
    run_time: dt.datetime,
) -> tuple[IngestReport, DataFrame]:
    """Repair the raw prices and rebuild the price table. Return the report and the added or restated bars.

    Only bars with a new version can have changed, so a Bloom filter prunes most others before the comparison.
    """
    raw_snapshot = warehouse.table(RAW_PRICES)
    report = repair_prices(warehouse, zone, provider_bars, run_time)
    new_rows = warehouse.read(RAW_PRICES, since=raw_snapshot)
    before, after = (
        apply_bloom_filter(df, new_rows, TICKER_MONTH)
        for df in (warehouse.read(raw_snapshot), rebuild_prices(warehouse))
    )
    return report, restated_bars(stage_prices(before), after)


def _get_current_watermarks(
    warehouse: Warehouse, price_table: str, stored_watermarks: Table | None
) -> Table:
    """Return the stored watermarks if current, or an updated draft, reading only new loads where possible."""
    raw_snapshot = warehouse.table(price_table, RAW_PRICE)
    previous_snapshot = stored_watermarks and warehouse.published_in(
        stored_watermarks.notes["built_from"]
    )
    if previous_snapshot == raw_snapshot:
        return stored_watermarks
    watermarks = get_price_watermarks(
        warehouse.read(raw_snapshot, since=previous_snapshot)
    )
    if previous_snapshot and raw_snapshot.continues(previous_snapshot):
        watermarks = (
            watermarks.union(warehouse.read(stored_watermarks))
            .groupBy("ticker")
            .agg(expr("max(max_date) AS max_date"))
        )
    return warehouse.draft(watermark_table_name(price_table), watermarks).noting(
        built_from=raw_snapshot.load_folder
    )


def _build_batch_label(kind: str, params: Sequence) -> str:
    """Build a label so that runs with the same run time share a batch only if their requests match."""
    return f"{kind}-{zlib.crc32(repr(sorted(params)).encode()):08x}" if params else kind


@dataclass(frozen=True)
class _IngestRun:
    warehouse: Warehouse
    zone: LandingZone
    offered: DataFrame
    time: dt.datetime
    target: Target
    full_refresh: bool = False

    @property
    def today(self) -> dt.date:
        return utc_wall_time(self.time).date()

    def serve(self, plan: DataFrame, label: str) -> IngestReport:
        """Fetch the bars in the plan, then land and load the batch if it passes validation."""
        plan = checkpoint_to_parquet(plan)
        batch = self.offered
        if not missing_bar_columns(batch):
            batch = checkpoint(fetching.filter_requested_bars(batch, plan))
        tickers = plan.select("ticker").distinct()
        row_count = batch.count()
        preview = batch.take(fetching.PREVIEW_ROWS)
        report = IngestReport(
            tickers, row_count, preview, batch_problems(batch, row_count)
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%d requested tickers brought %d bars, among them %s",
                tickers.count(),
                row_count,
                preview,
            )
        if report.problems:
            log.warning("nothing is landed: %s", "; ".join(report.problems))
            return report
        landing_path = self.zone.land_bars(
            batch, self.target.subfolder, self.time, label
        )
        load_report = load_files(
            self.warehouse,
            self.zone,
            self.target,
            self.time,
            full_refresh=self.full_refresh,
        )
        return replace(report, landed_in=landing_path, load=load_report)
