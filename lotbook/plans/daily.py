"""Single entry point for the scheduled ingest and build jobs."""

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotbook.conventions import BENCHMARK
from lotbook.functions.dates import utc_wall_time
from lotbook.plans.build import BuildReport, build_models, load_exclusions
from lotbook.plans.ingest import IngestReport, ingest_prices
from lotbook.plans.load import PRICE_FILES, Target
from lotbook.sources.landing import LandingZone
from lotbook.sources.warehouse import Warehouse

JOBS = ("ingest", "build")


@dataclass(frozen=True)
class DailyReport:
    """The reports of the jobs that ran."""

    ingest: IngestReport | None
    build: BuildReport | None

    @property
    def succeeded(self) -> bool:
        return all(report.succeeded for report in (self.ingest, self.build) if report)


def run_jobs(
    warehouse: Warehouse,
    zone: LandingZone,
    provider_bars: DataFrame,
    exclusion_csv: str,
    run_time: dt.datetime,
    *,
    jobs: Collection[str] = JOBS,
    benchmark: str = BENCHMARK,
    extra_tickers: Sequence[str] = (),
    target: Target = PRICE_FILES,
    blocking: bool = False,
    incremental: bool = False,
) -> DailyReport:
    """Run the selected jobs. By default, ingest missing prices and then rebuild the models.

    The jobs share state only through the warehouse, so a run interrupted between them is safe to rerun in full.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(
            f"unknown jobs {sorted(unknown)}; the jobs are {', '.join(JOBS)}"
        )
    ingest = build = None
    if "ingest" in jobs:
        load_exclusions(warehouse, exclusion_csv)
        ingest = ingest_prices(
            warehouse,
            zone,
            provider_bars,
            run_time,
            extra_tickers=extra_tickers,
            target=target,
        )
    if "build" in jobs:
        as_of = utc_wall_time(run_time).date()
        build = build_models(
            warehouse,
            exclusion_csv,
            as_of,
            benchmark,
            blocking=blocking,
            incremental=incremental,
        )
    return DailyReport(ingest, build)
