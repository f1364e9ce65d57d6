"""Build and validate the entity tables from the raw layer."""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotbook.concurrency import run_concurrently
from lotbook.conventions import BENCHMARK
from lotbook.operators.joins import union_all
from lotbook.operators.staging import STAGE_LOTS_SQL, STAGE_PRICES_SQL
from lotbook.operators.valuation import value_lots
from lotbook.plans.audit import store_failures
from lotbook.plans.history_table import rebuild_history, refresh_history
from lotbook.plans.price_table import rebuild_prices, refresh_prices
from lotbook.relations import (
    EXCLUSIONS,
    LOT_HISTORY,
    LOT_VALUES,
    PRICE_FACT,
    RAW_LOTS,
    RAW_PRICES,
    STAGED_LOTS,
    STAGED_PRICES,
)
from lotbook.schemas import LOT, RAW_PRICE
from lotbook.sources.seeds import read_exclusions
from lotbook.sources.warehouse import Table, View, Warehouse

log = logging.getLogger(__name__)

STAGING_VIEWS = (
    View(STAGED_PRICES, STAGE_PRICES_SQL, {"raw_prices": RAW_PRICES}),
    View(STAGED_LOTS, STAGE_LOTS_SQL, {"raw_lots": RAW_LOTS, "exclusions": EXCLUSIONS}),
)

# The relations of a build in dependency order, each with the column summed as its control total.
CONTROL_COLUMNS = {
    EXCLUSIONS: None,
    STAGED_PRICES: "close_price",
    STAGED_LOTS: "shares",
    PRICE_FACT: "close_price",
    LOT_VALUES: "market_value",
    LOT_HISTORY: "market_value",
}


@dataclass(frozen=True)
class BuildReport:
    """Build results: failing row counts by table and rule, and the tables that were skipped."""

    failures: Mapping[str, Mapping[str, int]]
    skipped: Sequence[str]
    blocking: bool

    @property
    def succeeded(self) -> bool:
        """Whether the build succeeded. Rule violations fail it only in blocking mode."""
        return not (self.blocking and any(self.failures.values()))

    def status(self, relation: str) -> str:
        """Return 'skipped', 'failed' (the relation violates one of its own rules) or 'passed'."""
        if relation in self.skipped:
            return "skipped"
        return "failed" if self.failures.get(relation) else "passed"


def build_models(
    warehouse: Warehouse,
    exclusion_csv: str,
    as_of: dt.date,
    benchmark: str = BENCHMARK,
    *,
    blocking: bool = False,
    incremental: bool = False,
) -> BuildReport:
    """Load the exclusion list, define the staging views, rebuild the entity tables and run quality checks.

    Rule violations are reported and the failing rows stored. With `blocking`, a violation in the price
    table also skips the two downstream valuation tables. With `incremental`, the price and history
    tables are updated only where their inputs have changed since the last build.
    """
    load_exclusions(warehouse, exclusion_csv)
    warehouse.create_if_absent(Table(RAW_PRICES, RAW_PRICE), Table(RAW_LOTS, LOT))
    warehouse.publish(*STAGING_VIEWS)

    prices = refresh_prices(warehouse) if incremental else rebuild_prices(warehouse)
    failures = {PRICE_FACT: _run_quality_checks(warehouse, PRICE_FACT, prices)}
    skipped = (LOT_VALUES, LOT_HISTORY) if blocking and failures[PRICE_FACT] else ()
    if not skipped:
        build_history = refresh_history if incremental else rebuild_history
        failures[LOT_VALUES], _ = run_concurrently(
            warehouse.spark,
            lambda: _run_quality_checks(
                warehouse, LOT_VALUES, _build_lot_values(warehouse, prices)
            ),
            lambda: build_history(warehouse, as_of, benchmark),
        )
    warehouse.attach([RAW_PRICES, RAW_LOTS, *CONTROL_COLUMNS])

    report = BuildReport(failures, skipped, blocking)
    if not report.succeeded:
        log.error(
            "the build failed its rules; skipped: %s", ", ".join(skipped) or "nothing"
        )
    return report


def load_exclusions(warehouse: Warehouse, exclusion_csv: str) -> None:
    """Overwrite the stored exclusion list with the contents of a CSV file."""
    warehouse.store(EXCLUSIONS, read_exclusions(warehouse.spark, exclusion_csv))


def build_summary(warehouse: Warehouse, report: BuildReport) -> DataFrame:
    """Return one row per relation in the build, with its status and control totals computed from the stored data."""
    relations = {name: warehouse.find(name) for name in CONTROL_COLUMNS}

    def summarize_relation(name: str) -> DataFrame:
        status_exprs = [f"'{name}' AS relation", f"'{report.status(name)}' AS status"]
        if name in report.skipped:
            return warehouse.spark.sql(f"SELECT {', '.join(status_exprs)}")
        failures = report.failures.get(name, {})
        return warehouse.read(relations[name]).selectExpr(
            *status_exprs,
            f"'{relations[name].kind}' AS kind",
            "count(*) AS row_count",
            f"sum(CAST({CONTROL_COLUMNS[name] or 'NULL'} AS DOUBLE)) AS control_total",
            f"{len(failures)}L AS broken_rules",
            f"{sum(failures.values())}L AS rule_failures",
        )

    return union_all(map(summarize_relation, CONTROL_COLUMNS))


def _build_lot_values(warehouse: Warehouse, prices: DataFrame) -> DataFrame:
    return warehouse.store(
        LOT_VALUES,
        value_lots(warehouse.read(STAGED_LOTS), prices.filter("is_latest_price")),
    )


def _run_quality_checks(
    warehouse: Warehouse, relation: str, df: DataFrame
) -> dict[str, int]:
    failures = dict(
        store_failures(warehouse, relation, df).groupBy("rule").count().collect()
    )
    if failures:
        log.warning("%s breaks rules: %s", relation, dict(sorted(failures.items())))
    return failures
