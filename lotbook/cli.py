"""Command-line interface. Commands exit with 1 when a job is blocked or rejected, so schedulers see the failure."""

import argparse
import datetime as dt
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotbook.conventions import BENCHMARK
from lotbook.functions.dates import utc_wall_time
from lotbook.operators import exposure
from lotbook.operators.fetching import DEFAULT_PERIOD
from lotbook.plans import screening, upkeep
from lotbook.plans.build import build_models
from lotbook.plans.daily import JOBS, run_jobs
from lotbook.plans.ingest import ingest_prices, repair_and_rebuild
from lotbook.plans.load import PRICE_FILES, Target, load_files, preview_load
from lotbook.plans.positions import SaveRefused, read_positions, save_positions
from lotbook.queries.index import QUERIES
from lotbook.relations import STAGED_LOTS
from lotbook.schemas import EOD_REPLY, FETCH_CONFIG, RAW_PRICE
from lotbook.session import build_session
from lotbook.sources.dataset import Dataset
from lotbook.sources.frames import create_small_df
from lotbook.sources.landing import LandingZone
from lotbook.sources.providers import parse_provider_bars
from lotbook.sources.sheets import read_sheet, write_sheet
from lotbook.sources.warehouse import Warehouse
from lotbook.streaming.loading import land_eod_replies, load_landed_files
from lotbook.streaming.lots import keep_lot_values, raise_loss_alerts
from lotbook.streaming.prices import upsert_current_bars, monitor_loads
from lotbook.streaming.runner import parquet_stream

log = logging.getLogger(__name__)

# Argument definitions for all commands.
ARGUMENTS = {
    "name": dict(choices=QUERIES, metavar="name", help=", ".join(QUERIES)),
    "data_dir": dict(help="folder of input tables"),
    "stream": dict(
        choices=("load", "replies", "bars", "monitor", "values", "alerts"),
        help="load takes landed bars, replies takes end-of-day replies, and the others take raw price rows",
    ),
    "table": dict(help="as layer.name"),
    "subfolder": dict(help="folder of the landing zone to take files from"),
    "edit": dict(
        help="all lots: a CSV sheet, a folder of sheets, or a *.parquet table with a row_no"
    ),
    "sheet": dict(help="new folder for the CSV sheet"),
    "text": dict(help="SQL over layer.name relations"),
    "--warehouse": dict(required=True, help="root folder of the warehouse"),
    "--landing": dict(required=True, help="root folder of the landing zone"),
    "--replies": dict(
        required=True, help="folder with wide_quotes.parquet and eod_payloads.parquet"
    ),
    "--exclusions": dict(required=True, help="CSV file of delisted symbols"),
    "--run-time": dict(
        type=dt.datetime.fromisoformat,
        help="UTC unless it names a zone; by default now",
    ),
    "--prefix": dict(
        default=PRICE_FILES.subfolder,
        help="folder of the landing zone to land in and load from",
    ),
    "--target": dict(default=PRICE_FILES.table, help="table to load, as layer.name"),
    "--before": dict(
        required=True,
        type=dt.datetime.fromisoformat,
        help="move only rows loaded before this time",
    ),
    "--learn": dict(
        action="store_true", help="fit and store the tickers' habits first"
    ),
    "--jobs": dict(nargs="+", choices=JOBS, default=JOBS),
    "--benchmark": dict(default=BENCHMARK),
    "--blocking": dict(
        action="store_true",
        help="skip what depends on a table that breaks a rule, and fail",
    ),
    "--incremental": dict(
        action="store_true", help="rewrite only what has changed since the last build"
    ),
    "--full-refresh": dict(
        action="store_true", help="rebuild the raw table from all landed files"
    ),
    "--also": dict(
        nargs="+",
        default=(),
        metavar="TICKER",
        help="keep these up to date too, held or not",
    ),
    "--tickers": dict(
        nargs="+", metavar="TICKER", help="fetch just these, for two dates or a period"
    ),
    "--start": dict(type=dt.date.fromisoformat),
    "--end": dict(type=dt.date.fromisoformat),
    "--period": dict(default=DEFAULT_PERIOD, help="such as 5d, 3mo, 1y or max"),
    "--format": dict(default="parquet", help="parquet, csv or json"),
    "--separator": dict(
        help="between the cells of CSV files; by default detected for each file"
    ),
    "--multi-line": dict(
        action=argparse.BooleanOptionalAction,
        help="whether records span lines; by default detected",
    ),
    "--dry-run": dict(action="store_true", help="only show which files are new"),
    "--holders": dict(nargs="+", help="by default all"),
    "--top": dict(type=int, default=exposure.DEFAULT_TOP_SYMBOLS),
    "--parameter": dict(
        nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    ),
    "--out": dict(
        help="write the result to this new Parquet folder instead of showing its first rows"
    ),
}

# Parsers for `query --parameter` values, keyed by the parameter's type annotation.
PARAMETER_TYPES = {
    int: int,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    **dict.fromkeys(
        (Sequence[str], Sequence[str] | None), lambda text: text.split(",")
    ),
}


def daily(spark: SparkSession, given: Namespace) -> bool:
    """Ingest missing prices and then build the models, or run only one of the two jobs."""
    report = run_jobs(
        *_places(spark, given),
        _read_provider_bars(spark, given),
        given.exclusions,
        given.run_time,
        jobs=given.jobs,
        benchmark=given.benchmark,
        extra_tickers=given.also,
        target=_price_target(given),
        blocking=given.blocking,
        incremental=given.incremental,
    )
    return report.succeeded


def ingest(spark: SparkSession, given: Namespace) -> bool:
    """Fetch, validate, land and load prices for held tickers (missing dates or full history) or given tickers."""
    config_row = (
        0,
        given.tickers,
        given.start,
        given.end,
        given.period,
        "1d",
        True,
        given.full_refresh,
    )
    report = ingest_prices(
        *_places(spark, given),
        _read_provider_bars(spark, given),
        given.run_time,
        requests=(
            create_small_df(spark, [config_row], FETCH_CONFIG)
            if given.tickers
            else None
        ),
        full_refresh=given.full_refresh,
        extra_tickers=given.also,
        target=_price_target(given),
    )
    return report.succeeded


def repair(spark: SparkSession, given: Namespace) -> bool:
    """Backfill gaps in the stored prices, refetch the full history of restated tickers, and show the changes."""
    report, changes = repair_and_rebuild(
        *_places(spark, given), _read_provider_bars(spark, given), given.run_time
    )
    return _output_result(changes, given) and report.succeeded


def screen(spark: SparkSession, given: Namespace) -> bool:
    """Score the bars in a landing zone folder for possible provider errors, highest anomaly score first."""
    warehouse, zone = _places(spark, given)
    if given.learn:
        screening.learn_habits(warehouse)
    scored = screening.score_incoming_bars(warehouse, zone.bars(given.subfolder))
    return _output_result(scored.orderBy("score", ascending=False), given)


def build(spark: SparkSession, given: Namespace) -> bool:
    """Build the staging views and entity tables and run the data quality checks."""
    report = build_models(
        Warehouse(spark, given.warehouse),
        given.exclusions,
        utc_wall_time(given.run_time).date(),
        given.benchmark,
        blocking=given.blocking,
        incremental=given.incremental,
    )
    return report.succeeded


def load(spark: SparkSession, given: Namespace) -> bool:
    """Load new Parquet, CSV or JSON files into a table, creating it on the first load."""
    warehouse, zone = _places(spark, given)
    target = Target(
        given.table,
        given.subfolder,
        given.format,
        separator=given.separator,
        multi_line=given.multi_line,
    )
    if given.dry_run:
        return _output_result(preview_load(warehouse, zone, [target]), given)
    return not load_files(
        warehouse, zone, target, given.run_time, full_refresh=given.full_refresh
    ).refusals


def stream(spark: SparkSession, given: Namespace) -> bool:
    """Run a streaming query over the Parquet files added to a folder since its last run."""
    warehouse, zone = _places(spark, given)

    def read_stream(schema: StructType = RAW_PRICE) -> DataFrame:
        return parquet_stream(zone, given.subfolder, schema)

    match given.stream:
        case "load":
            load_landed_files(warehouse, zone, given.subfolder)
        case "replies":
            land_eod_replies(warehouse, zone, read_stream(EOD_REPLY))
        case "bars":
            upsert_current_bars(warehouse, read_stream())
        case "monitor":
            monitor_loads(warehouse, read_stream())
        case "values":
            keep_lot_values(warehouse, read_stream(), warehouse.read(STAGED_LOTS))
        case "alerts":
            raise_loss_alerts(warehouse, read_stream(), warehouse.read(STAGED_LOTS))
    return True


def export(spark: SparkSession, given: Namespace) -> bool:
    """Export the stored lots to CSV, ordered by id, so they can be edited and saved back."""
    write_sheet(read_positions(Warehouse(spark, given.warehouse)), given.sheet)
    return True


def save(spark: SparkSession, given: Namespace) -> bool:
    """Replace the stored lots with an edited table."""
    is_parquet = given.edit.rstrip("/").endswith(".parquet")
    edited_lots = (
        spark.read.parquet(given.edit) if is_parquet else read_sheet(spark, given.edit)
    )
    try:
        save_positions(Warehouse(spark, given.warehouse), edited_lots, given.run_time)
    except SaveRefused as error:
        log.error("nothing was saved: %s", error)
        return False
    return True


def dashboard(spark: SparkSession, given: Namespace) -> bool:
    """Show the holders, headline exposure and top symbols for the open lots."""
    report = exposure.build_dashboard(
        read_positions(Warehouse(spark, given.warehouse)), given.holders, given.top
    )
    if given.out:
        for name in ("holders", "headline", "top_symbols"):
            getattr(report, name).write.parquet(f"{given.out}/{name}")
        return True
    for (holder,) in report.holders.toLocalIterator():
        print(holder)
    for df in (report.headline, report.top_symbols):
        df.show(given.top, truncate=False)
    return True


def sql(spark: SparkSession, given: Namespace) -> bool:
    """Run a SQL query against the warehouse layers."""
    return _output_result(
        Warehouse(spark, given.warehouse).sql(given.text, dict(given.parameter)), given
    )


def query(spark: SparkSession, given: Namespace) -> bool:
    """Run a named query over a folder of input tables, by default from the earliest price date to the run time."""
    query_fn = QUERIES[given.name]
    today = utc_wall_time(given.run_time).date()
    parameters = inspect.signature(query_fn).parameters
    kwargs = dict.fromkeys(("run_time", "saved_at"), given.run_time)
    kwargs |= dict.fromkeys(("as_of", "today", "last_day", "last_month"), today)
    if parameters.keys() & {"first_day", "first_month"}:
        min_date = (
            Dataset(spark, given.data_dir)
            .read("raw_prices")
            .selectExpr("min(date)")
            .first()[0]
        )
        kwargs |= dict.fromkeys(
            ("first_day", "first_month"), min(min_date or today, today)
        )
    kwargs = {name: value for name, value in kwargs.items() if name in parameters}
    for name, raw_value in given.parameter:
        if name not in parameters:
            raise SystemExit(f"{given.name} has no parameter {name}")
        kwargs[name] = PARAMETER_TYPES.get(parameters[name].annotation, str)(raw_value)
    return _output_result(query_fn(spark, given.data_dir, **kwargs), given)


def compact(spark: SparkSession, given: Namespace) -> bool:
    """Compact a table fragmented by repeated appends into evenly sized files."""
    upkeep.compact(Warehouse(spark, given.warehouse), given.table)
    return True


def archive(spark: SparkSession, given: Namespace) -> bool:
    """Move old, superseded raw price rows to the archive."""
    log.info(
        "archived %d rows",
        upkeep.archive_superseded(Warehouse(spark, given.warehouse), given.before),
    )
    return True


FETCHING = "--warehouse --landing --replies --run-time"

COMMANDS: dict[Callable[[SparkSession, Namespace], bool], str] = {
    daily: f"{FETCHING} --exclusions --jobs --also --prefix --target --benchmark --blocking --incremental",
    ingest: f"{FETCHING} --full-refresh --also --prefix --target --tickers --start --end --period",
    repair: f"{FETCHING} --out",
    screen: "subfolder --warehouse --landing --learn --out",
    build: "--warehouse --exclusions --run-time --benchmark --blocking --incremental",
    load: "table subfolder --warehouse --landing --format --separator --multi-line --full-refresh --dry-run --out",
    stream: "stream subfolder --warehouse --landing",
    export: "sheet --warehouse",
    save: "edit --warehouse --run-time",
    dashboard: "--warehouse --holders --top --out",
    sql: "text --warehouse --parameter --out",
    query: "name data_dir --run-time --parameter --out",
    compact: "table --warehouse",
    archive: "--warehouse --before",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="lotbook")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        for name in arg_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.set_defaults(command=command, run_time=dt.datetime.now(dt.UTC))
    given = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotbook").setLevel(logging.INFO)
    return 0 if given.command(build_session(), given) else 1


def _places(spark: SparkSession, given: Namespace) -> tuple[Warehouse, LandingZone]:
    return Warehouse(spark, given.warehouse), LandingZone(spark, given.landing)


def _price_target(given: Namespace) -> Target:
    return replace(PRICE_FILES, table=given.target, subfolder=given.prefix)


def _read_provider_bars(spark: SparkSession, given: Namespace) -> DataFrame:
    responses = Dataset(spark, given.replies)
    return parse_provider_bars(
        responses.read("wide_quotes"), responses.read("eod_payloads")
    )


def _output_result(result: DataFrame, given: Namespace) -> bool:
    if given.out:
        result.write.parquet(given.out)
    else:
        result.show(truncate=False)
    return True
