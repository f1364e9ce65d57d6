"""Load each landed file into its target table exactly once."""

import datetime as dt
import functools
import itertools
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType, StructType

from lotbook.operators.joins import union_all
from lotbook.operators.ledger import (
    matches_target,
    build_ledger_entries,
    get_load_status,
    with_load_time,
)
from lotbook.relations import LOAD_LEDGER, RAW_PRICES
from lotbook.schemas import BAR, LEDGER, LINEAGE, is_inferred, build_schema, source_name
from lotbook.sources.formats import FORMATS, LandedFiles
from lotbook.sources.frames import create_small_df
from lotbook.sources.inference import infer_schema
from lotbook.sources.landing import LandingZone
from lotbook.sources.scratch import checkpoint_to_parquet
from lotbook.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

FILES_PER_SCAN = 20_000

# Table metadata key recording which job writes to the table. The two loaders track loaded files separately.
FED_BY = "fed_by"


@dataclass(frozen=True)
class Target:
    """A target table, `layer.name`, loaded from files of one format found recursively under `subfolder`.

    `columns` is the schema for a new table. If omitted, the schema is inferred from all files in the first load
    using lossless types, and later CSV or JSON files may add columns. `separator` is the CSV delimiter.
    `multi_line` allows a record to span lines, as with a quoted CSV field or a single-document JSON file.
    Both options are detected per file unless specified.
    """

    table: str
    subfolder: str
    file_format: str = "parquet"
    columns: StructType | None = None
    separator: str | None = None
    multi_line: bool | None = None

    def __post_init__(self):
        if self.ending not in FORMATS:
            raise ValueError(
                f"cannot load {self.file_format!r} files; the formats are {', '.join(FORMATS)}"
            )
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", self.table):
            raise ValueError(f"a target is named layer.name, not {self.table!r}")
        if self.separator is not None and not re.fullmatch(
            r'[^\w"\r\n]', self.separator
        ):
            raise ValueError(f"{self.separator!r} cannot separate cells")

    @property
    def ending(self) -> str:
        return self.file_format.lower()

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for lines that could not be loaded."""
        return f"quarantine.{self.table.replace('.', '__')}"


PRICE_FILES = Target(RAW_PRICES, "prices", "parquet", BAR)
CSV_PRICE_FILES = Target(
    "raw.csv_prices", "csv_prices", "csv", BAR, separator=",", multi_line=False
)
JSON_PRICE_FILES = Target(
    "raw.json_prices", "json_prices", "json", BAR, multi_line=False
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected files. Rejected files are retried on the next load.

    Every rejection is logged; `refused` maps up to `FILES_PER_SCAN` files to their rejection reasons.
    """

    loaded: int = 0
    refusals: int = 0
    refused: Mapping[str, str] = field(default_factory=dict)


def load_files(
    warehouse: Warehouse,
    zone: LandingZone,
    target: Target,
    load_time: dt.datetime,
    *,
    full_refresh: bool = False,
) -> LoadReport:
    """Append unloaded files to the target with lineage columns, and record them in the ledger.

    With `full_refresh`, rebuild the target and its ledger entries from all files, or change nothing if any file is
    rejected. Rows, quarantined lines and ledger entries are published together. If no file is loaded, no rows change.
    """
    return load_selected_files(
        warehouse, zone, target, load_time, None, "the batch loader", full_refresh
    )


def load_selected_files(
    warehouse: Warehouse,
    zone: LandingZone,
    target: Target,
    load_time: dt.datetime,
    selected_files: DataFrame | None,
    writer: str,
    full_refresh: bool = False,
) -> LoadReport:
    """Like `load_files`, but as `writer` and limited to the `file_path` values in `selected_files`, if given."""
    declared_tables = (
        [Table(target.table, build_schema(target.columns, LINEAGE))]
        if target.columns
        else []
    )
    warehouse.create_if_absent(Table(LOAD_LEDGER, LEDGER), *declared_tables)
    drafts = {
        name: warehouse.find(name)
        for name in (target.table, target.quarantine, LOAD_LEDGER)
    }
    check_table_writer(drafts[target.table], writer)
    ledger = warehouse.read(drafts[LOAD_LEDGER])
    columns = _file_columns(drafts[target.table])
    files_to_load = (
        zone.discover(target.subfolder, target.ending)
        if selected_files is None
        else selected_files
    )
    if full_refresh:
        drafts = dict.fromkeys(drafts)
    else:
        files_to_load = get_load_status(files_to_load, ledger, target.table).filter(
            "is_new"
        )
    pages = _FilePaginator(zone, target, files_to_load)
    if is_inferred(columns) and (
        full_refresh or not columns or FORMATS[target.ending].adds_columns
    ):
        columns = infer_schema(
            (page.census() for page in pages), () if full_refresh else columns
        )
    schema = StructType([*columns, *LINEAGE])
    drafts[target.table] = replace(
        drafts[target.table] or Table(target.table, schema), schema=schema
    )

    def append_to_draft(name: str, df: DataFrame) -> None:
        drafts[name] = warehouse.draft(name, df, onto=drafts[name])

    loaded_count = 0
    rejected_count = 0
    rejection_reasons = {}
    for page in pages:
        rejected_files = page.misfits(columns)
        for file, reason in rejected_files.items():
            log.warning("%s refuses %s, which %s", target.table, file, reason)
        rejected_count += len(rejected_files)
        rejection_reasons |= itertools.islice(
            rejected_files.items(), FILES_PER_SCAN - len(rejection_reasons)
        )
        accepted_files = [file for file in page.paths if file not in rejected_files]
        if accepted_files and not (full_refresh and rejected_count):
            content = page.read(accepted_files, columns)
            append_to_draft(target.table, with_load_time(content.rows, load_time))
            if content.bad_lines is not None:
                append_to_draft(
                    target.quarantine, with_load_time(content.bad_lines, load_time)
                )
            file_names = create_small_df(
                warehouse.spark, zip(accepted_files), "metafile_name string"
            ).coalesce(1)
            append_to_draft(
                LOAD_LEDGER, build_ledger_entries(file_names, target.table, load_time)
            )
            loaded_count += len(accepted_files)

    if not loaded_count or full_refresh and rejected_count:
        return LoadReport(0, rejected_count, rejection_reasons)
    if full_refresh:
        append_to_draft(LOAD_LEDGER, ledger.filter(~matches_target(target.table)))
    drafts[target.table] = drafts[target.table].noting(**{FED_BY: writer})
    warehouse.publish(*filter(None, drafts.values()))
    log.info("loaded %d files into %s", loaded_count, target.table)
    return LoadReport(loaded_count, rejected_count, rejection_reasons)


def check_table_writer(table: Table | None, writer: str) -> None:
    """Raise if another type of job writes to the table, since every file would be loaded twice."""
    if table and table.notes.get(FED_BY, writer) != writer:
        raise ValueError(
            f"{table.name} is fed by {table.notes[FED_BY]}, so {writer} would load its files again"
        )


def dry_run(
    zone: LandingZone, ledger: DataFrame, targets: Sequence[Target]
) -> DataFrame:
    """List each target's landed files and whether they would be loaded, without changing anything."""

    def get_target_status(target: Target) -> DataFrame:
        files = zone.discover(target.subfolder, target.ending)
        table_name_col = lit(target.table.split(".")[1]).alias("target_table")
        return get_load_status(files, ledger, target.table).select(table_name_col, "*")

    return union_all(map(get_target_status, targets))


def preview_load(
    warehouse: Warehouse,
    zone: LandingZone,
    targets: Sequence[Target],
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Dry-run against `ledger` or the stored ledger, adding per-file row and bad line counts and the target schema."""
    ledger = warehouse.read_or_empty(LOAD_LEDGER, LEDGER) if ledger is None else ledger

    def preview_target(target: Target) -> DataFrame:
        files = dry_run(zone, ledger, [target])
        for table, count_col in {
            target.table: "loaded_rows",
            target.quarantine: "bad_lines",
        }.items():
            by_file = warehouse.read_or_empty(table, LINEAGE).groupBy(
                expr("metafile_name AS file_path")
            )
            files = files.join(
                by_file.agg(expr(f"count(*) AS {count_col}")), "file_path", "left"
            ).fillna({count_col: 0})
        columns = _file_columns(warehouse.find(target.table))
        numeric_columns = [
            column for column in columns if isinstance(column.dataType, NumericType)
        ]
        return files.selectExpr("target_table", "* EXCEPT (target_table)").withColumns(
            {
                "inferred_columns": lit(",".join(sorted(map(source_name, columns)))),
                "numeric_columns": lit(
                    ",".join(sorted(map(source_name, numeric_columns)))
                ),
                "column_types": lit(
                    ", ".join(column.simpleString() for column in columns)
                ),
            }
        )

    return union_all(map(preview_target, targets))


def detect_file_dialects(zone: LandingZone, target: Target) -> DataFrame:
    """Return (file_path, dialect) for each of the target's readable files: its detected delimiter or JSON layout."""
    pages = _FilePaginator(zone, target, zone.discover(target.subfolder, target.ending))
    schema = "file_path string, dialect string"
    page_dfs = (
        checkpoint_to_parquet(
            create_small_df(zone.spark, page.dialects().items(), schema)
        )
        for page in pages
    )
    return union_all([create_small_df(zone.spark, [], schema), *page_dfs])


class _FilePaginator:
    """Iterate over files in bounded pages, since Spark needs the paths on the driver to plan a scan.

    The file list is computed once. Later iterations reuse its shuffle output, and the most recent page is cached.
    """

    def __init__(self, zone: LandingZone, target: Target, files: DataFrame):
        self._files = files.select("file_path").hint("rebalance")
        options = {"separator": target.separator, "multi_line": target.multi_line}
        self._open = functools.lru_cache(1)(
            functools.partial(FORMATS[target.ending], zone, **options)
        )

    def __iter__(self) -> Iterator[LandedFiles]:
        for page in itertools.batched(self._files.toLocalIterator(), FILES_PER_SCAN):
            yield self._open(tuple(sorted(row.file_path for row in page)))


def _file_columns(table: Table | None) -> StructType:
    return StructType(
        [
            column
            for column in (table.schema if table else ())
            if column.name not in LINEAGE.names
        ]
    )
