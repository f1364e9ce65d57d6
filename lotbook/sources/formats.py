"""Per-format readers that profile column types, validate landed files against a schema and parse them.

A declared schema requires all of its columns in every file. An inferred schema accepts files with missing
columns, but rejects files with a column that would have to be dropped.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from lotbook.functions.json import json_items, parse_json_strict
from lotbook.functions.parsing import (
    SEPARATORS,
    csv_cells,
    detect_separator,
    text_literal,
)
from lotbook.schemas import is_inferred, source_name
from lotbook.sources.footers import read_parquet_schemas
from lotbook.sources.frames import create_small_df
from lotbook.sources.inference import TypeCounts, count_csv_types, count_json_types
from lotbook.sources.landing import LandingZone
from lotbook.sources.scratch import checkpoint
from lotbook.sources.storage import literal_path
from lotbook.sources.text_files import CsvLines, parse_csv, parse_json


@dataclass(frozen=True)
class ParsedContent:
    """Parsed `rows` with their `metafile_name` and, for text formats, the `bad_lines` that failed to parse."""

    rows: DataFrame
    bad_lines: DataFrame | None = None


@dataclass
class LandedFiles(ABC):
    """Files of one format, identified by landing zone path. Options left as None are auto-detected per file."""

    zone: LandingZone
    paths: Sequence[str]
    separator: str | None = None
    multi_line: bool | None = None

    # Schema evolution: whether later files may add columns to a table with an inferred schema.
    adds_columns = True

    @abstractmethod
    def census(self) -> TypeCounts:
        """Return the counts of compatible types for each column in the readable files."""

    @abstractmethod
    def misfits(self, schema: StructType) -> dict[str, str]:
        """Map each file that is unreadable or incompatible with `schema` to its rejection reason."""

    @abstractmethod
    def read(self, paths: Sequence[str], schema: StructType) -> ParsedContent:
        """Read the given files, all of which must be compatible with `schema`."""

    @abstractmethod
    def dialects(self) -> dict[str, str]:
        """Map each readable file to a short dialect name, such as its CSV separator or JSON layout."""

    @cached_property
    def _addresses(self) -> dict[str, str]:
        return {path: self.zone.readable_address(path) for path in self.paths}

    def _lines(self, paths: Iterable[str], whole_files: bool = False) -> DataFrame:
        return self.zone.lines([self._addresses[path] for path in paths], whole_files)


class ParquetFiles(LandedFiles):
    """Parquet reader. Columns are matched by name, in any order, and must have the table's types."""

    adds_columns = False

    def census(self) -> TypeCounts:
        counts, canonical_names = {}, {}
        for column in (
            column
            for file_schema in self._schemas.values()
            for column in file_schema or ()
        ):
            counts.setdefault(
                canonical_names.setdefault(column.name.lower(), column.name), Counter()
            )[column.dataType] += 1
        return counts

    def misfits(self, schema: StructType) -> dict[str, str]:
        expected, errors = _column_signatures(schema), {}
        for path, actual in self._schemas.items():
            if actual is None:
                errors[path] = "is no readable Parquet"
            elif diff := (
                _column_signatures(actual) - expected
                if is_inferred(schema)
                else _column_signatures(actual) ^ expected
            ):
                errors[path] = f"differs in columns: {', '.join(sorted(diff))}"
        return errors

    def read(self, paths: Sequence[str], schema: StructType) -> ParsedContent:
        source_schema = StructType(
            [StructField(source_name(column), column.dataType) for column in schema]
        )
        uris = (literal_path(self._addresses[path]) for path in paths)
        scan = self.zone.spark.read.schema(source_schema).parquet(
            *uris, recursiveFileLookup=True
        )
        return ParsedContent(
            scan.select("*", self.zone.file_path).toDF(*schema.names, "metafile_name")
        )

    def dialects(self) -> dict[str, str]:
        return {
            path: "parquet"
            for path, file_schema in self._schemas.items()
            if file_schema is not None
        }

    @cached_property
    def _schemas(self) -> dict[str, StructType | None]:
        return read_parquet_schemas(self.zone.spark, self._addresses)


class CsvFiles(LandedFiles):
    """CSV reader with per-file separators and headers. A file with multiline quoted fields is read by one task."""

    def census(self) -> TypeCounts:
        return count_csv_types(self._records(self._heads))

    def misfits(self, schema: StructType) -> dict[str, str]:
        expected_names = [source_name(column) for column in schema]
        errors = {
            path: "has no header" for path in self.paths if path not in self._heads
        }
        for path, info in self._heads.items():
            if is_inferred(schema):
                reason = "repeats columns"
                columns = Counter(info.header) - Counter(expected_names)
            else:
                reason = "lacks columns"
                columns = Counter(expected_names) - Counter(info.header)
            if columns:
                errors[path] = f"{reason}: {', '.join(columns)}"
        return errors

    def read(self, paths: Sequence[str], schema: StructType) -> ParsedContent:
        return _split_rows_and_bad_lines(parse_csv(self._records(paths), schema))

    def dialects(self) -> dict[str, str]:
        return {
            path: SEPARATORS.get(info.separator, info.separator)
            for path, info in self._heads.items()
        }

    def _records(self, paths: Iterable[str]) -> CsvLines:
        file_infos = [self._heads[path] for path in paths]
        schema = "file_path string, first_line string, spans_lines boolean, separator string, header array<string>"
        headers = create_small_df(self.zone.spark, file_infos, schema)
        single_line = CsvLines.from_scan(
            self._lines(info.file_path for info in file_infos if not info.spans_lines),
            headers,
        )
        texts = self._lines(
            (info.file_path for info in file_infos if info.spans_lines),
            whole_files=True,
        )
        multiline_records = CsvLines.from_texts(texts, self.separator).records.select(
            single_line.records.columns
        )
        return CsvLines(
            single_line.headers, single_line.records.union(multiline_records)
        )

    @cached_property
    def _heads(self) -> dict[str, Row]:
        has_unclosed_quote = (
            "false"
            if self.multi_line is False
            else """regexp_count(line, '"') % 2 = 1"""
        )
        lines = _with_line_numbers(
            self._lines(self.paths).filter(f"block_start = 0 OR {has_unclosed_quote}")
        )
        headers = lines.groupBy("file_path").agg(
            expr("min_by(line, position) AS first_line"),
            expr(f"bool_or({has_unclosed_quote}) AS spans_lines"),
        )
        separator = (
            text_literal(self.separator)
            if self.separator
            else detect_separator("first_line")
        )
        headers = headers.withColumn("separator", expr(separator))
        return {
            row.file_path: row
            for row in headers.withColumn(
                "header", expr(csv_cells("first_line"))
            ).collect()
        }


class JsonFiles(LandedFiles):
    """Reader for JSON Lines files and single JSON documents (an object or an array of objects).

    Each object has its own keys, so invalid records are rejected individually. A document is read by one task.
    """

    def census(self) -> TypeCounts:
        return count_json_types(self._records(self.dialects()))

    def misfits(self, schema: StructType) -> dict[str, str]:
        return {
            path: "is no well-formed JSON"
            for path, layout in self._layouts.items()
            if layout is None
        }

    def read(self, paths: Sequence[str], schema: StructType) -> ParsedContent:
        return _split_rows_and_bad_lines(parse_json(self._records(paths), schema))

    def dialects(self) -> dict[str, str]:
        return {path: layout for path, layout in self._layouts.items() if layout}

    def _records(self, paths: Iterable[str]) -> DataFrame:
        def read_text(layout: str) -> DataFrame:
            matching_paths = (path for path in paths if self._layouts[path] == layout)
            return self._lines(matching_paths, whole_files=layout != "lines").select(
                "file_path", "line"
            )

        array_items = read_text("array").selectExpr(
            "file_path", f"explode({json_items('line')}) AS line"
        )
        return read_text("lines").union(read_text("object")).union(array_items)

    @cached_property
    def _layouts(self) -> dict[str, str | None]:
        """Map each file to its layout: "lines", "object", "array", or None if malformed.

        Auto-detection only parses a file as a document if it starts like one. If that fails but the first line
        is valid JSON, it falls back to JSON Lines.
        """
        layouts = dict.fromkeys(self.paths, "lines")
        candidates = dict.fromkeys(self.paths if self.multi_line else ())
        if self.multi_line is None:
            lines = _with_line_numbers(
                self._lines(self.paths).filter("block_start = 0 AND trim(line) != ''")
            )
            first_lines = lines.groupBy("file_path").agg(
                expr("trim(min_by(line, position)) AS line")
            )
            fallback = f"CASE WHEN {parse_json_strict('line', 'STRING')} IS NOT NULL THEN 'lines' END"
            candidates = dict(
                first_lines.filter("line = '{' OR line LIKE '[%'")
                .selectExpr("file_path", fallback)
                .collect()
            )
        if candidates:
            root_type = (
                r"map('[', 'array', '{', 'object')[regexp_extract(line, r'\A\s*(.)')]"
            )
            layout = f"CASE WHEN {parse_json_strict('line', 'STRING')} IS NOT NULL THEN {root_type} END"
            detected = (
                self._lines(candidates, whole_files=True)
                .selectExpr("file_path", layout)
                .collect()
            )
            layouts |= candidates | {
                path: layout for path, layout in detected if layout
            }
        return layouts


# Supported formats, keyed by file extension.
FORMATS: dict[str, type[LandedFiles]] = {
    "parquet": ParquetFiles,
    "csv": CsvFiles,
    "json": JsonFiles,
}


def _column_signatures(schema: StructType) -> set[str]:
    return {
        f"{source_name(column).lower()}:{column.dataType.simpleString()}"
        for column in schema
    }


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a sortable `position` column, relying on a text scan returning each block's lines in order."""
    return lines.selectExpr(
        "*", "struct(block_start, monotonically_increasing_id()) AS position"
    )


def _split_rows_and_bad_lines(parsed_lines: DataFrame) -> ParsedContent:
    parsed = checkpoint(parsed_lines)
    return ParsedContent(
        rows=parsed.filter("bad_line IS NULL").selectExpr(
            "row.*", "file_path AS metafile_name"
        ),
        bad_lines=parsed.filter("bad_line IS NOT NULL").selectExpr(
            "bad_line AS line", "file_path AS metafile_name"
        ),
    )
