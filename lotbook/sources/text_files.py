"""Parse CSV and JSON records into typed rows.

Spark's CSV reader applies one header and one separator to every file in a scan. Both vary across landed files,
so each record is joined to the header and separator of its own file.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lotbook.functions.json import is_json_not_null, json_as, json_exactly, json_object
from lotbook.functions.parsing import (
    cell_as,
    cell_exactly,
    csv_cells,
    csv_records,
    detect_separator,
    quoted,
    text_literal,
)
from lotbook.operators.joins import lookup
from lotbook.schemas import is_inferred, source_name


@dataclass(frozen=True)
class CsvLines:
    """CSV files split into `headers` (file_path, separator, header) and non-empty `records` (file_path, line)."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    def from_numbered(cls, lines_df: DataFrame) -> "CsvLines":
        """Build from comma-separated (file_path, line_no, line) rows, where line 1 is the header."""
        first_lines_df = lines_df.filter("line_no = 1").selectExpr(
            "*", "',' AS separator"
        )
        headers_df = first_lines_df.selectExpr(
            "file_path", "separator", f"{csv_cells('line')} AS header"
        )
        return cls(headers_df, lines_df.filter("line_no > 1 AND line != ''"))

    @classmethod
    def from_scan(cls, lines_df: DataFrame, file_headers_df: DataFrame) -> "CsvLines":
        """Build from a text scan (file_path, block_start, line) and each file's header and `first_line`.

        Input splits can differ between scans, so the header is filtered out by content rather than
        position, and later lines identical to it are restored.
        """
        joined_df = lookup(
            lines_df.filter("line != ''"),
            file_headers_df.select("file_path", "first_line"),
            ["file_path"],
            "inner",
        )
        header_counts_df = (
            joined_df.filter("line = first_line")
            .groupBy("file_path", "block_start", "line")
            .count()
        )
        restored_lines_expr = "explode(array_repeat(line, CAST(count AS INT) - IF(block_start = 0, 1, 0)))"
        records_df = joined_df.filter("line != first_line").select("file_path", "line")
        headers_df = file_headers_df.select("file_path", "separator", "header")
        return cls(
            headers_df,
            records_df.union(
                header_counts_df.selectExpr("file_path", restored_lines_expr)
            ),
        )

    @classmethod
    def from_texts(
        cls, contents_df: DataFrame, separator: str | None = None
    ) -> "CsvLines":
        """Build from whole files (file_path, line) that may have multiline quoted cells, adding a `line_no`.

        Lines are merged only if the cell count matches the header, so a truncated line cannot consume later records.
        """
        separator_expr = (
            text_literal(separator) if separator else detect_separator("first_line")
        )
        files_df = (
            contents_df.selectExpr(
                "file_path",
                "line AS text",
                r"regexp_extract(line, r'\A([^\r\n]*)') AS first_line",
            )
            .withColumn("separator", expr(separator_expr))
            .withColumn("header", expr(csv_cells("first_line")))
        )
        headers_df = files_df.select("file_path", "separator", "header")
        candidate_records_df = files_df.selectExpr(
            *headers_df.columns, f"posexplode({csv_records('text')}) AS (place, text)"
        )
        is_single_record = (
            rf"NOT contains(text, '\n') OR size({csv_cells('text')}) = size(header)"
        )
        lines_df = candidate_records_df.filter("place > 0").selectExpr(
            "file_path",
            "place",
            rf"posexplode(IF({is_single_record}, array(text), split(text, '\n'))) AS (part, line)",
        )
        line_expr = r"trim(TRAILING '\r' FROM line) AS line"
        records_df = lines_df.selectExpr(
            "file_path", "struct(place, part) AS line_no", line_expr
        )
        return cls(headers_df, records_df.filter("line != ''"))

    def cells(self, empty_value_expr: str = "''") -> DataFrame:
        """Return each record with its `cells` and `header`. `empty_value_expr` is SQL for unquoted empty cells."""
        return lookup(self.records, self.headers, ["file_path"]).selectExpr(
            "*", f"{csv_cells('line', empty_value_expr)} AS cells"
        )

    def picked(
        self, column_names: Sequence[str], keep_empty_text: bool = False
    ) -> DataFrame:
        """Extend `cells` with a `picked` array of the values for `column_names`, null where empty or missing.

        With `keep_empty_text`, a quoted empty cell is an empty string instead.
        """
        cell_expr = "get(cells, CAST(array_position(header, name) AS INT) - 1)"
        cells_df, cell_expr = (
            (self.cells("NULL"), cell_expr)
            if keep_empty_text
            else (self.cells(), f"nullif({cell_expr}, '')")
        )
        names_expr = f"CAST(array({', '.join(map(text_literal, column_names))}) AS ARRAY<STRING>)"
        # Without the outer transform, Spark inlines the line splitting into the inner one and repeats it per column.
        picked_expr = f"transform(array(cells), cells -> transform({names_expr}, name -> {cell_expr}))[0]"
        return cells_df.selectExpr("*", f"{picked_expr} AS picked")

    def text_columns(
        self, column_names: Sequence[str], keep_empty_text: bool = False
    ) -> DataFrame:
        """Replace each record's line with one string column per name. Extra cells are ignored."""
        column_exprs = (
            f"picked[{index}] AS {quoted(name)}"
            for index, name in enumerate(column_names)
        )
        return self.picked(column_names, keep_empty_text).selectExpr(
            *self.records.drop("line").columns, *column_exprs
        )


def parse_csv(csv_lines: CsvLines, schema: StructType) -> DataFrame:
    """Parse records into (file_path, row, bad_line), setting `bad_line` on a cell count or type mismatch."""
    cast_value = cell_exactly if is_inferred(schema) else cell_as
    cell_specs = {
        field.name: (f"picked[{index}]", field.dataType.simpleString())
        for index, field in enumerate(schema)
    }
    value_exprs = {
        name: cast_value(cell_expr, data_type)
        for name, (cell_expr, data_type) in cell_specs.items()
    }
    presence_checks = {
        name: f"{cell_expr} IS NOT NULL" for name, (cell_expr, _) in cell_specs.items()
    }
    return _validate_records(
        csv_lines.picked([*map(source_name, schema)]),
        value_exprs,
        presence_checks,
        malformed="size(cells) != size(header)",
    )


def parse_json(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-empty JSON lines into (file_path, row, bad_line). Missing keys are null; extra keys are ignored."""
    cast_value = json_exactly if is_inferred(schema) else json_as
    field_exprs = {
        field.name: f"record[{text_literal(source_name(field))}]" for field in schema
    }
    value_exprs = {
        field.name: cast_value(field_exprs[field.name], field.dataType.simpleString())
        for field in schema
    }
    records_df = lines_df.filter("line != ''").selectExpr(
        "*", f"{json_object('line')} AS record"
    )
    presence_checks = {
        name: is_json_not_null(field_expr) for name, field_expr in field_exprs.items()
    }
    return _validate_records(
        records_df, value_exprs, presence_checks, malformed="record IS NULL"
    )


def _validate_records(
    records_df: DataFrame,
    value_exprs: dict[str, str],
    presence_checks: dict[str, str],
    malformed: str,
) -> DataFrame:
    """Cast each record's fields, setting `bad_line` if it is `malformed` or a non-null field fails to cast."""
    struct_fields = ", ".join(
        f"{value_expr} AS {quoted(name)}" for name, value_expr in value_exprs.items()
    )
    cast_failure_checks = (
        f"({is_present} AND row.{quoted(name)} IS NULL)"
        for name, is_present in presence_checks.items()
    )
    bad_line_expr = f"CASE WHEN {' OR '.join([malformed, *cast_failure_checks])} THEN line END AS bad_line"
    return records_df.selectExpr("*", f"struct({struct_fields}) AS row").selectExpr(
        "file_path", "row", bad_line_expr
    )
