"""Lossless schema inference that preserves every column and value in the source files."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from lotbook.functions.json import is_json_not_null, json_exactly, json_object
from lotbook.functions.parsing import cell_exactly
from lotbook.schemas import LINEAGE, SOURCE_NAME, source_name
from lotbook.sources.text_files import CsvLines
from lotbook.sources.warehouse import LOAD_ID

TYPE_WIDENING_ORDER = (
    BooleanType(),
    LongType(),
    DoubleType(),
    DecimalType(38, 0),
    DecimalType(38, 18),
    DateType(),
    TimestampType(),
    StringType(),
)

# Maps each column, in order of first appearance, to the number of values (or files) compatible with each type.
TypeCounts = dict[str, Counter[DataType]]


def infer_schema(
    type_counts: Iterable[TypeCounts], existing_fields: Sequence[StructField] = ()
) -> StructType:
    """Extend `existing_fields` with every new column in the files, using the first type with the most matches.

    A name that is empty, reserved or a case-insensitive duplicate is suffixed with '_' until it is available.
    Each new column records its source name in its metadata.
    """
    merged_counts: TypeCounts = {}
    for counts_by_column in type_counts:
        for name, counts in counts_by_column.items():
            merged_counts.setdefault(name, Counter()).update(counts)
    for column in existing_fields:
        merged_counts.pop(source_name(column), None)
    schema = StructType(list(existing_fields))
    used_names = {"", LOAD_ID, *LINEAGE.names, *map(str.lower, schema.names)}
    for raw_name, counts in merged_counts.items():
        name = raw_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        schema.add(
            name,
            max(counts, key=counts.get) if counts.total() else StringType(),
            metadata={SOURCE_NAME: raw_name},
        )
    return schema


def count_csv_types(lines: CsvLines) -> TypeCounts:
    header_fields = lines.headers.selectExpr(
        "file_path", "posexplode(header) AS (place, name)"
    )
    names = (
        header_fields.groupBy("name")
        .agg(expr("min(struct(file_path, place)) AS first_seen"))
        .collect()
    )
    valid_lines = lines.cells().filter("size(cells) = size(header)")
    cells = valid_lines.selectExpr(
        "inline(arrays_zip(header, cells)) AS (name, value)"
    ).filter("value != ''")
    type_counts = _count_type_matches(cells, cell_exactly, TYPE_WIDENING_ORDER)
    return {
        row.name: type_counts.get(row.name, Counter())
        for row in sorted(names, key=lambda row: row.first_seen)
    }


def count_json_types(records: DataFrame) -> TypeCounts:
    """Count type matches per JSON key, sorted by key. Nested and mixed-type values are preserved as variants."""
    entries = records.selectExpr(f"explode({json_object('line')}) AS (name, value)")
    values = entries.selectExpr(
        "name", f"CASE WHEN {is_json_not_null('value')} THEN value END AS value"
    )
    return dict(
        sorted(
            _count_type_matches(
                values, json_exactly, (*TYPE_WIDENING_ORDER, VariantType())
            ).items()
        )
    )


def _count_type_matches(
    values: DataFrame, cast_sql: Callable[[str, str], str], dtypes: Sequence[DataType]
) -> TypeCounts:
    count_exprs = ", ".join(
        f"count({cast_sql('value', dtype.simpleString())})" for dtype in dtypes
    )
    rows = values.groupBy("name").agg(expr(f"array({count_exprs}) AS fits")).collect()
    return {name: Counter(dict(zip(dtypes, counts))) for name, counts in rows}
