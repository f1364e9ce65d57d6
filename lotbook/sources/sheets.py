"""Read and write lots as editable CSV sheets. An empty cell is null; a quoted empty cell is an empty string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, expr, lit

from lotbook.functions.parsing import strip_byte_order_mark
from lotbook.schemas import DOUBLE, LOT
from lotbook.sources.scratch import checkpoint_to_parquet
from lotbook.sources.seeds import CSV_OPTIONS
from lotbook.sources.storage import literal_path
from lotbook.sources.text_files import CsvLines

# Limit the file size, because spreadsheets and the task that reads a file back both load it in full.
LOTS_PER_FILE = 250_000


def write_sheet(lots_df: DataFrame, output_dir: str) -> None:
    """Write the lots to a new directory of CSV files with headers, preserving row order."""
    # Infinity can only be written numerically as a literal that overflows a double.
    formatted_doubles = {
        field.name: expr(f"replace(CAST({field.name} AS STRING), 'Infinity', '1e999')")
        for field in lots_df.schema
        if field.dataType == DOUBLE
    }
    writer = lots_df.withColumns(formatted_doubles).select(LOT.names).write
    writer.options(
        **CSV_OPTIONS,
        timestampFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=LOTS_PER_FILE,
    ).csv(output_dir)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet or a directory of sheets as string columns, with a `row_no` that sorts by file, then line.

    The result is checkpointed so that sorting, numbering and saving do not each parse the files again.
    """
    files_df = spark.read.text(literal_path(path), wholetext=True)
    contents_df = files_df.selectExpr(
        "_metadata.file_path", f"{strip_byte_order_mark('value')} AS line"
    )
    csv_lines = CsvLines.from_texts(contents_df)
    required_columns = [name for name in LOT.names if name != "last_edited"]
    missing_columns_df = csv_lines.headers.select(
        "file_path", array_except(lit(required_columns), "header").alias("missing")
    )
    if invalid_file := missing_columns_df.filter("size(missing) > 0").first():
        raise ValueError(
            f"{invalid_file.file_path} lacks columns: {', '.join(invalid_file.missing)}"
        )
    cells_df = csv_lines.text_columns(LOT.names, keep_empty_text=True)
    return checkpoint_to_parquet(
        cells_df.selectExpr("struct(file_path, line_no) AS row_no", *LOT.names)
    )
