"""Read the schemas of many Parquet files from their footers in one pass."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotbook.sources.frames import create_small_df
from lotbook.sources.storage import resolve_arrow_path

FOOTERS_PER_TASK = 256
MAX_CONCURRENT_READS = 8


def read_parquet_schemas(
    spark: SparkSession, uris: Mapping[str, str]
) -> dict[str, StructType | None]:
    """Map each file name to its schema, or to None if Spark cannot read the file as Parquet.

    Like Spark's own file listing, this runs on the driver unless there are more files than one task would handle.
    """
    if len(uris) <= FOOTERS_PER_TASK:
        results = list(zip(uris, _read_footer_schemas(uris.values())))
    else:
        files = create_small_df(spark, uris.items(), "name string, address string")
        partitioned_files = files.repartition(math.ceil(len(uris) / FOOTERS_PER_TASK))
        results = sorted(
            partitioned_files.mapInArrow(_read, "name string, schema string").collect()
        )
    schemas_by_json = {
        text: StructType.fromJson(json.loads(text))
        for text in {text for _, text in results if text}
    }
    return {name: schemas_by_json.get(text) for name, text in results}


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = pa.array(
            _read_footer_schemas(batch["address"].to_pylist()), pa.string()
        )
        yield pa.record_batch({"name": batch["name"], "schema": schemas})


def _read_footer_schemas(uris: Iterable[str]) -> list[str | None]:
    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        return list(pool.map(_read_footer_schema, uris))


def _read_footer_schema(address: str) -> str | None:
    """Return the file's Spark schema as JSON, or None if the footer is invalid or has unsupported types.

    The footer is fetched before it is parsed, so that storage errors are not mistaken for file corruption.
    """
    filesystem, path = resolve_arrow_path(address)
    with filesystem.open_input_file(path) as file:
        size = file.size()
        footer_length = min(
            size, 8 + int.from_bytes(file.read_at(4, max(size - 8, 0)), "little")
        )
        has_magic_bytes = file.read_at(4, max(size - 4, 0)) == b"PAR1"
        footer = (
            file.read_at(footer_length, size - footer_length)
            if has_magic_bytes
            else b""
        )
    try:
        schema = pq.read_metadata(pa.BufferReader(footer)).schema
        # Spark writes timestamps as INT96, which Arrow reads without a time zone.
        int96_columns = {
            column.path for column in schema if column.physical_type == "INT96"
        }
        utc_type = pa.timestamp("us", "UTC")
        fields = [
            field.with_type(utc_type) if field.name in int96_columns else field
            for field in schema.to_arrow_schema()
        ]
        return (
            from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
            .toNullable()
            .json()
        )
    except (pa.ArrowInvalid, OSError, PySparkTypeError):
        return None
