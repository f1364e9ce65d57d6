"""Read and write WARC archives as a table of chunks, so no step needs a whole record in memory.

A record is one or more rows (record_id, chunk_no, is_last, headers, http_head, data). `headers` is a map of its
WARC fields, `http_head` is the HTTP status line and headers, and concatenating `data` in chunk order gives the
payload. The reader and writer share these columns, so archives can be read, filtered and written back.
"""

import base64
import datetime as dt
import hashlib
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook.functions.dates import utc_wall_time
from lotbook.llm.joins import join_lookup_table
from lotbook.llm.task_files import (
    create_file,
    create_output_folder,
    open_file,
    partition_file_name,
)
from lotbook.sources.scratch import checkpoint_to_parquet
from lotbook.sources.storage import literal_path

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
MAX_HEADER_BYTES = 1 << 20
CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "headers", "http_head", "data")
READ_CHUNKS_SCHEMA = (
    "archive STRING, record_no LONG, record_id STRING, chunk_no LONG, is_last BOOLEAN, headers MAP<STRING, STRING>, "
    "http_head BINARY, data BINARY, bytes_so_far LONG, digest_so_far STRING"
)
END_OF_RECORD = b"\r\n\r\n"

# Canonical names of the fields this module reads; WARC field names are case-insensitive.
FIELDS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Date",
    "WARC-Target-URI",
    "WARC-Payload-Digest",
    "WARC-Refers-To",
    "Content-Type",
    "Content-Length",
)
CANONICAL_FIELD_NAMES = {name.lower(): name for name in FIELDS}
# The WARC 1.1 profile for a revisit record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_chunks(
    pages: DataFrame,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record for each row of (page_id, url, html).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a
    response and the others become revisits with no payload. Null html is treated as empty, a null url becomes
    'about:blank', a null id ranks lowest, and rows tied for the largest id are all responses with the same record id.
    """
    captures = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        r"replace(replace(coalesce(CAST(url AS STRING), 'about:blank'), '\r', '%0D'), '\n', '%0A') AS url",
        "CAST(coalesce(CAST(html AS STRING), '') AS BINARY) AS payload",
    ).selectExpr("*", "length(payload) AS size", "unhex(sha1(payload)) AS sha1")
    originals = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1", "size")
        .agg(expr("max(page_id) AS original_id"), expr("count(*) AS copies"))
        .where("copies > 1")
    )
    records = join_lookup_table(
        captures,
        checkpoint_to_parquet(originals),
        ["sha1", "size"],
        "left",
        spread_by="page_id",
    ).selectExpr(
        "*",
        "copies IS NOT NULL AND NOT page_id <=> original_id AS is_revisit",
        f"{_base32_sql('sha1')} AS digest",
    )
    blocks = records.selectExpr(
        "*",
        f"{_record_id_sql('page_id')} AS record_id",
        r"CAST(concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', size,"
        r" '\r\n\r\n') AS BINARY) AS http_head",
        "if(is_revisit, 0, size) AS stored",
    )
    headers_sql = f"""map(
        'WARC-Type', if(is_revisit, 'revisit', 'response'),
        'WARC-Record-ID', record_id,
        'WARC-Date', '{utc_wall_time(captured_at):%Y-%m-%dT%H:%M:%SZ}',
        'WARC-Target-URI', url,
        'WARC-Payload-Digest', concat('sha1:', digest),
        'WARC-Refers-To', if(is_revisit, {_record_id_sql("original_id")}, NULL),
        'WARC-Profile', if(is_revisit, '{REVISIT_PROFILE}', NULL),
        'Content-Type', 'application/http; msgtype=response',
        'Content-Length', CAST(length(http_head) + stored AS STRING))"""
    return (
        blocks.selectExpr(
            "*",
            f"{headers_sql} AS headers",
            f"greatest(stored - 1, 0) DIV {chunk_bytes} AS last_no",
        )
        .selectExpr("*", "explode(sequence(0L, last_no)) AS chunk_no")
        .withColumn("is_last", expr("chunk_no = last_no"))
        .withColumn(
            "data",
            expr(
                f"substring(payload, chunk_no * {chunk_bytes} + 1, least(stored, {chunk_bytes}))"
            ),
        )
        .select(*CHUNK_COLUMNS)
    )


def write_archives(
    chunks: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Stream chunks into a new folder, as one archive per partition with one gzip member per record.

    A record's chunks must be consecutive and in order within one partition, as `build_page_chunks` and
    `read_chunks` produce them; otherwise the job fails. Null header fields are omitted. Returns
    (archive, records, bytes), which is also stored under `_index` once all archives are complete.
    """
    output_folder = create_output_folder(chunks.sparkSession, folder)
    root = output_folder.root

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        if first_row := next(rows, None):
            file_name = partition_file_name("warc.gz")
            with create_file(f"{root}/{file_name}") as archive:
                record_count = _write_records(
                    itertools.chain([first_row], rows), archive, compression_level
                )
                file_size = archive.tell()
            yield pa.record_batch(
                {
                    "archive": [file_name],
                    "records": [record_count],
                    "bytes": [file_size],
                }
            )

    fields_sql = r"array_join(transform(map_entries(headers), field -> concat(field.key, ': ', field.value, '\r\n')), '')"
    header_sql = rf"concat(CAST(concat('WARC/1.1\r\n', {fields_sql}, '\r\n') AS BINARY), http_head)"
    serialized_chunks = chunks.selectExpr(
        "record_id",
        "chunk_no",
        "is_last",
        f"if(chunk_no = 0, concat({header_sql}, data), data) AS data",
    )
    serialized_chunks.mapInArrow(
        write_partition, "archive STRING, records LONG, bytes LONG"
    ).write.parquet(output_folder.path("_index/archives"))
    return chunks.sparkSession.read.parquet(
        literal_path(output_folder.path("_index/archives"))
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every `*.warc` and `*.warc.gz` file under a folder as chunks.

    Each row also has its `archive`, its `record_no` within that archive, and the payload's running length and
    base32 SHA-1 including this chunk (`bytes_so_far`, `digest_so_far`). A record with no payload has one empty
    chunk. A truncated or malformed archive fails the job with an error naming the file.
    """
    schema = StructType.fromDDL(READ_CHUNKS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (archive_path,) in _iter_rows(batches):
            try:
                with io.BufferedReader(open_file(archive_path), 1 << 16) as stream:
                    yield from _to_record_batches(
                        _read_records(archive_path, stream, chunk_bytes), arrow_schema
                    )
            except (OSError, ValueError) as error:
                raise ValueError(f"cannot read {archive_path}: {error}") from error

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.load(literal_path(folder))
        .select("path")
        .mapInArrow(read_partition, schema)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Summarize each record from `read_chunks` in one row, using only its last chunk to avoid a shuffle.

    Columns: record_id, record_type, url, payload_bytes, payload_digest, refers_to, is_intact. Revisits report
    the payload size and digest declared in their headers. Other records report those of the bytes read, and
    `is_intact` indicates whether the computed SHA-1 matches the declared one, if any.
    """
    last_chunks = chunks.where("is_last").selectExpr(
        "*",
        "headers['WARC-Type'] <=> 'revisit' AS is_revisit",
        "nullif(regexp_extract(upper(headers['WARC-Payload-Digest']), '^SHA1:([A-Z2-7]{32})$'), '') AS declared",
    )
    content_length_sql = r"try_cast(regexp_extract(decode(http_head, 'ISO-8859-1'), '(?im)^content-length: *(\\d+)') AS BIGINT)"
    return last_chunks.selectExpr(
        "record_id",
        "headers['WARC-Type'] AS record_type",
        "headers['WARC-Target-URI'] AS url",
        f"if(is_revisit, {content_length_sql}, bytes_so_far) AS payload_bytes",
        "if(is_revisit, declared, digest_so_far) AS payload_digest",
        "headers['WARC-Refers-To'] AS refers_to",
        "if(is_revisit, NULL, declared = digest_so_far) AS is_intact",
    )


def page_id_sql(record_id_col: str) -> str:
    """Return SQL that extracts the page id from a record id generated by `build_page_chunks`."""
    return (
        f"try_cast(regexp_extract({record_id_col}, '^<urn:page:(-?[0-9]+):') AS BIGINT)"
    )


def _record_id_sql(page_id_col: str) -> str:
    return f"concat('<urn:page:', coalesce(CAST({page_id_col} AS STRING), 'none'), ':', digest, '>')"


def _base32_sql(sha1_col: str) -> str:
    """Return SQL that base32-encodes a 20-byte digest (RFC 4648), five bytes at a time."""
    groups = ", ".join(
        f"lpad(conv(hex(substring({sha1_col}, {pos}, 5)), 16, 32), 8, '0')"
        for pos in range(1, 20, 5)
    )
    return f"translate(concat({groups}), '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567')"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def _write_records(
    rows: Iterable[list], archive: BinaryIO, compression_level: int
) -> int:
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last, data in rows:
        if (record_id, chunk_no) != (expected_chunk or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of record {record_id} is out of order")
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
        archive.write(compressor.compress(data))
        if is_last:
            archive.write(compressor.compress(END_OF_RECORD) + compressor.flush())
            record_count += 1
        expected_chunk = None if is_last else (record_id, chunk_no + 1)
    if expected_chunk:
        raise ValueError(f"record {expected_chunk[0]} lacks its last chunk")
    return record_count


def _read_records(
    archive_path: str, stream: io.BufferedReader, chunk_bytes: int
) -> Iterator[tuple[int, tuple]]:
    """Yield (size in bytes, row) for each chunk in the archive."""
    for record_no in itertools.count():
        while stream.peek(1)[:1] in (b"\r", b"\n"):
            stream.read(1)
        if not stream.peek(1):
            return
        raw_header = _read_header(stream, MAX_HEADER_BYTES)
        headers = _parse_header_fields(raw_header)
        content_length = int(headers["Content-Length"])
        is_http = headers.get("Content-Type", "").lower().startswith("application/http")
        http_head = (
            _read_header(stream, min(content_length, MAX_HEADER_BYTES))
            if is_http
            else b""
        )
        payload_size = content_length - len(http_head)
        hasher = hashlib.sha1()
        record_id = headers.get("WARC-Record-ID")
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_size)
            data = stream.read(end - start)
            if len(data) < end - start:
                raise ValueError(f"record {record_id} is cut short")
            hasher.update(data)
            running_digest = base64.b32encode(hasher.digest()).decode()
            row = (
                archive_path,
                record_no,
                record_id,
                chunk_no,
                end == payload_size,
                headers,
                http_head,
                data,
                end,
                running_digest,
            )
            yield len(raw_header) + len(http_head) + len(data), row


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse WARC header fields, unfolding continuation lines and joining repeated fields with commas."""
    text = (
        raw_header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    version, *lines = text.rstrip("\n").split("\n")
    fields = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = CANONICAL_FIELD_NAMES.get(name.lower(), name)
        fields[name] = (
            f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
        )
    if not (
        version.startswith("WARC/")
        and text.endswith("\n\n")
        and fields.get("Content-Length", "").isdecimal()
    ):
        raise ValueError(f"malformed record header {raw_header[:40]!r}")
    return fields


def _to_record_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        buffered_bytes += size
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*rows))), schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(map(list, zip(*rows))), schema)
