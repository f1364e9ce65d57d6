"""Store a corpus as compressed binary files of token ids, sorted by ascending `doc_id`.

A folder contains `part-NNNNNNN.ids` files and a Parquet index, `_index/files`, written last, with each file's
document and token counts. Each file is a sequence of self-contained, little-endian blocks of whole documents:

    "TID1", then 32-bit integers: document count, token count, alphabet size, table bytes, payload bytes, token CRC
    table    zlib-compressed 64-bit integers: doc id validity flags, delta-encoded doc ids, document lengths
    payload  the token ids, encoded by `range_coder`
    CRC-32 of all the above
"""

import itertools
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotbook.llm.arrays import to_binary_column, lengths_to_offsets
from lotbook.llm.corpus import CHUNK_BYTES, TEXT_HASH, chunk_batches, select_texts
from lotbook.llm.range_coder import decode_ids, encode_ids
from lotbook.llm.task_files import (
    create_file,
    create_output_folder,
    open_file,
    partition_file_name,
)
from lotbook.llm.tokens import SharedTokenizer
from lotbook.sources.storage import Folder, literal_path

MAGIC = b"TID1"
HEADER_FORMAT = "<4s6I"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
INDEX_PATH = "_index/files"
INDEX_SCHEMA = "file STRING, documents LONG, ids LONG, bytes LONG"

# Document ids, concatenated token ids, and the document offsets into the token ids.
Block = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 22,
) -> DataFrame:
    """Tokenize the documents into a new folder and return its index: file, documents, ids, bytes.

    `end_id` is appended to each document, so an empty or null text produces only that token. Null doc ids sort
    first, and ties on doc id are broken by text hash. A block is flushed once it has at least `block_ids` tokens.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path, end_id)
    root = create_output_folder(spark, folder).root

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(batches, min(CHUNK_BYTES, block_ids))
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = partition_file_name("ids")
        doc_count = 0
        token_count = 0
        with create_file(f"{root}/{file_name}") as file:
            for block in _tokenize_blocks(
                itertools.chain([first_chunk], chunks), tokenizer, block_ids
            ):
                file.write(pack_block(block))
                doc_count, token_count = doc_count + len(block[0]), token_count + len(
                    block[1]
                )
            file_size = file.tell()
        yield pa.record_batch(
            {
                "file": [file_name],
                "documents": [doc_count],
                "ids": [token_count],
                "bytes": [file_size],
            }
        )

    # Adding the source partition to the sort key lets even exact duplicates be spread across several files.
    sorted_docs = select_texts(
        docs, TEXT_HASH, "spark_partition_id() AS source"
    ).orderBy("doc_id", "text_hash", "source")
    sorted_docs.select("doc_id", "text").mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{root}/{INDEX_PATH}")
    return _read_index(spark, root)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: doc_id, start, n_tokens, token_ids.

    `start` is the global token offset, and `token_ids` holds little-endian unsigned 32-bit integers. A checksum
    mismatch, or a token count that differs from the index, fails the job with an error naming the file.
    """
    root = Folder(spark, folder).root

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["start"]
            with open_file(f"{root}/{entry['file']}") as file:
                for doc_ids, token_ids, offsets in unpack_blocks(file, entry["file"]):
                    columns = {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {**columns, "token_ids": to_binary_column(token_ids, offsets)}
                    )
                    start += len(token_ids)
            if start != entry["start"] + entry["ids"]:
                raise ValueError(f"{entry['file']} lacks blocks")

    # The index has only one row per write task, so an unpartitioned window is safe for the running total.
    index = _read_index(spark, root)
    files = index.selectExpr(
        "file", "ids", "sum(ids) OVER (ORDER BY file) - ids AS start"
    )
    schema = "doc_id LONG, start LONG, n_tokens LONG, token_ids BINARY"
    return files.repartition(max(index.count(), 1)).mapInArrow(read_partition, schema)


def pack_block(block: Block) -> bytes:
    doc_ids, token_ids, offsets = block
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    columns = [
        has_id,
        np.diff(doc_ids.fill_null(0).to_numpy(), prepend=0),
        np.diff(offsets),
    ]
    table = zlib.compress(np.array(columns, "<i8"))
    alphabet_size = int(token_ids.max()) + 1
    payload = encode_ids(token_ids, alphabet_size)
    header_fields = (
        len(doc_ids),
        len(token_ids),
        alphabet_size,
        len(table),
        len(payload),
        zlib.crc32(token_ids.astype("<u4")),
    )
    content = struct.pack(HEADER_FORMAT, MAGIC, *header_fields) + table + payload
    return content + _checksum(content)


def unpack_blocks(file: BinaryIO, file_name: str) -> Iterator[Block]:
    while header := file.read(HEADER_BYTES):
        if len(header) < HEADER_BYTES or not header.startswith(MAGIC):
            raise ValueError(f"{file_name} has a damaged block header")
        (
            _,
            doc_count,
            token_count,
            alphabet_size,
            table_bytes,
            payload_bytes,
            ids_crc,
        ) = struct.unpack(HEADER_FORMAT, header)
        body = file.read(table_bytes + payload_bytes)
        if file.read(4) != _checksum(header + body):
            raise ValueError(f"{file_name} has a damaged block")
        token_ids = decode_ids(body[table_bytes:], token_count, alphabet_size)
        if zlib.crc32(token_ids) != ids_crc:
            raise ValueError(
                f"{file_name} has a block that decodes to other ids than were written"
            )
        has_id, deltas, lengths = np.frombuffer(
            zlib.decompress(body[:table_bytes]), "<i8"
        ).reshape(3, doc_count)
        yield pa.array(
            np.cumsum(deltas), mask=has_id == 0
        ), token_ids, lengths_to_offsets(lengths)


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(4, "little")


def _read_index(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(literal_path(f"{root}/{INDEX_PATH}"))


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, block_ids: int
) -> Iterator[Block]:
    while True:
        doc_ids, token_ids, lengths = [], [], []
        for batch in batches:
            batch_token_ids, offsets = tokenizer.encode(batch["text"])
            doc_ids.append(batch["doc_id"])
            token_ids.append(batch_token_ids)
            lengths.append(np.diff(offsets))
            if sum(map(len, token_ids)) >= block_ids:
                break
        if not token_ids:
            return
        yield pa.concat_arrays(doc_ids), np.concatenate(token_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
