"""Helpers for processing documents in size-bounded chunks and filtering them by keep flags."""

import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bool_and, bool_or, expr

from lotbook.llm.arrays import lengths_to_offsets
from lotbook.llm.joins import join_lookup_table
from lotbook.sources.scratch import checkpoint_to_parquet

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "coalesce(CAST(text AS STRING), '')"

# Ids may be duplicated or null, so keep flags are keyed by both the id and a hash of the text.
TEXT_HASH = f"xxhash64({TEXT}) AS text_hash"
DOC_KEY_COLUMNS = ("doc_id", "text_hash")

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD = 64

# By default Spark sends Python workers 64 MB batches, and both the JVM and the worker hold several copies of each.
BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, a non-null `text` and the given SQL expressions, limiting the Arrow batch size if unset."""
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr(DOC_ID, f"{TEXT} AS text", *extra_exprs)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the documents whose text satisfies a per-document predicate, with all columns and no join or shuffle."""

    @arrow_udf("boolean")
    def should_keep(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_batches(
            pa.record_batch({"text": column}) for column in texts
        ):
            yield pa.array(predicate(chunk["text"]))

    _limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(should_keep(expr(TEXT)))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows, ending each chunk with the row that brings its `text` size to at least `target_bytes`."""
    release_memory()
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by `keep_flags` (doc_id, text_hash, kept). Documents without a flag are retained.

    Rows with the same id and text are duplicates. If their flags conflict, exactly one of them is retained.
    """
    flags_by_key = keep_flags.groupBy(*DOC_KEY_COLUMNS).agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("safe")
    )
    keys_with_drops = checkpoint_to_parquet(
        flags_by_key.filter("NOT safe").drop("safe")
    )
    flagged_docs = join_lookup_table(
        docs.selectExpr("struct(*) AS document", DOC_ID, TEXT_HASH),
        keys_with_drops,
        DOC_KEY_COLUMNS,
        "left",
    )
    retained_docs = flagged_docs.filter("one_stays IS NULL").select("document")
    if not keys_with_drops.filter("one_stays").isEmpty():
        dedup_expr = expr(
            "min_by(document, xxhash64(CAST(document AS STRING))) AS document"
        )
        retained_docs = retained_docs.union(
            flagged_docs.filter("one_stays")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(dedup_expr)
            .select("document")
        )
    return retained_docs.select("document.*")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set `BATCH_CONFIG_KEY` to `BATCH_BYTES` unless the session already configures it."""
    if spark.conf.get(BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_CONFIG_KEY, str(BATCH_BYTES))
