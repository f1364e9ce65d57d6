"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition sorts the SHA-256 digests of its texts into runs. In each round, `fan_in` adjacent nodes
exchange and merge their runs, as in a binomial tree of that radix. Each round also splits the digest range into
`fan_in` shards, each with its own tree, so no single root receives all the data: a merge handles about one
partition's worth of entries at every level. Duplicates are aggregated into one entry at every merge, so even a
text that makes up a third of the corpus costs only one entry per run. Texts are read once and never shuffled.
"""

from collections.abc import Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.arrays import to_binary_column, flatten_binary_column, run_starts
from lotbook.llm.corpus import DOC_ID, TEXT, TEXT_HASH, apply_keep_flags
from lotbook.llm.joins import join_lookup_table
from lotbook.sources.scratch import checkpoint_to_parquet

# One entry per distinct text. The row with the smallest (rank, row) is kept.
ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S32"),
        *((name, "<i8") for name in ("size", "text_hash", "rank", "row", "copies")),
    ]
)
RUN_SCHEMA = "node LONG, shard LONG, entries BINARY"
INT64_MAX = np.iinfo(np.int64).max

# Row numbers store the partition id from this bit up. Rows with a null id are flagged to sort last.
PARTITION_SHIFT = 33
NULL_ID_FLAG = 1 << 62

# SQL templates that map an id to its rank. Each is its own inverse, so it also maps a rank back to its id.
RANK_EXPRESSIONS = {"smallest": "{}", "largest": "~{}"}


def find_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept, text_sha256, text_hash.

    Documents are grouped by identical text, with null treated as empty. Exactly one row per group is kept, even
    when ids tie: the one with the smallest or largest id, depending on `keep`. Null ids rank last.
    To guard against hash collisions, entries with the same digest must also agree on byte length and a second,
    independent hash; otherwise the job fails instead of dropping a text. `fan_in` must be a power of two.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two, 2 at least")
    digests = checkpoint_to_parquet(
        docs.selectExpr(
            DOC_ID,
            f"unhex(sha2({TEXT}, 256)) AS digest",
            f"octet_length({TEXT}) AS size",
            TEXT_HASH,
            "monotonically_increasing_id() AS row",
        )
    )
    ranked = digests.selectExpr(
        "* EXCEPT (row)",
        f"row >> {PARTITION_SHIFT} AS node",
        f"coalesce({RANK_EXPRESSIONS[keep].format('doc_id')}, {INT64_MAX}) AS rank",
        f"if(doc_id IS NULL, row + {NULL_ID_FLAG}, row) AS row",
    )
    duplicate_groups = _merge_tree(
        ranked.drop("doc_id"), fan_in.bit_length() - 1
    ).selectExpr(
        "digest",
        "copies",
        "row AS keeper",
        f"if(row < {NULL_ID_FLAG}, {RANK_EXPRESSIONS[keep].format('rank')}, NULL) AS keep_id",
    )
    return join_lookup_table(
        ranked,
        checkpoint_to_parquet(duplicate_groups),
        ["digest"],
        "left",
        spread_by="row",
    ).selectExpr(
        "doc_id",
        "if(keeper IS NULL, doc_id, keep_id) AS keep_id",
        "coalesce(copies, 1) AS group_size",
        "coalesce(row = keeper, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, preserving all columns."""
    return apply_keep_flags(
        docs, find_exact_duplicates(docs, keep).filter("group_size > 1")
    )


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per digest, raising on a hash collision."""
    # NumPy's stable sort uses Timsort for byte strings, which detects the presorted runs and only merges them.
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = run_starts(entries["digest"])
    merged = entries[starts]
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(entries)))
    if any(
        (entries[field] != merged[field][group_ids]).any()
        for field in ("size", "text_hash")
    ):
        raise ValueError("two different texts have one SHA-256 digest")
    merged["copies"] = np.add.reduceat(entries["copies"], starts)
    merged["rank"] = np.minimum.reduceat(entries["rank"], starts)
    candidate_rows = np.where(
        entries["rank"] == merged["rank"][group_ids], entries["row"], INT64_MAX
    )
    merged["row"] = np.minimum.reduceat(candidate_rows, starts)
    return merged


def _merge_tree(ranked: DataFrame, radix_bits: int) -> DataFrame:
    """Return one entry per duplicated text.

    Each merge round shortens the node id by `radix_bits` bits and extends the shard id by the same number.
    """
    max_leaf_id = ranked.agg(F.max("node")).first()[0] or 0
    runs = ranked.mapInArrow(
        lambda batches: _build_leaf_runs(batches, radix_bits), RUN_SCHEMA
    )
    for merged_bits in range(radix_bits, max_leaf_id.bit_length(), radix_bits):
        runs = _run_merge_round(runs, radix_bits, merged_bits + radix_bits)
    return runs.groupBy("node", "shard").applyInArrow(
        _select_duplicate_entries, "digest BINARY, rank LONG, row LONG, copies LONG"
    )


def _build_leaf_runs(
    batches: Iterable[pa.RecordBatch], radix_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(len(batch), ENTRY_DTYPE)
        entries["digest"] = flatten_binary_column(batch["digest"], "S32")[0]
        for name in ("size", "text_hash", "rank", "row"):
            entries[name] = batch[name].to_numpy()
        nodes = batch["node"].to_numpy()
        for node in np.unique(nodes).tolist():
            yield _partition_run(
                merge_runs(entries[nodes == node]), node >> radix_bits, radix_bits
            )


def _run_merge_round(runs: DataFrame, radix_bits: int, shard_bits: int) -> DataFrame:
    def merge_group(arrived: pa.Table) -> pa.Table:
        merged = merge_runs(flatten_binary_column(arrived["entries"], ENTRY_DTYPE)[0])
        return pa.table(
            _partition_run(merged, arrived["node"][0].as_py() >> radix_bits, shard_bits)
        )

    return runs.groupBy("node", "shard").applyInArrow(merge_group, RUN_SCHEMA)


def _partition_run(
    run: np.ndarray, parent_node: int, shard_bits: int
) -> pa.RecordBatch:
    """Split a sorted run into shards by digest prefix and assign them to the parent node."""
    shards = (run["digest"].astype("S8").view(">u8") >> (64 - shard_bits)).astype(
        np.int64
    )
    starts = run_starts(shards)
    entries = to_binary_column(run, np.append(starts, len(run)))
    return pa.record_batch(
        {
            "node": np.full(len(starts), parent_node),
            "shard": shards[starts],
            "entries": entries,
        }
    )


def _select_duplicate_entries(arrived: pa.Table) -> pa.Table:
    merged = merge_runs(flatten_binary_column(arrived["entries"], ENTRY_DTYPE)[0])
    duplicates = merged[merged["copies"] > 1]
    digests = to_binary_column(
        duplicates["digest"].copy(), np.arange(len(duplicates) + 1)
    )
    return pa.table(
        {
            "digest": digests,
            **{name: duplicates[name].copy() for name in ("rank", "row", "copies")},
        }
    )
