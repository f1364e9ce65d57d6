"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

1. Count each shingle's document frequency across the corpus to compute the weights.
2. Collapse documents with identical shingles into one node. A node with too much weight on unique shingles
   cannot reach the similarity threshold, so only the remaining nodes go through MinHash and LSH banding.
3. Select the most typical node of each LSH bucket as its head. Buckets with the same head form a candidate
   group, so two nodes that share a bucket also share a group.
4. Verify each group's nodes against its head, and against each other where exact bounds allow a match
   (see `circles`).
5. Compute the duplicate classes as the connected components of the verified pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotbook.llm.arrays import segment_sums
from lotbook.llm.circles import SimilarityVerifier
from lotbook.llm.corpus import TEXT_HASH, apply_keep_flags, select_texts
from lotbook.llm.corpus_counts import BLOCK_BYTES, Blocks
from lotbook.llm.joins import join_lookup_table
from lotbook.llm.weighted_minhash import (
    hash_bands,
    extract_shingles,
    compute_weighted_minhash,
)
from lotbook.sources.scratch import Scratch, checkpoint_to_parquet

# Weights are stored as float32. Allow for rounding error so that pairs exactly at the threshold still match.
ROUNDING_TOLERANCE = 1e-6

SKETCH_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int64()), "hashes": pa.binary(), "weights": pa.binary()}
)
PROFILE_SCHEMA = (
    "row LONG, doc_id LONG, text_hash LONG, size LONG, shared DOUBLE, typicality DOUBLE, digest BINARY, "
    "sketch STRUCT<buckets: ARRAY<LONG>, hashes: BINARY, weights: BINARY>"
)


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for near-duplicate detection.

    For N documents, a shingle's weight is tf * (1 + ln((N + k) / (df + k))), where k = 1 + `idf_smoothing` * N.
    Smoothing downweights boilerplate found in a significant fraction of the corpus without penalizing a document's
    text just for having duplicates. The default banding misses 1 in 20,000 pairs at the default threshold.
    `block_bytes` and `tile_shingles` limit per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    samples_per_band: int = 5
    idf_smoothing: float = 0.01
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 1 << 17


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Group documents into near-duplicate classes.

    Returns one row per document: doc_id, class_id, class_size, kept, text_hash. `class_id` is the smallest id
    in the class (nulls last), and exactly one row with that id is marked as kept.

    Two documents match if the weighted Jaccard similarity of their shingles is at least the threshold, and a class
    is a connected component of matches. Words are lowercased runs of letters and digits. A text shorter than a
    shingle is treated as one shingle. A text with no words, including null, matches only identical texts.
    """
    with Scratch(docs.sparkSession) as scratch:
        profiles = _build_profiles(docs, settings, scratch)
        nodes = scratch.table(
            profiles.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        sketches = profiles.filter("size > 0 AND digest IS NOT NULL").withColumnRenamed(
            "row", "node"
        )
        groups = _build_candidate_groups(
            join_lookup_table(sketches, nodes.select("node"), ["node"], "inner"),
            scratch,
        )
        verifier = SimilarityVerifier(
            settings.threshold - ROUNDING_TOLERANCE, settings.tile_shingles, scratch
        )
        roots = verifier.class_roots(
            groups, sketches.select("node", "shared", "sketch.hashes", "sketch.weights")
        )
        return checkpoint_to_parquet(
            _assign_duplicate_classes(profiles, nodes, roots, scratch)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one document per class from `find_near_duplicates`, preserving all input columns."""
    return apply_keep_flags(
        docs, find_near_duplicates(docs, settings).filter("class_size > 1")
    )


def _build_profiles(
    docs: DataFrame, settings: NearDedupSettings, scratch: Scratch
) -> DataFrame:
    """Build one profile per document with a unique row id. Only duplicate candidates get a shingle digest."""
    with Scratch(docs.sparkSession) as block_scratch:
        indexed_docs = select_texts(
            docs, TEXT_HASH, "monotonically_increasing_id() AS row"
        )
        blocks = Blocks.store(indexed_docs, block_scratch, settings.block_bytes)
        key_mask, num_docs = blocks.key_mask, blocks.rows

        def count_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(
                extract_shingles(batch["text"], settings.shingle_words).hashes
                & key_mask,
                return_counts=True,
            )

        def profile_batch(
            batch: pa.RecordBatch, doc_freqs: np.ndarray, _: list[int]
        ) -> pa.RecordBatch:
            return _profile_block(batch, doc_freqs, key_mask, num_docs, settings)

        return scratch.table(
            blocks.map_with_totals(count_shingles, profile_batch, PROFILE_SCHEMA)
        )


def _profile_block(
    batch: pa.RecordBatch,
    doc_freqs: np.ndarray,
    key_mask: np.uint64,
    num_docs: int,
    settings: NearDedupSettings,
) -> pa.RecordBatch:
    shingles = extract_shingles(batch["text"], settings.shingle_words)
    offsets = shingles.offsets
    sizes = np.diff(shingles.offsets)
    doc_freqs = doc_freqs[np.unique(shingles.hashes & key_mask, return_inverse=True)[1]]
    smoothing = 1 + settings.idf_smoothing * num_docs
    idf = 1 + np.log(
        (num_docs + smoothing) / (np.minimum(doc_freqs, num_docs) + smoothing)
    )
    weights = (shingles.counts * idf).astype(np.float32)
    # The weight of a document's non-unique shingles is an upper bound on its overlap with any other document.
    shared_weights = segment_sums(weights * (doc_freqs > 1), offsets)
    is_candidate = shared_weights >= (
        settings.threshold - ROUNDING_TOLERANCE
    ) * segment_sums(weights, offsets)
    digests = [None] * len(batch)
    sketches = [None] * len(batch)
    seen = set()
    for row in np.flatnonzero(is_candidate).tolist():
        doc_slice = slice(offsets[row], offsets[row + 1])
        hashes = shingles.hashes[doc_slice]
        content = (
            hashes.tobytes() + shingles.counts[doc_slice].tobytes()
            or batch["text"][row].as_buffer()
        )
        digests[row] = xxhash.xxh3_128_digest(content)
        if len(hashes) and digests[row] not in seen:
            seen.add(digests[row])
            signature = compute_weighted_minhash(
                hashes, weights[doc_slice], settings.bands * settings.samples_per_band
            )
            sketches[row] = (
                hash_bands(signature, settings.bands),
                hashes.tobytes(),
                weights[doc_slice].tobytes(),
            )
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("row", "doc_id", "text_hash")},
            "size": sizes,
            "shared": shared_weights,
            "typicality": segment_sums(np.log(doc_freqs), offsets)
            / np.maximum(sizes, 1),
            "digest": pa.array(digests, pa.binary()),
            "sketch": pa.array(sketches, SKETCH_TYPE),
        }
    )


def _build_candidate_groups(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return distinct (head, node, size) rows pairing each node with the heads of its non-singleton LSH buckets."""
    members = nodes.selectExpr(
        "explode(sketch.buckets) AS bucket", "node", "size", "typicality", "digest"
    )
    buckets = members.groupBy("bucket").agg(
        expr("max_by(node, struct(typicality, digest)) AS head"),
        expr("count(*) AS nodes"),
    )
    heads = scratch.table(buckets.filter("nodes > 1").drop("nodes"))
    pairs = join_lookup_table(
        members.select("bucket", "node", "size"),
        heads,
        ["bucket"],
        "inner",
        spread_by="node",
    )
    return scratch.table(pairs.select("head", "node", "size").distinct())


def _assign_duplicate_classes(
    profiles: DataFrame, nodes: DataFrame, roots: DataFrame, scratch: Scratch
) -> DataFrame:
    docs = profiles.select("row", "doc_id", "text_hash", "digest")
    members = join_lookup_table(
        docs.filter("digest IS NOT NULL"), nodes, ["digest"], "inner", spread_by="row"
    )
    members = join_lookup_table(members, roots, ["node"], "left", spread_by="row")
    members = scratch.table(
        members.selectExpr("row", "doc_id", "text_hash", "coalesce(root, node) AS root")
    )
    classes = members.groupBy("root").agg(
        expr("min(doc_id) AS class_id"),
        expr("count(*) AS class_size"),
        expr("min_by(row, struct(doc_id IS NULL, doc_id, text_hash, row)) AS keeper"),
    )
    assigned = join_lookup_table(
        members, scratch.table(classes), ["root"], "inner", spread_by="row"
    )
    singletons = docs.filter("digest IS NULL").selectExpr(
        "doc_id", "doc_id AS class_id", "1L", "true", "text_hash"
    )
    return assigned.selectExpr(
        "doc_id", "class_id", "class_size", "row = keeper AS kept", "text_hash"
    ).union(singletons)
