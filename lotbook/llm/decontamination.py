"""Detect benchmark contamination in training texts using spaced seeds.

A seed is the hash of the words selected by a mask such as '1101111', where 0 marks an ignored position, so a
substitution there does not change the hash. Training seeds are joined with benchmark seeds, and each hit is
verified by comparing the surrounding words. The masks are validated to be lossless: wherever the allowed
substitutions fall in a window, at least one mask placement avoids them all.

The benchmark is the broadcast side of the join, so the corpus is scanned without a shuffle. A benchmark larger
than `part_bytes` is split into partitions of about that size, with one corpus scan per partition.
"""

import functools
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from lotbook.llm.arrays import GOLDEN, lengths_to_offsets, concat_ranges, chunk_segments
from lotbook.llm.corpus import (
    DOC_ID,
    DOC_KEY_COLUMNS,
    TEXT,
    TEXT_HASH,
    apply_keep_flags,
    filter_by_text,
    chunk_batches,
    select_texts,
)
from lotbook.llm.joins import join_lookup_table
from lotbook.llm.words import WordHashes, hash_normalized_words
from lotbook.sources.scratch import checkpoint_to_parquet

HIT_BATCH_SIZE = 1 << 14
OVERLAP_SCHEMA = (
    "doc_id LONG, text_hash LONG, item_id LONG, first_word LONG, last_word LONG"
)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedSettings:
    """Settings for spaced-seed matching.

    An overlap is `window` consecutive words that match between a text and a benchmark item, with at most
    `substitutions` mismatches. An item shorter than the window must match exactly and in full. An item shorter
    than every mask is never reported, since so few words are not evidence of contamination.
    """

    masks: tuple[str, ...] = ("1101111", "110100111")
    window: int = 13
    substitutions: int = 2
    part_bytes: int = 16 << 20

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Find the passages that documents share with the benchmark's (item_id, text) rows.

    Returns one row per passage and item: doc_id, text_hash, item_id, first_word, last_word. Words are lowercased
    runs of letters and digits, indexed from 0 within the document. Null texts on either side have no words.
    """
    return _scan_benchmark_partitions(
        docs, _partition_benchmark(benchmark, settings), settings
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per document: doc_id, contaminated, n_items (distinct item ids), longest_overlap (in words)."""
    overlaps = find_benchmark_overlaps(docs, benchmark, settings)
    overlap_stats = overlaps.groupBy(*DOC_KEY_COLUMNS).agg(
        expr("count(DISTINCT struct(item_id)) AS items"),
        expr("max(last_word - first_word + 1) AS longest"),
    )
    return join_lookup_table(
        docs.selectExpr(DOC_ID, TEXT_HASH),
        checkpoint_to_parquet(overlap_stats),
        DOC_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS n_items",
        "coalesce(longest, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    first_partition, *other_partitions = _partition_benchmark(benchmark, settings)
    if other_partitions:
        docs = apply_keep_flags(
            docs,
            _scan_benchmark_partitions(docs, other_partitions, settings).withColumn(
                "kept", lit(False)
            ),
        )
    items = _SharedItems(first_partition, settings)
    return filter_by_text(
        docs, lambda texts: ~np.isin(np.arange(len(texts)), items.overlaps(texts)[0])
    )


def _partition_benchmark(
    benchmark: DataFrame, settings: SeedSettings
) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", f"{TEXT} AS text"
    )
    num_partitions = math.ceil(
        (items.selectExpr("sum(octet_length(text) + 8)").first()[0] or 1)
        / settings.part_bytes
    )
    return [
        items.filter(pmod(xxhash64("item_id", "text"), num_partitions) == i).distinct()
        for i in range(num_partitions)
    ]


def _scan_benchmark_partitions(
    docs: DataFrame, partitions: list[DataFrame], settings: SeedSettings
) -> DataFrame:
    return functools.reduce(
        DataFrame.union,
        [
            checkpoint_to_parquet(_scan(docs, _SharedItems(partition, settings)))
            for partition in partitions
        ],
    )


def _scan(docs: DataFrame, items: "_SharedItems") -> DataFrame:
    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            text_idx, overlap_columns = items.overlaps(batch["text"])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in DOC_KEY_COLUMNS},
                    **overlap_columns,
                }
            )

    return select_texts(docs, TEXT_HASH).mapInArrow(scan_batches, OVERLAP_SCHEMA)


class _SharedItems:
    """A broadcast benchmark partition, indexed lazily once per Python worker."""

    def __init__(self, items: DataFrame, settings: SeedSettings):
        self._shared = items.sparkSession.sparkContext.broadcast(
            {"items": items.toArrow()}
        )
        self._settings = settings

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Return the text index of each overlap, and a dict of its item_id, first_word and last_word columns."""
        cache = self._shared.value
        if "index" not in cache:
            cache["index"] = _SeedIndex(
                cache["items"]["text"].combine_chunks(), self._settings
            )
        text_idx, item_idx, first_word, last_word = (
            cache["index"].overlaps(hash_normalized_words(texts)).T
        )
        item_ids = cache["items"]["item_id"].take(item_idx).combine_chunks()
        return text_idx, {
            "item_id": item_ids,
            "first_word": first_word,
            "last_word": last_word,
        }


class _SeedIndex:
    """Sorted benchmark seeds for each mask, with a bitmap prefilter that rejects most non-matching seeds."""

    def __init__(self, texts: pa.Array, settings: SeedSettings):
        self._settings = settings
        self._items = hash_normalized_words(texts)
        self._shift = 64 - min(max((32 * len(self._items.hashes)).bit_length(), 20), 26)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._tables = []
        remaining_words = np.repeat(
            self._items.offsets[1:], self._items.counts
        ) - np.arange(len(self._items.hashes))
        for mask in settings.masks:
            positions = np.flatnonzero(remaining_words >= len(mask)).astype(np.int32)
            seeds = _hash_spaced_seeds(self._items.hashes, mask)[positions]
            order = np.argsort(seeds)
            self._present[seeds >> self._shift] = True
            self._tables.append((mask, seeds[order], positions[order]))

    def overlaps(self, words: WordHashes) -> np.ndarray:
        """Return the overlapping spans as rows of (text index, item index, first word, last word)."""
        spans = [np.zeros((0, 4), np.int64)]
        for mask, item_seeds, item_positions in self._tables:
            seeds = _hash_spaced_seeds(words.hashes, mask)
            positions = np.flatnonzero(
                self._present.take((seeds >> self._shift).view(np.int64))
            )
            starts = np.searchsorted(item_seeds, seeds[positions])
            hit_counts = np.searchsorted(item_seeds, seeds[positions], "right") - starts
            for chunk in itertools.starmap(
                slice, chunk_segments(lengths_to_offsets(hit_counts), HIT_BATCH_SIZE)
            ):
                pairs = (
                    np.repeat(positions[chunk], hit_counts[chunk]),
                    item_positions[concat_ranges(starts[chunk], hit_counts[chunk])],
                )
                spans.append(_merge_spans(self._verified(words, *pairs)))
        return _merge_spans(np.concatenate(spans))

    def _verified(
        self, words: WordHashes, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Keep hits that lie in a window within the substitution limit, and return each hit's span over such windows."""
        items, window = self._items, self._settings.window
        text_idx = np.searchsorted(words.offsets, text_pos, "right") - 1
        item_idx = np.searchsorted(items.offsets, item_pos, "right") - 1
        deltas = np.arange(1 - window, window)
        left_extent = np.minimum(
            text_pos - words.offsets[text_idx], item_pos - items.offsets[item_idx]
        )
        right_extent = np.minimum(
            words.offsets[text_idx + 1] - text_pos,
            items.offsets[item_idx + 1] - item_pos,
        )
        in_bounds = (-left_extent[:, None] <= deltas) & (deltas < right_extent[:, None])
        text_words = words.hashes.take(text_pos[:, None] + deltas, mode="clip")
        matches = in_bounds & (
            text_words == items.hashes.take(item_pos[:, None] + deltas, mode="clip")
        )
        item_lengths = items.offsets[item_idx + 1] - items.offsets[item_idx]
        covered = (
            matches
            & ((item_lengths < window) & (matches.sum(axis=1) == item_lengths))[:, None]
        )
        for start in range(window):
            cols = slice(start, start + window)
            is_valid = in_bounds[:, cols].all(axis=1) & (
                matches[:, cols].sum(axis=1) >= window - self._settings.substitutions
            )
            covered[:, cols] |= matches[:, cols] & is_valid[:, None]
        word_idx = text_pos - words.offsets[text_idx]
        first = word_idx + deltas[covered.argmax(axis=1)]
        last = word_idx - deltas[covered[:, ::-1].argmax(axis=1)]
        return np.column_stack([text_idx, item_idx, first, last])[covered.any(axis=1)]


def _hash_spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    seeds = np.zeros(max(len(hashes) - len(mask) + 1, 0), np.uint64)
    for pos in _mask_positions(mask):
        seeds *= GOLDEN
        seeds += hashes[pos : pos + len(seeds)]
    return seeds


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each (text, item) pair."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort(spans.T[::-1])]
    pair_ids = np.cumsum(
        np.append(False, (spans[1:, :2] != spans[:-1, :2]).any(axis=1))
    )
    first, last = spans[:, 2:].T + pair_ids * (spans[:, 3].max() + 2)
    starts = np.flatnonzero(
        np.append(True, first[1:] > np.maximum.accumulate(last)[:-1] + 1)
    )
    return np.column_stack(
        [spans[starts, :3], np.maximum.reduceat(spans[:, 3], starts)]
    )
