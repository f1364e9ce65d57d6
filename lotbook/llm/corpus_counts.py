"""Count hashed keys across a corpus and join the totals back to the documents that contain them.

With one row per n-gram, aggregating and joining back would shuffle many times the size of the corpus. Instead,
documents are stored in blocks. Each block sends its distinct keys, sorted and compressed, to range-partitioned
shards, and each shard responds with the totals in the same order, so keys and texts are each shuffled once.
Keys are hashed and deduplicated per block, so frequent keys do not skew the shards.

With more than `fan_out` blocks, requests are tree-aggregated through relays that each merge those of `fan_out`
senders. Every task still handles about one block's worth of keys, and messages do not shrink as the corpus grows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from lotbook.llm.arrays import lengths_to_offsets
from lotbook.llm.corpus import chunk_batches, release_memory
from lotbook.sources.scratch import Scratch

BLOCK_BYTES = 8 << 20
BYTES_PER_WORD = 6
GUARD_BITS = 16
MIN_KEY_BITS = 40
HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
REQUEST_SCHEMA = "sender LONG, shard LONG, keys BINARY, counts BINARY"
RESPONSE_SCHEMA = "sender LONG, shard LONG, totals BINARY, tallies ARRAY<LONG>"

# Maps a block to its distinct keys in ascending order and the count for each.
CountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Maps keys and their totals to a few summary statistics, which must be additive over disjoint sets of keys.
SummaryFn = Callable[[np.ndarray, np.ndarray], list[int]]
# Maps a block, the totals of its keys and the global summary statistics to the block's output.
FinaliseFn = Callable[[pa.RecordBatch, np.ndarray, list[int]], pa.RecordBatch]


@dataclass(frozen=True)
class Blocks:
    """Rows with a `text` column, materialised as `count` compressed blocks so that task retries see the same data."""

    table: DataFrame
    count: int
    rows: int
    size: int

    @classmethod
    def store(
        cls, docs: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        def serialise_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            for block in chunk_batches(batches, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write(block)
                sizes = {"rows": [len(block)], "size": [block.nbytes]}
                yield pa.record_batch(
                    {**sizes, "content": [sink.getvalue().to_pybytes()]}
                )

        serialised = docs.mapInArrow(
            serialise_blocks, "rows LONG, size LONG, content BINARY"
        )
        table = scratch.table(
            serialised.withColumn("block", monotonically_increasing_id())
        )
        return cls(
            table,
            *table.selectExpr(
                "count(*)", "coalesce(sum(rows), 0)", "coalesce(sum(size), 0)"
            ).first(),
        )

    @property
    def key_mask(self) -> np.uint64:
        """Bit mask that keeps enough leading hash bits for only about 1 in 2 ** 16 n-grams in this corpus to collide."""
        key_bits = min(
            max((self.size // BYTES_PER_WORD).bit_length() + GUARD_BITS, MIN_KEY_BITS),
            60,
        )
        return np.uint64((1 << 64) - (1 << (64 - key_bits)))

    def map_with_totals(
        self,
        count_fn: CountFn,
        finalise_fn: FinaliseFn,
        schema: str,
        summary_fn: SummaryFn = lambda *_: [],
        fan_out: int = 1024,
    ) -> DataFrame:
        """Apply `finalise_fn` to each block together with the corpus-wide totals of its keys."""
        shard_bits = max(self.count - 1, 1).bit_length()
        num_levels = math.ceil(shard_bits / math.log2(fan_out))
        step = math.ceil(shard_bits / num_levels)

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(batch["block"], batch["content"]):
                    yield _build_requests(
                        block_id.as_py(),
                        *count_fn(_deserialise_batch(content)),
                        shard=0,
                        depth=0,
                        step=step,
                    )

        def finalise_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            release_memory()
            return pa.table(
                finalise_fn(
                    _deserialise_batch(block["content"][0]),
                    *_merge_responses(responses),
                )
            )

        blocks = self.table.select("block", "content")
        responses = _aggregate_requests(
            blocks.mapInArrow(emit_requests, REQUEST_SCHEMA),
            self.count,
            summary_fn,
            step,
            step,
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("sender"))
            .applyInArrow(finalise_block, schema)
        )


def _aggregate_requests(
    requests: DataFrame, num_senders: int, summary_fn: SummaryFn, depth: int, step: int
) -> DataFrame:
    """Return the totals of each request's keys across all senders. Requests are sharded by `depth` leading key bits."""

    def aggregate_shard(request_group: pa.Table) -> pa.Table:
        merged = _MergedRequests(request_group)
        return merged.answers(merged.counts, summary_fn(merged.keys, merged.counts))

    def forward_requests(request_group: pa.Table) -> pa.Table:
        merged = _MergedRequests(request_group)
        relay = request_group["relay"][0].as_py()
        shard = request_group["shard"][0].as_py()
        return pa.table(
            _build_requests(relay, merged.keys, merged.counts, shard, depth, step)
        )

    def route_responses(request_group: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(request_group).answers(*_merge_responses(responses))

    num_relays = math.ceil(num_senders / (1 << step))
    if num_relays <= 1:
        return requests.groupBy("shard").applyInArrow(aggregate_shard, RESPONSE_SCHEMA)
    grouped_requests = requests.withColumn(
        "relay", pmod(xxhash64("sender"), num_relays)
    ).groupBy("relay", "shard")
    relay_responses = _aggregate_requests(
        grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
        num_relays,
        summary_fn,
        depth + step,
        step,
    )
    grouped_responses = relay_responses.withColumn(
        "parent", shiftright("shard", step)
    ).groupBy("sender", "parent")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        route_responses, RESPONSE_SCHEMA
    )


class _MergedRequests:
    """The requests received by one shard or relay, merged into distinct `keys` and summed `counts`."""

    def __init__(self, requests: pa.Table):
        self._addresses = {name: requests[name] for name in ("sender", "shard")}
        keys = [
            _delta_decode_keys(_decompress_ints(compressed))
            for compressed in requests["keys"]
        ]
        self._offsets = lengths_to_offsets([len(part) for part in keys])
        self.keys, self._place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate(
            [_decompress_ints(compressed) for compressed in requests["counts"]],
            dtype=np.float64,
        )
        self.counts = np.bincount(self._place, counts).astype(np.int64)

    def answers(self, totals: np.ndarray, summary_stats: list[int]) -> pa.Table:
        request_totals = [
            _compress_ints(totals[indices])
            for indices in np.split(self._place, self._offsets[1:-1])
        ]
        repeated_stats = pa.array(
            [summary_stats] * len(request_totals), pa.list_(pa.int64())
        )
        return pa.table(
            {**self._addresses, "totals": request_totals, "tallies": repeated_stats}
        )


def _build_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, shard: int, depth: int, step: int
) -> pa.RecordBatch:
    """Build one request per child shard, including empty ones so the sender receives every shard's summary statistics."""
    child_shards = np.arange(shard << step, (shard + 1) << step)
    split_points = np.searchsorted(
        keys, child_shards[1:].astype(np.uint64) << (64 - depth - step)
    )
    return pa.record_batch(
        {
            "sender": np.full(len(child_shards), sender),
            "shard": child_shards,
            "keys": [
                _compress_ints(_delta_encode_keys(part))
                for part in np.split(keys, split_points)
            ],
            "counts": [_compress_ints(part) for part in np.split(counts, split_points)],
        }
    )


def _merge_responses(responses: pa.Table) -> tuple[np.ndarray, list[int]]:
    responses = responses.sort_by("shard")
    totals = np.concatenate(
        [_decompress_ints(compressed) for compressed in responses["totals"]]
    ).astype(np.int64)
    return totals, [
        sum(shard_values) for shard_values in zip(*responses["tallies"].to_pylist())
    ]


def _deserialise_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _delta_encode_keys(keys: np.ndarray) -> np.ndarray:
    """Delta-encode the upper 32 bits of sorted keys, leaving the lower 32 bits unchanged."""
    deltas = keys.copy()
    deltas[1:] -= keys[:-1] & HIGH_32_MASK
    return deltas


def _delta_decode_keys(deltas: np.ndarray) -> np.ndarray:
    deltas = deltas.astype(np.uint64, copy=False)
    return np.cumsum(deltas & HIGH_32_MASK) | deltas & ~HIGH_32_MASK


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, since each byte position has its own distribution."""
    downcast = values.astype(
        np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    parts = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([downcast.itemsize]), *parts, compressor.flush()])


def _decompress_ints(compressed: pa.Scalar) -> np.ndarray:
    buffer = compressed.as_buffer()
    planes = np.frombuffer(zstandard.decompress(buffer[1:]), np.uint8).reshape(
        buffer[0], -1
    )
    return np.column_stack(tuple(planes)).ravel().view(f"<u{buffer[0]}")
