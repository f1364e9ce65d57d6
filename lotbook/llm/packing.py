"""Pack documents into training sequences of multiple context lengths.

Each document is assigned to the smallest tier (context length) that fits it. Longer documents are first split into
full windows of the largest tier plus a remainder. Tiers are packed from largest to smallest using best-fit
decreasing, and gaps are filled with documents from shorter tiers, splitting the last one to fit. Sequences of the
same tier and similar attention cost are then batched into steps of equal token count and balanced across the
data-parallel ranks.

Each task streams its own partition and packs one bounded pool at a time, so token ids are never shuffled.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lotbook.llm.arrays import to_binary_column, lengths_to_offsets
from lotbook.llm.corpus import CHUNK_BYTES, chunk_batches, select_texts
from lotbook.llm.tokens import SharedTokenizer

NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step",
    "rank",
)
PIECE_SCHEMA = ", ".join(
    [*(f"{name} LONG" for name in NUMERIC_COLUMNS), "token_ids BINARY"]
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    `step_tokens` is the token count of one step across all `ranks`. Each task packs `pool_tokens` at a time.
    """

    tiers: tuple[int, ...] = (128, 512, 2048)
    ranks: int = 8
    step_tokens: int = 1 << 16
    pool_tokens: int = 1 << 21

    def __post_init__(self):
        if not self.tiers or any(
            size < 1 or self.step_tokens % (size * self.ranks) for size in self.tiers
        ):
            raise ValueError(
                "step_tokens must give each rank a whole number of sequences of every tier"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per document piece.

    `end_id` is appended to each document, and every token belongs to exactly one piece.

    Columns: doc_id; start, length and doc_tokens (the piece's position in its document); sequence_id and offset
    (its position in its sequence); the sequence's tier, step and rank; token_ids (little-endian uint32).

    Every sequence is exactly as long as its tier, except at most one per task, which is shorter than the smallest
    tier. Every step is full, except at most one per task and tier. Sequence and step ids are unique but not
    consecutive. An empty or null text produces only `end_id`. Input rows are not deduplicated.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batcher, pool, buffered_tokens = None, [], 0
        for batch in chunk_batches(batches, min(CHUNK_BYTES, settings.pool_tokens)):
            batcher = batcher or _StepBatcher(settings, batch["partition"][0].as_py())
            ids, offsets = tokenizer.encode(batch["text"])
            documents = zip(batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]))
            pool += [
                Piece(doc_id, 0, len(tokens), tokens.copy())
                for doc_id, tokens in documents
            ]
            buffered_tokens += len(ids)
            if buffered_tokens >= settings.pool_tokens:
                (sequences, pool), buffered_tokens = pack_tiers(pool, settings.tiers), 0
                yield from batcher.add(sequences)
        sequences, remainder = pack_tiers(pool, settings.tiers)
        if remainder:
            sequences[min(settings.tiers)].append(remainder)
        if batcher:
            yield from batcher.add(sequences, is_last=True)

    # Sort so that task retries build the same sequences. Sorting by hash also mixes adjacent documents.
    ordered = select_texts(
        docs, "spark_partition_id() AS partition"
    ).sortWithinPartitions(xxhash64("doc_id", "text"))
    return ordered.mapInArrow(pack_partition, PIECE_SCHEMA)


@dataclass
class Piece:
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def part(self, start: int, stop: int | None = None) -> "Piece":
        return Piece(
            self.doc_id, self.start + start, self.doc_tokens, self.ids[start:stop]
        )


Window = list[Piece]


def pack_tiers(
    pieces: list[Piece], tiers: Iterable[int]
) -> tuple[dict[int, list[Window]], list[Piece]]:
    """Return full windows by tier, plus the remaining pieces that cannot fill a window of the smallest tier."""
    packed = {}
    for size, next_size in itertools.pairwise([*sorted(set(tiers), reverse=True), 0]):
        pieces = sorted(
            (
                piece.part(i, i + size)
                for piece in pieces
                for i in range(0, len(piece), size)
            ),
            key=len,
        )
        cutoff = bisect.bisect_right(pieces, next_size, key=len)
        packed[size], pieces = _fill_gaps(
            _pack_best_fit_decreasing(pieces[cutoff:], size), pieces[:cutoff], size
        )
    return packed, pieces


def attention_cost(window: Window) -> int:
    """Estimate attention cost as the sum of squared piece lengths, since tokens attend only within their piece."""
    return sum(len(piece) ** 2 for piece in window)


def _pack_best_fit_decreasing(sorted_pieces: list[Piece], size: int) -> list[Window]:
    """Bin-pack pieces using best-fit decreasing and return the windows, fullest first.

    `sorted_pieces` must be in ascending order of length.
    """
    windows, capacities = [], []
    for piece in reversed(sorted_pieces):
        best_fit = bisect.bisect_left(capacities, (len(piece),))
        if best_fit == len(capacities):
            capacities.append((size, len(windows)))
            windows.append([])
        free_space, window_index = capacities.pop(best_fit)
        windows[window_index].append(piece)
        bisect.insort(capacities, (free_space - len(piece), window_index))
    return [windows[window_index] for _, window_index in capacities]


def _fill_gaps(
    windows: list[Window], fillers: list[Piece], size: int
) -> tuple[list[Window], list[Piece]]:
    """Fill each window to `size` and return the full windows and the remaining pieces.

    When the fillers run out, the emptiest window is unpacked and its pieces become fillers.
    """
    for num_filled, window in enumerate(windows):
        free_space = size - sum(map(len, window))
        while free_space:
            if not fillers:
                fillers = sorted(windows.pop(), key=len)
                if len(windows) == num_filled:
                    return windows, fillers
            filler = fillers.pop(
                max(bisect.bisect_right(fillers, free_space, key=len) - 1, 0)
            )
            if len(filler) > free_space:
                bisect.insort(fillers, filler.part(free_space), key=len)
            window.append(filler.part(0, free_space))
            free_space -= len(window[-1])
    return windows, fillers


class _StepBatcher:
    """Batches one task's sequences into steps. Sequences that do not fill a step are buffered for the next pool."""

    def __init__(self, settings: PackingSettings, partition: int):
        self._settings = settings
        self._waiting: dict[int, list[Window]] = {size: [] for size in settings.tiers}
        self._step_numbers = itertools.count(partition << 32)
        self._sequence_ids = itertools.count(partition << 32)

    def add(
        self, sequences: dict[int, list[Window]], is_last: bool = False
    ) -> Iterator[pa.RecordBatch]:
        rows, ids = [], []
        for size, windows in sequences.items():
            per_step = self._settings.step_tokens // size
            windows = self._waiting[size] + windows
            cutoff = len(windows) if is_last else len(windows) - len(windows) % per_step
            self._waiting[size] = windows[cutoff:]
            for step_windows in itertools.batched(
                sorted(windows[:cutoff], key=attention_cost, reverse=True), per_step
            ):
                for row, piece in self._deal(step_windows, size):
                    rows.append(row)
                    ids.append(piece.ids)
        if rows:
            columns = {
                name: pa.array(column, pa.int64())
                for name, column in zip(NUMERIC_COLUMNS, zip(*rows))
            }
            token_ids = to_binary_column(
                np.concatenate(ids, dtype="<u4"),
                lengths_to_offsets(columns["length"].to_numpy()),
            )
            yield pa.record_batch({**columns, "token_ids": token_ids})

    def _deal(
        self, sorted_windows: Iterable[Window], size: int
    ) -> Iterator[tuple[tuple, Piece]]:
        """Assign a step's cost-sorted sequences to ranks in zigzag order to balance attention cost."""
        step = next(self._step_numbers)
        ranks = range(self._settings.ranks)
        for window, rank in zip(
            sorted_windows, itertools.cycle([*ranks, *reversed(ranks)])
        ):
            sequence_id, offset = next(self._sequence_ids), 0
            for piece in window:
                placement = (sequence_id, offset, size, step, rank)
                yield (
                    piece.doc_id,
                    piece.start,
                    len(piece),
                    piece.doc_tokens,
                    *placement,
                ), piece
                offset += len(piece)
