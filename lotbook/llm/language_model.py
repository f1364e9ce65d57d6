"""Score texts with an n-gram language model represented as a weighted backoff automaton.

States are the histories seen in training. An arc consumes a word and carries its smoothed log probability. A
state with no arc for the next word backs off to the next shorter history through a failure arc, weighted by the
probability mass reserved for unseen words. Counts c are smoothed by interpolation:

    P(word)           = (c(word) + 0.5) / (N + 0.5 * (V + 1))         for N training tokens, V of them distinct
    P(word | history) = (c(history, word) + m * P(word | shorter history)) / (c(history) + m)

The pseudocount m = strength * c(history) ** 0.75 grows like a history's number of distinct continuations
under Heaps' law.

The model contains every training n-gram, so it grows with the corpus and is never collected on a single node.
Each block of documents fetches the counts of its own n-grams, which cover all the states and arcs reachable
from its texts, and traverses that part of the automaton.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm.arrays import GOLDEN, mix64, run_starts, segment_sums
from lotbook.llm.corpus import select_texts
from lotbook.llm.corpus_counts import BLOCK_BYTES, Blocks
from lotbook.llm.words import WHITESPACE_TABLE, hash_ascii_words
from lotbook.sources.scratch import Scratch, checkpoint_to_parquet

END_TOKEN = np.uint64(0x5EED << 48)
HEAPS_EXPONENT = 0.75
LANE_TOKENS = 128
NGRAM_BATCH_SIZE = 1 << 16

# The low four bits of a key store the n-gram length and, during counting, a training-set flag.
MAX_NGRAM_ORDER = 7
HASH_MASK = ~np.uint64(15)

SCORE_SCHEMA = "doc_id LONG, held_out BOOLEAN, n_tokens LONG, n_known LONG, train_tokens LONG, unigram_score DOUBLE, score DOUBLE"


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    order: int = 3,
    strength: float = 10.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where the SQL condition `held_out` is false or null, then score all rows.

    Returns one row per document: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    unigram_score and score (log10 probabilities under the unigram and full models), and perplexity.
    To score one corpus with a model trained on another, union them and hold out the corpus to be scored.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended. An empty or null
    text has only the end token. Duplicate rows are counted every time they occur. With no training rows,
    every score is 0. Words are identified by 60-bit hashes; `Blocks.key_mask` sets the hash width for longer n-grams.
    """
    if not 2 <= order <= MAX_NGRAM_ORDER:
        raise ValueError(f"order must be from 2 to {MAX_NGRAM_ORDER}")
    with Scratch(docs.sparkSession) as scratch:
        blocks = Blocks.store(
            select_texts(docs, f"coalesce({held_out}, false) AS held_out"),
            scratch,
            block_bytes,
        )
        mask = blocks.key_mask

        def count_ngrams(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return _Tokens(rows, order, mask).training_counts()

        def score_rows(
            rows: pa.RecordBatch, counts: np.ndarray, corpus_stats: list[int]
        ) -> pa.RecordBatch:
            return _score_block(
                rows, _Tokens(rows, order, mask), counts, *corpus_stats, strength
            )

        scores = checkpoint_to_parquet(
            blocks.map_with_totals(
                count_ngrams, score_rows, SCORE_SCHEMA, _count_tokens_and_vocabulary
            )
        )
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


class _Tokens:
    """A block's tokens as a flat array. An end token is prepended so every document has one as its initial history."""

    def __init__(self, rows: pa.RecordBatch, order: int, mask: np.uint64):
        words = hash_ascii_words(rows["text"], WHITESPACE_TABLE)
        self.hashes = np.insert(words.hashes, words.offsets, END_TOKEN)
        self.ends = words.offsets + np.arange(len(words.offsets))
        self.order, self._mask = order, mask
        is_training = ~rows["held_out"].to_numpy(zero_copy_only=False)
        self._trains = np.append(False, np.repeat(is_training, np.diff(self.ends)))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield a mask of valid end positions and the keys of the n-grams ending there.

        An n-gram is valid if it does not cross a document boundary. Its key is derived from the keys of its
        history and last word. If two histories collide, they become a single state with one arc per word,
        so the automaton stays deterministic.
        """
        is_valid = np.ones(len(self.hashes), bool)
        keys = unigram_keys = self.hashes & HASH_MASK | np.uint64(1 << 1)
        yield is_valid, unigram_keys
        for length in range(2, self.order + 1):
            is_valid = np.append(False, is_valid[:-1])
            if length > 2:
                is_valid[self.ends[:-1] + 1] = False
            keys = mix64(
                np.roll(keys, 1) * GOLDEN + unigram_keys
            ) & self._mask | np.uint64(length << 1)
            yield is_valid, keys[is_valid]

    def training_counts(self) -> tuple[np.ndarray, np.ndarray]:
        flagged_keys = np.concatenate(
            [keys | self._trains[is_valid] for is_valid, keys in self.ngrams()]
        )
        flagged_keys.sort()
        is_training = (flagged_keys & 1).astype(np.int32)
        flagged_keys &= ~np.uint64(1)
        starts = run_starts(flagged_keys)
        return flagged_keys[starts], np.add.reduceat(
            is_training, starts, dtype=np.int32
        )


class _Automaton:
    """The part of the model reachable from a block. Each n-gram's index identifies a state and its incoming arc."""

    def __init__(
        self,
        tokens: _Tokens,
        counts: np.ndarray,
        train_tokens: int,
        vocabulary: int,
        strength: float,
    ):
        self._root = len(counts)
        self._context = tokens.order - 1
        self.weight = (counts + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))
        self._counts, self._strength = counts, strength
        self._arc_index = pd.Index(self._connect(_ngram_states(tokens)))
        np.log10(self.weight, out=self.weight)

    def _connect(self, states_by_length: list[np.ndarray]) -> np.ndarray:
        """Build the arcs and their probabilities in order of increasing n-gram length, and return the arc keys."""
        self.labels = states_by_length[0]
        source, self._failure = (
            np.full(self._root, self._root, np.int32) for _ in range(2)
        )
        label, self._target = (np.arange(self._root, dtype=np.int32) for _ in range(2))
        for lower_order_states, states in itertools.pairwise(states_by_length):
            for offset in range(0, len(states), NGRAM_BATCH_SIZE):
                ends = offset + np.flatnonzero(
                    states[offset : offset + NGRAM_BATCH_SIZE] >= 0
                )
                ngram = states[ends]
                history = lower_order_states[ends - 1]
                suffix = lower_order_states[ends]
                source[ngram], label[ngram], self._failure[ngram] = (
                    history,
                    self.labels[ends],
                    suffix,
                )
                pseudocount, total = self._reserve_and_total(history)
                self.weight[ngram] = (
                    self._counts[ngram] + pseudocount * self.weight[suffix]
                ) / total
                if (
                    states is states_by_length[-1]
                ):  # Highest-order n-grams are never used as histories.
                    self._target[ngram] = suffix
        start_state = self.labels[0]
        self._target[label == start_state] = start_state
        # The root has an arc for every word; other states only have arcs for continuations seen in training.
        self._arcs = np.flatnonzero((self._counts > 0) | (source == self._root)).astype(
            np.int32
        )
        return _arc_keys(source[self._arcs], label[self._arcs])

    def _reserve_and_total(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        history_counts = self._counts[states]
        pseudocount = self._strength * np.maximum(history_counts, 1) ** HEAPS_EXPONENT
        return pseudocount, history_counts + pseudocount

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token after the first.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the previous
        `order - 1` tokens, so each lane starts at the root that many tokens early to reach the correct state.
        """
        lane_starts = np.arange(1, len(self.labels), LANE_TOKENS)
        states = np.full(len(lane_starts), self._root, np.int32)
        steps = range(-self._context, min(LANE_TOKENS, len(self.labels)))
        weights = [
            self._read(states, self.labels.take(lane_starts + step, mode="clip"))
            for step in steps
        ]
        return np.column_stack(weights[self._context :]).ravel()[: len(self.labels) - 1]

    def _read(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each lane's state in place by its label, following failure arcs as needed, and return path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_idx = self._arc_index.get_indexer(
                _arc_keys(states[pending], labels[pending])
            )
            matched = pending[arc_idx >= 0]
            arcs = self._arcs[arc_idx[arc_idx >= 0]]
            pending = pending[arc_idx < 0]
            weights[matched] += self.weight[arcs]
            states[matched] = self._target[arcs]
            weights[pending] += np.log10(
                np.divide(*self._reserve_and_total(states[pending]))
            )
            states[pending] = self._failure[states[pending]]
        return weights


def _ngram_states(tokens: _Tokens) -> list[np.ndarray]:
    """For each length and end position, return the n-gram's index in the block's sorted keys, or -1 if invalid."""
    states_by_length = [
        np.full(len(tokens.hashes), -1, np.int32) for _ in range(tokens.order)
    ]
    unique_keys = []
    for states, (is_valid, keys) in zip(states_by_length, tokens.ngrams()):
        keys, states[is_valid] = np.unique(keys, return_inverse=True)
        unique_keys.append(keys)
    lengths = (
        np.sort(np.concatenate(unique_keys)).astype(np.uint8) >> 1 & MAX_NGRAM_ORDER
    )
    for length, states in enumerate(states_by_length, 1):
        states[:] = np.append(np.flatnonzero(lengths == length), -1)[states]
    return states_by_length


def _arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    keys = np.column_stack([labels, states]).view(np.uint64).ravel()
    keys *= GOLDEN
    return keys


def _count_tokens_and_vocabulary(keys: np.ndarray, counts: np.ndarray) -> list[int]:
    unigram_counts = counts[keys & ~HASH_MASK == 1 << 1]
    return [int(unigram_counts.sum()), int(np.count_nonzero(unigram_counts))]


def _score_block(
    rows: pa.RecordBatch,
    tokens: _Tokens,
    counts: np.ndarray,
    train_tokens: int,
    vocabulary: int,
    strength: float,
) -> pa.RecordBatch:
    automaton = _Automaton(tokens, counts, train_tokens, vocabulary, strength)
    token_ids = automaton.labels[1:]
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(tokens.ends),
            "n_known": segment_sums(counts[token_ids] > 0, tokens.ends),
            "train_tokens": np.full(len(rows), train_tokens),
            "unigram_score": segment_sums(automaton.weight[token_ids], tokens.ends),
            "score": segment_sums(automaton.traverse(), tokens.ends),
        }
    )
