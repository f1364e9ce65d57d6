"""Arithmetic coding of a block of token ids using an adaptive mixture of three context models.

The probability of the next id is a weighted sum of its frequency so far (order 0), a prediction from the previous
id (order 1) and a prediction from the previous two ids (order 2). Mixing weights are learned for each combination
of prediction confidences. All state is reset for each block, so blocks decode independently.

A block is split into lanes of consecutive ids. Each lane has its own range coder and all lanes share the model, so
each step codes the next id of every lane with a few vectorized operations. All arithmetic is exact.
"""

import numpy as np

from lotbook.llm.arrays import lengths_to_offsets

LANE_IDS = 512
MIX_BITS = 8
FREQUENCY_BITS = 20
TOTAL_BITS = MIX_BITS + FREQUENCY_BITS
LARGEST_ALPHABET = 1 << (FREQUENCY_BITS - 1)
CONTEXT_BITS = 18
MAX_CONFIDENCE = 3

# Each coder uses 63 bits of state, leaving one bit for the carry, and renormalizes 32 bits at a time.
WORD_BITS = 32
KEPT_BITS = 31
FULL_RANGE = 1 << (WORD_BITS + KEPT_BITS)


def encode_ids(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode a non-empty array of ids, each less than `alphabet_size`.

    The output contains each lane's length in 32-bit words, followed by the words of each lane.
    """
    num_lanes, num_steps = _lane_shape(len(ids))
    model = _MixtureModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, FULL_RANGE, np.uint64)
    word_lanes, words = [], []
    for symbols in (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T
    ):
        symbols = symbols.astype(np.int32)
        start, width = model.interval(symbols)
        range_size >>= TOTAL_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << KEPT_BITS)
        renorm_low = low[renorm_lanes]
        word_lanes.append(renorm_lanes.astype(np.min_scalar_type(num_lanes)))
        words.append(renorm_low >> KEPT_BITS)
        low[renorm_lanes] = (renorm_low & (1 << KEPT_BITS) - 1) << WORD_BITS
        range_size[renorm_lanes] <<= WORD_BITS
        model.learn(symbols)
    word_lanes = np.concatenate(
        [*word_lanes, *[np.arange(num_lanes, dtype=word_lanes[0].dtype)] * 2]
    )
    words = np.concatenate(
        [*words, low >> KEPT_BITS, (low & (1 << KEPT_BITS) - 1) << 1]
    )
    words = words[np.argsort(word_lanes, kind="stable")]
    carry_indices = np.flatnonzero(words >= 1 << WORD_BITS)
    while len(carry_indices):
        words[carry_indices] -= 1 << WORD_BITS
        words[carry_indices - 1] += 1
        carry_indices = carry_indices[words[carry_indices - 1] >= 1 << WORD_BITS] - 1
    return (
        np.bincount(word_lanes).astype("<u2").tobytes() + words.astype("<u4").tobytes()
    )


def decode_ids(encoded: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode `count` ids from the output of `encode_ids`."""
    num_lanes, num_steps = _lane_shape(count)
    model = _MixtureModel(alphabet_size, num_lanes)
    cursor = lengths_to_offsets(np.frombuffer(encoded, "<u2", num_lanes))[:-1]
    words = np.frombuffer(encoded, "<u4", offset=2 * num_lanes)
    value = words[cursor].astype(np.uint64) << KEPT_BITS | words[cursor + 1] >> 1
    refills = words[:-1] << KEPT_BITS | words[1:] >> 1
    range_size = np.full(num_lanes, FULL_RANGE, np.uint64)
    ids = np.empty((num_steps, num_lanes), np.min_scalar_type(alphabet_size))
    for step in range(num_steps):
        range_size >>= TOTAL_BITS
        ids[step] = symbols = model.id_at((value // range_size).astype(np.int32))
        start, width = model.interval(symbols)
        value -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << KEPT_BITS)
        cursor[renorm_lanes] = read_offsets = cursor[renorm_lanes] + 1
        value[renorm_lanes] = value[renorm_lanes] << WORD_BITS | refills[read_offsets]
        range_size[renorm_lanes] <<= WORD_BITS
        model.learn(symbols)
    return ids.T.astype("<u4", order="C").ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    return -(-count // LANE_IDS), min(count, LANE_IDS)


class _ContextPredictor:
    """Predicts the next id for each context by majority vote, with a confidence from 0 to 3."""

    def __init__(self, num_contexts: int):
        self._votes = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        votes = self._votes.take(self._contexts)
        self.guess, self.confidence = votes >> 2, votes & MAX_CONFIDENCE

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the votes with the observed ids and return a 0/1 mask of correct predictions."""
        hit = (ids == self.guess).astype(np.int32)
        confidence = self.confidence + hit + hit - 1
        replace_mask = confidence >> 31
        confidence -= confidence >> 2
        self._votes[self._contexts] = (
            self.guess ^ (self.guess ^ ids) & replace_mask
        ) << 2 | confidence
        return hit


class _MixtureModel:
    """Models the distribution of each lane's next id.

    An id's interval consists of any probability mass from the context predictors, followed by its order-0 mass.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        if alphabet_size > LARGEST_ALPHABET:
            raise ValueError(f"ids must be below {LARGEST_ALPHABET}")
        self._first = _ContextPredictor(alphabet_size)
        self._second = _ContextPredictor(1 << CONTEXT_BITS)
        self._counts = np.zeros(alphabet_size, np.int64)
        # Per mixing context, count how often neither predictor, only order 1, only order 2 or both were correct.
        self._outcomes = np.tile([8, 0, 0, 0], 32)
        self._steps = 0
        self._previous = np.zeros(num_lanes, np.int32)
        self._refresh()
        self._predict(self._previous)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, width = self._order_zero.take(ids, axis=0).T
        start = start * self._rest
        width = width * self._rest
        for predicted_ids, mass in self._bonuses:
            start += mass * (ids > predicted_ids)
            width += mass * (ids == predicted_ids)
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`.

        Subtracting the predictor mass below each target reduces the search to an order-0 lookup.
        """
        if self._id_by_slot is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_by_slot = np.repeat(ids, self._order_zero[:, 1])
        (order1_ids, order1_mass), (order2_ids, order2_mass) = self._bonuses
        order1_offset = (
            targets
            - self._rest * self._starts.take(order1_ids)
            - order2_mass * (order2_ids < order1_ids)
        )
        order2_offset = (
            targets
            - self._rest * self._starts.take(order2_ids)
            - order1_mass * (order1_ids <= order2_ids)
        )
        for offset, mass in (
            (order1_offset, order1_mass),
            (order2_offset, order2_mass),
        ):
            targets -= np.minimum(offset & ~(offset >> 31), mass)
        return self._id_by_slot.take((targets / self._rest).astype(np.intp)).astype(
            np.int32
        )

    def learn(self, ids: np.ndarray) -> None:
        outcome = (
            self._situation << 2 | self._first.learn(ids) | self._second.learn(ids) << 1
        )
        self._outcomes += np.bincount(outcome, minlength=len(self._outcomes))
        np.add.at(self._counts, ids.astype(np.intp), 1)
        self._steps += 1
        if self._steps.bit_count() == 1:
            self._refresh()
        self._predict(ids)

    def _predict(self, ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        pair_hash = self._previous.view(np.uint32) * np.uint32(0x85EBCA6B) + ids.view(
            np.uint32
        ) * np.uint32(0x9E3779B1)
        order1.look_up(ids)
        order2.look_up(pair_hash >> (32 - CONTEXT_BITS))
        self._previous = ids
        self._situation = (
            order1.confidence << 3
            | order2.confidence << 1
            | (order1.guess == order2.guess)
        )
        weights = self._weights.take(self._situation)
        weight1 = weights >> MIX_BITS
        weight2 = weights & (1 << MIX_BITS) - 1
        self._rest = (1 << MIX_BITS) - weight1 - weight2
        self._bonuses = (
            (order1.guess, weight1 << FREQUENCY_BITS),
            (order2.guess, weight2 << FREQUENCY_BITS),
        )

    def _refresh(self) -> None:
        """Recompute frequencies and mixing weights from the counts. Called whenever the number of ids seen doubles."""
        smoothed_counts = 16 * self._counts + 1
        frequencies = (
            1
            + smoothed_counts
            * ((1 << FREQUENCY_BITS) - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self._starts = lengths_to_offsets(frequencies)[:-1].astype(np.int32)
        self._order_zero = np.column_stack([self._starts, frequencies.astype(np.int32)])
        self._id_by_slot = None
        outcomes = self._outcomes.reshape(-1, 4)
        _, order1_hits, order2_hits, joint_hits = outcomes.T * ((1 << MIX_BITS) - 1)
        totals = outcomes.sum(axis=1)
        self._weights = (
            order1_hits // totals << MIX_BITS | (order2_hits + joint_hits) // totals
        ).astype(np.int32)
