"""Tokenize text with a `tokenizers` file, caching token ids per word to avoid repeated work."""

import itertools
import json
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from lotbook.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    chunk_segments,
)
from lotbook.llm.words import hash_spans

CACHE_BITS = 22
CALL_BYTES = 2048
SEPARATOR = "\x01"

# A contiguous range of ASCII punctuation characters, each of which ends a run of letters.
WORD_END_PUNCTUATION = "!\"#$%&'()*+,-."
# The cased Latin, Greek and Cyrillic letters. No normalizer below combines these with an adjacent letter.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Lu", "Ll")
)

# Pre-tokenizer steps and normalizers that are known never to cross a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    *WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class SharedTokenizer:
    """A tokenizer whose definition is read on the driver, broadcast, and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending `end_id` to each text but no other special tokens."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachedWordEncoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(self.end_id)), copy=False
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class CachedWordEncoder:
    """An encoder that caches token ids per word and matches the tokenizer's output on whole texts.

    Texts are split only where the tokenizer is guaranteed to split. Words are keyed by a 64-bit hash in a
    fixed-size table that is reset when half full. Unrecognized tokenizer configurations bypass the cache.
    """

    def __init__(self, definition: str, cache_bits: int = CACHE_BITS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._by_word = _splits_at_word_boundaries(json.loads(definition))
        self._cache_bits = cache_bits
        if self._by_word:
            self._separating = _with_separator(self._tokenizer)
            self._plain_words = _PlainWordEncoder(self._tokenizer)
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids, counts = self._one_by_one(texts.to_pylist())
            return ids, lengths_to_offsets(counts)
        data, offsets = flatten_binary_column(texts)
        bounds = _find_word_boundaries(data, offsets)
        ids = [np.zeros(0, self._id_type)]
        counts = [np.zeros(0, np.int64)]
        batch_size = len(self._hashes) >> 4
        for batch_start in range(0, len(bounds) - 1, batch_size):
            batch_bounds = bounds[batch_start : batch_start + batch_size + 1]
            starts, lengths = self._entries_of(
                data[batch_bounds[0] : batch_bounds[-1]], batch_bounds - batch_bounds[0]
            )
            ids.append(self._ids.take(concat_ranges(starts, lengths)))
            counts.append(lengths)
        return (
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(counts))[
                np.searchsorted(bounds, offsets)
            ],
        )

    def _forget(self) -> None:
        self._hashes = np.zeros(1 << self._cache_bits, np.uint64)
        self._entries = np.zeros((len(self._hashes), 2), np.int32)
        self._ids = np.zeros(2 * len(self._hashes), self._id_type)
        self._words = self._used = 0

    def _entries_of(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each word's cache offset and token count, encoding and caching any misses."""
        if 2 * self._words > len(self._hashes) or self._used > 4 * len(self._hashes):
            self._forget()
        slots, misses = self._claim_slots(
            hash_spans(data, bounds[:-1], np.diff(bounds)) | np.uint64(1)
        )
        words = to_binary_column(data, bounds).take(misses).cast(pa.string())
        is_plain = self._plain_words.among(words)
        self._remember(
            slots[misses[is_plain]], *self._plain_words.encode(words.filter(is_plain))
        )
        if not is_plain.all():
            self._remember(
                slots[misses[~is_plain]],
                *map(np.concatenate, zip(*self._in_few_calls(words.filter(~is_plain)))),
            )
        return self._entries.take(slots, axis=0).T

    def _remember(self, slots: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
        self._ids[self._used : self._used + len(ids)] = ids
        self._entries[slots] = np.column_stack(
            [self._used + lengths_to_offsets(counts)[:-1], counts]
        )
        self._words, self._used = self._words + len(slots), self._used + len(ids)

    def _claim_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign slots by linear probing. Return each word's slot and one index per distinct uncached word."""
        slots = (hashes >> (64 - self._cache_bits)).view(np.int64)
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        inserted = [pending[:0]]
        while len(pending):
            is_free = self._hashes[slots[pending]] == 0
            self._hashes[slots[pending[is_free]]] = hashes[pending[is_free]]
            is_match = self._hashes[slots[pending]] == hashes[pending]
            inserted.append(pending[is_free & is_match])
            pending = pending[~is_match]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        misses = np.concatenate(inserted)
        return slots, misses[np.unique(slots[misses], return_index=True)[1]]

    def _in_few_calls(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode words in batches joined by a separator token, since per-call overhead exceeds per-word cost."""
        separator_id = self._separating.token_to_id(SEPARATOR)
        texts = words.to_numpy(zero_copy_only=False)
        for start, stop in chunk_segments(flatten_binary_column(words)[1], CALL_BYTES):
            (encoding,) = self._separating.encode_batch_fast(
                [SEPARATOR.join(texts[start:stop])], add_special_tokens=False
            )
            ids = np.array([*encoding.ids, separator_id])
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == stop - start:
                yield ids[ids != separator_id].astype(self._id_type), np.diff(
                    ends, prepend=-1
                ) - 1
            else:
                yield self._one_by_one(texts[start:stop].tolist())

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            itertools.chain.from_iterable(ids), self._id_type
        ), np.fromiter(map(len, ids), np.int64)


class _PlainWordEncoder:
    """Fast path for words of plain letters with an optional leading space.

    The normalizer and pre-tokenizer process such words letter by letter, so their output is precomputed per
    letter. The model is then called directly, at a quarter of the cost.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        space_prefix = pre_tokenize(" a")[0][:-1]
        letter_pieces = {
            letter: pre_tokenize(f" a{letter}a") for letter in PLAIN_LETTERS
        }
        char_map = {
            letter: pieces[0][len(space_prefix) + 1 : -1]
            for letter, pieces in letter_pieces.items()
            if len(pieces) == 1
        }
        self._pattern = f"^ ?[{''.join(char_map)}]+$"
        self._spellings = str.maketrans({" ": space_prefix, **char_map})
        self._tokenize = tokenizer.model.tokenize

    def among(self, words: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(words, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += [
                token.id for token in self._tokenize(word.translate(self._spellings))
            ]
            offsets.append(len(ids))
        return np.array(ids, np.int64), np.diff(offsets)


def _with_separator(tokenizer: Tokenizer) -> Tokenizer:
    """Return a tokenizer with the same model and `SEPARATOR` as an added token."""
    copy = Tokenizer(tokenizer.model)
    copy.normalizer, copy.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
    added_tokens = [
        token for _, token in sorted(tokenizer.get_added_tokens_decoder().items())
    ]
    copy.add_tokens([*added_tokens, AddedToken(SEPARATOR, normalized=False)])
    return copy


def _splits_at_word_boundaries(definition: dict) -> bool:
    def get_steps(component: str, steps_key: str) -> list[dict]:
        return (
            definition[component].get(steps_key, [definition[component]])
            if definition[component]
            else []
        )

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(step | settings == step for settings in known_steps)

    def is_word_local(token: dict) -> bool:
        depends_on_context = any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        return not depends_on_context and set(token["content"]).isdisjoint(
            f" \n{WORD_END_PUNCTUATION}{SEPARATOR}"
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        any(matches_any(step, WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(
            matches_any(step, WORD_LOCAL_STEPS)
            for step in pre_tokenizers + get_steps("normalizer", "normalizers")
        )
        and all(map(is_word_local, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries between texts, at a space or newline after non-whitespace, and at word-ending punctuation."""
    previous, current = data[:-1], data[1:]
    after_non_space = previous - np.uint8(0x21) < 0x5E
    # In UTF-8, non-ASCII whitespace only has the lead bytes C2 and E1 to E3.
    after_non_space[1:] |= data[:-2] - np.uint8(0xC3) < 0x1D
    after_non_space[2:] |= (data[:-3] - np.uint8(0xE4) < 0x0C) | (data[:-3] == 0xE0)
    after_letter = (previous | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & (
        current - np.uint8(ord(WORD_END_PUNCTUATION[0])) < len(WORD_END_PUNCTUATION)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
