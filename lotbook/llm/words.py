"""Split a batch of texts into words and compute a 64-bit hash of each word."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lotbook.llm.arrays import GOLDEN, flatten_binary_column, mix64

SPACE = 0x20
LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
MAX_VECTORIZED_BYTES = 32


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A to Z and maps the separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TABLE = build_translation_table(string.whitespace.encode())
PUNCTUATION_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
NON_LETTER_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


@dataclass(frozen=True)
class WordHashes:
    """Word hashes for a batch of texts, where text `i` has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_ascii_words(texts: pa.Array, table: bytes) -> WordHashes:
    """Split and hash words using a translation table. Non-ASCII characters are part of words and keep their case."""
    return _hash_words(*_translate_bytes(texts, table))


def hash_normalized_words(texts: pa.Array) -> WordHashes:
    """Hash lowercased runs of letters and digits for passage comparison."""
    return _hash_words(*normalize_to_bytes(texts, PUNCTUATION_TABLE))


def normalize_to_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and map separators and typographic punctuation to spaces."""
    data, offsets = _translate_bytes(pc.utf8_lower(texts), table)
    lead_idx = np.flatnonzero(data >= 0xC2)
    latin1_symbol_idx = lead_idx[data[lead_idx] == 0xC2]  # U+0080 to U+00BF
    punctuation_idx = lead_idx[
        (data[lead_idx] | 1 == 0xE3) & (data[lead_idx + 1] == 0x80)
    ]  # U+2000 to U+203F, U+3000 to U+303F
    data[latin1_symbol_idx[:, None] + np.arange(2)] = SPACE
    data[punctuation_idx[:, None] + np.arange(3)] = SPACE
    return data, offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorized hash that processes eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(
        uint64_windows[starts] & LEADING_BYTE_MASKS.take(lengths, mode="clip")
        ^ lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, MAX_VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_windows[starts[pending] + offset]
            & LEADING_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    for span in pending.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(
            padded[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def _translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_column(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> WordHashes:
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    return WordHashes(
        hash_spans(data, starts, edges[1::2] - edges[::2]),
        np.searchsorted(starts, offsets),
    )
