"""Extract weighted word shingles and compute MinHash signatures by improved consistent weighted sampling (ICWS)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotbook.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from lotbook.llm.words import hash_normalized_words

SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingles as ascending 64-bit hashes, with their occurrence counts."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def extract_shingles(texts: pa.Array, width: int) -> Shingles:
    """Extract word shingles. A text with fewer than `width` words yields one shingle, or none if it has no words."""
    words = hash_normalized_words(texts)
    padded = np.zeros(len(words.hashes) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + width * segment_ids(words.offsets)] = (
        words.hashes
    )
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(
                words.offsets[:-1] + width * np.arange(len(texts)), shingle_counts
            )
        ]
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def compute_weighted_minhash(
    hashes: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute the MinHash signature of one weighted set.

    Two sets match on each sample with probability equal to their weighted Jaccard similarity.

    Following Ioffe (2010): with r and c drawn from Gamma(2, 1) and b uniform, all seeded by the shingle and the
    sample index, a weight w is quantized to the level t = floor(ln w / r + b). The sample is the (shingle, t)
    that minimizes ln c - r * (t - b + 1).
    """
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64) * GOLDEN)[:, None]
    sample_idx = np.arange(num_samples)
    min_costs = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        bits = mix64(hashes[batch] ^ seeds)
        uniform = (bits.view(np.uint16) + np.float32(0.5)) * np.float32(2**-16)
        gammas = -np.log(uniform[:, ::2] * uniform[:, 1::2])
        r = gammas[:, ::2].copy()
        c = gammas[:, 1::2].copy()
        b = (bits * GOLDEN >> 40).view(np.int64).astype(np.float32) * np.float32(2**-24)
        levels = np.floor(np.log(weights[batch]) / r + b)
        costs = np.log(c) - r * (levels - b + 1)
        min_idx = costs.argmin(axis=1)
        is_lower = costs[sample_idx, min_idx] < min_costs
        min_costs[is_lower] = costs[sample_idx, min_idx][is_lower]
        signature[is_lower] = (
            hashes[batch][min_idx]
            + levels[sample_idx, min_idx].astype(np.int64).view(np.uint64) * GOLDEN
        )[is_lower]
    return signature


def hash_bands(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash for each LSH band of a signature."""
    positional_hashes = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
