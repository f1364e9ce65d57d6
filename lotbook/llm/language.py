"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 values. For each bit, a naive Bayes classifier over hashed byte n-grams
separates the +1 languages from the -1 languages. The predicted language is the one whose codeword minimizes the
loss over the classifier margins. Each bit's loss is weighted by its training accuracy for that language
(loss-weighted decoding), so a few misclassified bits do not change the prediction.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr

from lotbook.llm.corpus import TEXT_HASH, filter_by_text, chunk_batches, select_texts
from lotbook.llm.words import NON_LETTER_TABLE, SPACE, normalize_to_bytes
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import Scratch

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NO_NGRAM = 1 << BUCKET_BITS
MAX_LANGUAGES = 256
MAX_EXHAUSTIVE_LANGUAGES = 5
WINDOW = 1 << 14

# Weights are quantized to integer multiples of 1/256 nat, so margins do not depend on summation order.
WEIGHT_UNIT = 256
# Added to the relative frequency of every n-gram in both classes of each binary classifier.
SMOOTHING = 1e-6
# A margin is the mean log-odds per byte, shrunk as if the text were padded with this many neutral bytes.
PRIOR_BYTES = 10


@dataclass(frozen=True)
class LanguageCodes:
    """A fitted model. `codewords` and `reliability` are (languages, bits); `weights` is (n-gram buckets, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier margins, with shape (texts, bits). Positive values predict +1."""
        buckets, offsets = _ngram_buckets(texts)
        log_odds = np.zeros((len(texts), self.weights.shape[1]), np.int64)
        for start in range(0, offsets[-1], WINDOW):
            stop = min(start + WINDOW, offsets[-1])
            byte_scores = sum(
                self.weights.take(bucket_ids[start:stop], axis=0)
                for bucket_ids in buckets
            )
            lo = np.searchsorted(offsets, start, "right") - 1
            hi = np.searchsorted(offsets, stop)
            log_odds[lo:hi] += np.add.reduceat(
                byte_scores.astype(np.int32), (offsets[lo:hi] - start).clip(0)
            )
        return (
            log_odds[:, : self.codewords.shape[1]]
            / WEIGHT_UNIT
            / (np.diff(offsets)[:, None] + PRIOR_BYTES)
        )

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each codeword, with shape (texts, languages)."""
        losses = (
            np.logaddexp(0, -margins * codeword) * reliability
            for codeword, reliability in zip(self.codewords, self.reliability)
        )
        return np.column_stack([loss.sum(axis=1) for loss in losses])

    def decode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language (the nearest codeword) and its normalized likelihood."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
                zero_copy_only=False
            )
            distances = self.distances(self.margins(texts)[has_letter])
            labels[has_letter] = distances.argmin(axis=1)
            scores[has_letter] = 1 / np.exp(
                distances.min(axis=1, keepdims=True) - distances
            ).sum(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(labels), scores


def fit_language_codes(
    docs: DataFrame, examples_per_language: int = 10_000
) -> LanguageCodes:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Languages with more than `examples_per_language` rows are downsampled by hash to about that many.
    If there are no training rows, the model has no languages and predicts 'und' for every text.
    """
    spark = docs.sparkSession
    labelled = select_texts(docs, "CAST(lang AS STRING) AS lang").filter(
        f"lang IS NOT NULL AND text RLIKE r'{LETTER}'"
    )
    lang_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = [
        (lang, label, examples_per_language / count)
        for label, (lang, count) in enumerate(lang_counts)
    ]
    sampled = labelled.join(
        broadcast(
            create_small_df(spark, fractions, "lang STRING, label INT, share DOUBLE")
        ),
        "lang",
    )
    sampled = sampled.filter(
        "shiftrightunsigned(xxhash64(doc_id, text), 32) < share * pow(2, 32)"
    )
    codebook = codewords(len(lang_counts))
    with Scratch(spark) as scratch:
        examples = scratch.table(sampled.select("label", "text"))
        model = LanguageCodes(
            [lang for lang, _ in lang_counts],
            codebook,
            _fit_bit_weights(examples, codebook),
            np.ones(codebook.shape),
        )
        return replace(model, reliability=_estimate_bit_reliability(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageCodes, min_score: float = 0.7
) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns one row per document: doc_id, lang_pred, score, ambiguous, text_hash.

    `score` is the normalized likelihood of the predicted language; texts below `min_score` are `ambiguous`.
    Ties go to the language that sorts first. A text that is null or has no letters is labelled 'und'
    with score 0 and is not marked ambiguous.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = LanguageCodes(**broadcast_model.value)
        for batch in chunk_batches(batches):
            languages, scores = local_model.decode(batch["text"])
            predictions = {
                "lang_pred": languages,
                "score": scores,
                "ambiguous": (0 < scores) & (scores < min_score),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **predictions,
                    "text_hash": batch["text_hash"],
                }
            )

    schema = (
        "doc_id LONG, lang_pred STRING, score DOUBLE, ambiguous BOOLEAN, text_hash LONG"
    )
    return select_texts(docs, TEXT_HASH).mapInArrow(predict_batches, schema)


def drop_unidentified(
    docs: DataFrame, model: LanguageCodes, min_score: float = 0.7
) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, preserving all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def is_identified(texts: pa.Array) -> np.ndarray:
        languages, scores = LanguageCodes(**broadcast_model.value).decode(texts)
        return (languages.to_numpy(zero_copy_only=False) != UNDETERMINED) & (
            scores >= min_score
        )

    return filter_by_text(docs, is_identified)


def codewords(num_languages: int) -> np.ndarray:
    """Build the codebook: exhaustive for a few languages, otherwise the best separated of 200 random balanced codes."""
    if num_languages < 2:
        return np.ones((num_languages, 1), np.int8)
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return (2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1).astype(
            np.int8
        )
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    ).astype(np.int8)


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length (from 2) and starting byte, along with the text offsets."""
    data, offsets = normalize_to_bytes(texts, NON_LETTER_TABLE)
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    data = np.append(data[keep_mask], np.zeros(MAX_NGRAM_LENGTH, np.uint8))
    packed = data[: offsets[-1]].astype(np.uint32)
    buckets = np.empty((MAX_NGRAM_LENGTH - 1, len(packed)), np.uint32)
    for lookahead in range(1, MAX_NGRAM_LENGTH):
        packed <<= 8
        packed |= data[lookahead : lookahead + len(packed)]
        np.multiply(packed, np.uint32(0x9E3779B1), out=buckets[lookahead - 1])
    buckets >>= 32 - BUCKET_BITS
    for lookahead in range(1, MAX_NGRAM_LENGTH):
        buckets[lookahead - 1 :, np.maximum(offsets[1:] - lookahead, offsets[:-1])] = (
            NO_NGRAM
        )
    return buckets, offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams in a partition sorted by label, keeping only one language's counts in memory at a time."""

    def to_record_batch(label: int, counts: np.ndarray) -> pa.RecordBatch:
        bucket_ids = np.flatnonzero(counts[:NO_NGRAM])
        return pa.record_batch(
            {
                "label": np.full(len(bucket_ids), label),
                "bucket": bucket_ids,
                "count": counts[bucket_ids],
            }
        )

    current_label, counts = 0, np.zeros(NO_NGRAM + 1, np.int64)
    for batch in chunk_batches(batches):
        for label in pc.unique(batch["label"]).to_pylist():
            if label != current_label:
                yield to_record_batch(current_label, counts)
                current_label, counts = label, np.zeros_like(counts)
            buckets, _ = _ngram_buckets(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts += np.bincount(buckets.ravel(), minlength=len(counts))
    yield to_record_batch(current_label, counts)


def _fit_bit_weights(examples: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """Compute the log frequency ratio of the +1 and -1 classes per bucket and bit, weighting languages equally."""
    counts = examples.sortWithinPartitions("label").mapInArrow(
        _count_ngrams, "label LONG, bucket LONG, count LONG"
    )
    totals = counts.groupBy("label", "bucket").agg(expr("sum(count) AS count"))
    profiles = totals.groupBy("label").agg(
        collect_list("bucket"), collect_list("count")
    )
    class_masks = np.stack([codebook > 0, codebook < 0])
    lang_weights = class_masks / class_masks.sum(axis=1, keepdims=True).clip(1)
    frequencies = np.full((2, NO_NGRAM + 1, codebook.shape[1]), SMOOTHING, np.float32)
    for label, buckets, bucket_counts in profiles.orderBy("label").toLocalIterator():
        frequencies[:, buckets] += (np.array(bucket_counts) / sum(bucket_counts))[
            :, None
        ] * lang_weights[:, label, None]
    weights = np.rint(np.log(frequencies[0] / frequencies[1]) * WEIGHT_UNIT).astype(
        np.int16
    )
    # Pad rows to a whole number of machine words, which makes gathering them several times faster.
    return np.pad(weights, ((0, 0), (0, -codebook.shape[1] % 8)))


def _estimate_bit_reliability(examples: DataFrame, model: LanguageCodes) -> np.ndarray:
    """Estimate each bit's accuracy for each language, normalized to a mean of 1 per language."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(vars(model))

    def count_correct_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageCodes(**broadcast_model.value)
        hits = np.zeros(local_model.codewords.shape, np.int64)
        for batch in chunk_batches(batches):
            labels = batch["label"].to_numpy()
            np.add.at(
                hits,
                labels,
                local_model.margins(batch["text"]) * local_model.codewords[labels] > 0,
            )
        yield pa.record_batch({"cell": np.arange(hits.size), "hits": hits.ravel()})

    correct_counts = np.ones(model.codewords.shape)
    for flat_idx, hits in (
        examples.mapInArrow(count_correct_bits, "cell LONG, hits LONG")
        .groupBy("cell")
        .sum("hits")
        .collect()
    ):
        correct_counts.flat[flat_idx] += hits
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)
