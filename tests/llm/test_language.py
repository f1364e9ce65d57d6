"""Tests for language identification: held-out accuracy, error correction, ambiguity and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lotbook.llm import queries
from lotbook.llm.language import (
    LanguageCodes,
    codewords,
    drop_unidentified,
    fit_language_codes,
    identify_languages,
)
from lotbook.sources.frames import create_small_df
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.samples import rows


def generate_synthetic_text(language: int, seed: int, num_words: int = 40) -> str:
    """Generate text in a synthetic language. Each language draws its own syllables from a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdfgklmnprst") + language_rng.choice("aeiou")
        for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (n, generate_synthetic_text(n % 7, n), f"l{n % 7}") for n in range(280)
    ] + [(None, None, "l0"), (1, "unlabelled", None)]
    return fit_language_codes(
        create_small_df(spark, training_rows, "doc_id long, text string, lang string"),
        30,
    )


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    held_out_df = queries.document_languages(spark, corpus_dir).filter("held_out")
    predictions = rows(
        held_out_df.join(queries.read_table(spark, corpus_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
        "score",
    )
    assert (
        len(predictions) > 250
        and np.mean([lang == lang_pred for lang, lang_pred, _ in predictions]) > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_identifies_known_languages_and_flags_unknown_as_ambiguous(spark, model):
    texts = [generate_synthetic_text(language, 1000) for language in range(7)] + [
        "полностью чужой язык",
        "12 + 34",
        None,
    ]
    actual = rows(
        identify_languages(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert actual[:7] == [(n, f"l{n}", False) for n in range(7)]
    assert actual[7][2] and actual[8:] == [(8, "und", False), (9, "und", False)]
    assert rows(
        drop_unidentified(create_documents_df(spark, enumerate(texts)), model), "doc_id"
    ) == list(zip(range(7)))


def test_margins_use_full_text_and_are_independent_of_batching(model):
    texts = [
        "",
        f"{generate_synthetic_text(0, 1, 3000)} {generate_synthetic_text(1, 2, 30_000)}",
        "ba",
        generate_synthetic_text(2, 3),
    ]
    batch_margins = model.margins(pa.array(texts))
    assert (
        batch_margins == np.vstack([model.margins(pa.array([text])) for text in texts])
    ).all()
    assert model.distances(batch_margins)[1].argmin() == 1


@pytest.mark.parametrize("languages, wrong_bits", [(4, 1), (5, 3), (40, 7)])
def test_corrects_bit_errors(languages, wrong_bits):
    codebook = codewords(languages)
    margins = codebook.astype(float)
    for row in margins:
        row[random.Random(languages).sample(range(len(row)), wrong_bits)] *= -1
    distances = LanguageCodes(
        [], codebook, np.zeros(0), np.ones(codebook.shape)
    ).distances(margins)
    assert distances.argmin(axis=1).tolist() == list(range(languages))


def test_downweights_unreliable_bits_per_language():
    codebook = codewords(4)
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])[:3]
    margins = codebook[:1].astype(float)
    reliability = np.ones(codebook.shape)
    margins[0, differing_bits] *= -1
    assert (
        LanguageCodes([], codebook, np.zeros(0), reliability)
        .distances(margins)
        .argmin()
        == 1
    )
    reliability[0, differing_bits] = 0.01
    reliability /= reliability.mean(axis=1, keepdims=True)
    assert (
        LanguageCodes([], codebook, np.zeros(0), reliability)
        .distances(margins)
        .argmin()
        == 0
    )


@pytest.mark.parametrize(
    "label, undetermined", [("one", 5), (None, len(EDGE_CASE_ROWS))]
)
def test_handles_edge_cases_with_single_language_or_no_labels(
    spark, label, undetermined
):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "lang", lit(label).cast("string")
    )
    actual = rows(
        identify_languages(docs_df, fit_language_codes(docs_df)), "lang_pred", "score"
    )
    assert (
        actual
        == [(label, 1)] * (len(EDGE_CASE_ROWS) - undetermined)
        + [("und", 0)] * undetermined
    )


def test_empty_input_returns_no_predictions(spark):
    docs_df = create_documents_df(spark, []).withColumn("lang", lit("en"))
    assert rows(identify_languages(docs_df, fit_language_codes(docs_df))) == []
