"""Tests for the backoff automaton, checked against a pure-Python implementation of the smoothing formula."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lotbook.llm import queries
from lotbook.llm.corpus_counts import Blocks
from lotbook.llm.language_model import score_documents
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tests.samples import rows
from tests.stops import losing_executors


def compute_reference_scores(docs: list[tuple], is_held_out, order: int) -> list[tuple]:
    tokenized_docs = [
        (None, *(text or "").encode().lower().split(), None) for _, text in docs
    ]
    counts = Counter(
        tokens[i - length + 1 : i + 1]
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
        if not is_held_out(doc_id)
        for i in range(1, len(tokens))
        for length in range(1, min(order, i + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        context_count = counts[ngram[:-1]]
        backoff_mass = 10 * max(context_count, 1) ** 0.75
        return (counts[ngram] + backoff_mass * compute_probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def count_known_tokens(tokens):
        return sum((word,) in counts for word in tokens[1:])

    def compute_log_probability(tokens, length):
        return sum(
            math.log10(compute_probability(tokens[max(i - length + 1, 0) : i + 1]))
            for i in range(1, len(tokens))
        )

    return sort_rows(
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens) - 1,
            count_known_tokens(tokens),
            total,
            compute_log_probability(tokens, 1),
            compute_log_probability(tokens, order),
        )
        for (doc_id, _), tokens in zip(docs, tokenized_docs)
    )


def assert_scores_match(actual, expected):
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:7] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_query_matches_reference_scores(spark, corpus_dir):
    docs = rows(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = compute_reference_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1, 3
    )
    actual = rows(queries.language_model_scores(spark, corpus_dir))
    assert_scores_match(actual, expected)
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0


@pytest.mark.parametrize("order", [2, 5])
def test_edge_cases_across_blocks_match_reference_despite_executor_loss(spark, order):
    docs = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n % 9 * 40, vocabulary=6)) for n in range(10, 70)),
    ]
    with losing_executors(spark):
        actual = rows(
            score_documents(
                create_documents_df(spark, docs),
                "doc_id % 3 = 0",
                order,
                block_bytes=5000,
            )
        )
    assert_scores_match(
        actual,
        compute_reference_scores(
            docs, lambda doc_id: doc_id is not None and doc_id % 3 == 0, order
        ),
    )


def test_automaton_tolerates_ngram_key_collisions(spark, monkeypatch):
    monkeypatch.setattr(Blocks, "key_mask", np.uint64(0xFF << 56))
    docs = [(n, generate_text(n, 300, vocabulary=40)) for n in range(10)]
    actual = rows(score_documents(create_documents_df(spark, docs)))
    expected = compute_reference_scores(docs, lambda _: False, 3)
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    assert all(math.isfinite(row[6]) for row in actual)


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    words = generate_text(0, 50).split()
    texts = [" ".join(random.Random(0).sample(words, 50)), *[" ".join(words)] * 9]
    actual = rows(
        score_documents(create_documents_df(spark, enumerate(texts)), "doc_id < 2"),
        "doc_id",
        "unigram_score",
        "score",
    )
    assert (
        actual[0][1] == pytest.approx(actual[1][1])
        and actual[0][2] < actual[0][1] < actual[1][2]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    assert rows(score_documents(create_documents_df(spark, [(1, "a b")]), "true")) == [
        (1, True, 3, 0, 0, 0, 0, 1)
    ]
    assert rows(score_documents(create_documents_df(spark, []))) == []
