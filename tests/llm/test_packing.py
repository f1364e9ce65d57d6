"""Tests for sequence packing: each token is packed exactly once, sequences are full and steps are balanced."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotbook.llm import queries
from lotbook.llm.packing import PackingSettings, Piece, pack_documents, pack_tiers
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    tokenizer_path,
)
from tests.samples import rows

BYTE_BPE = "byte_bpe_50k.json"


def make_pieces(*lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150), max_size=40),
    st.sampled_from([(4, 16, 64), (64,), (1, 2, 4, 8), (5, 12)]),
)
def test_windows_are_full_and_each_token_appears_once(lengths, tiers):
    windows_by_tier, remainder = pack_tiers(make_pieces(*lengths), tiers)
    assert all(
        sum(map(len, window)) == size
        for size, windows in windows_by_tier.items()
        for window in windows
    )
    assert sum(map(len, remainder)) < min(tiers)
    pieces = [
        *remainder,
        *(
            piece
            for windows in windows_by_tier.values()
            for window in windows
            for piece in window
        ),
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted(
        (piece.doc_id, token_id) for piece in pieces for token_id in piece.ids
    )
    assert actual == [
        (doc_id, token_id)
        for doc_id, length in enumerate(lengths)
        for token_id in range(length)
    ]


def test_fills_gaps_from_shorter_tiers_and_keeps_other_pieces_in_their_tier():
    windows_by_tier, remainder = pack_tiers(make_pieces(40, 20, 4, 9, 7), (16, 64))
    layout = {
        size: [[len(piece) for piece in window] for window in windows]
        for size, windows in windows_by_tier.items()
    }
    assert (layout, remainder) == ({64: [[40, 20, 4]], 16: [[9, 7]]}, [])


def assert_packing_complete_and_contiguous(pieces, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    expected = Counter()
    actual = Counter()
    sequence_lengths = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.offset + len(ids) <= piece.tier
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    return Counter(sequence_lengths.values())


def test_query_pads_at_most_one_sequence(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    pieces = queries.training_sequences(docs_df).collect()
    length_counts = assert_packing_complete_and_contiguous(
        pieces, rows(docs_df, "doc_id", "text")
    )
    assert (
        length_counts.total()
        - length_counts[128]
        - length_counts[512]
        - length_counts[2048]
        <= 1
        and length_counts[512]
    )
    expected = sorted(
        (piece.doc_id, piece.start, zlib.crc32(piece.token_ids)) for piece in pieces
    )
    assert (
        rows(
            queries.packed_sequences(spark, corpus_dir), "doc_id", "start", "ids_crc32"
        )
        == expected
    )


def test_steps_are_full_and_balanced_with_edge_cases_and_small_pools(spark):
    rng = random.Random(0)
    docs = [
        *EDGE_CASE_ROWS,
        *(
            (n, generate_text(n, int(rng.lognormvariate(2, 1.2))))
            for n in range(10, 3000)
        ),
    ]
    small_pool_settings = PackingSettings(
        tiers=(16, 64, 256), ranks=2, step_tokens=2048, pool_tokens=30_000
    )
    packed_df = pack_documents(
        create_documents_df(spark, docs, partitions=2),
        tokenizer_path(BYTE_BPE),
        1,
        small_pool_settings,
    )
    pieces = packed_df.coalesce(1).collect()
    assert_packing_complete_and_contiguous(pieces, docs)
    tokens_per_step, costs = Counter(), Counter()
    for piece in pieces:
        tokens_per_step[piece.step] += piece.length
        costs[piece.step, piece.rank] += piece.length**2
    assert len({(piece.step, piece.tier) for piece in pieces}) == len(tokens_per_step)
    assert sum(count != 2048 for count in tokens_per_step.values()) <= 2 * 3
    assert (
        np.mean(
            [
                abs(costs[step, 0] - costs[step, 1]) / costs[step, 0]
                for step in tokens_per_step
            ]
        )
        < 0.03
    )


def test_handles_empty_input_and_rejects_steps_not_divisible_across_ranks(spark):
    assert (
        rows(
            pack_documents(create_documents_df(spark, []), tokenizer_path(BYTE_BPE), 1)
        )
        == []
    )
    with pytest.raises(ValueError, match="whole number"):
        PackingSettings(ranks=3)
