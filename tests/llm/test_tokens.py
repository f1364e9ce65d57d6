"""Tests that cached tokenization matches the tokenizer and that range coding and token files round-trip losslessly."""

import io
import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotbook.llm import queries
from lotbook.llm.range_coder import LARGEST_ALPHABET, decode_ids, encode_ids
from lotbook.llm.token_files import (
    pack_block,
    read_token_files,
    unpack_blocks,
    write_token_files,
)
from lotbook.llm.tokens import PLAIN_LETTERS, WORD_END_PUNCTUATION, CachedWordEncoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    tokenizer_path,
)
from tests.samples import rows

WORD_BPE = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"   \n\n\t\r..,,'\"-<|>19aZéßΣİ文あ한क🙂\0\x01\x1c\x85\xa0́   　",
    *("the", " The", "'s", "'ll", "<|endoftext|>", "<|startoftext|>", "...", "x" * 40),
    *WORD_END_PUNCTUATION,
]


def assert_encoder_matches_tokenizer(tokenizer_json: str) -> None:
    rng = random.Random(0)
    encoder = CachedWordEncoder(tokenizer_json, cache_bits=10)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch_size in [0, 1, 1, 1, 2, *[100] * 40]:
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), repr(text)


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name):
    assert_encoder_matches_tokenizer(Path(tokenizer_path(name)).read_text())


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_plain_word_fast_path_matches_tokenizer(name):
    rng = random.Random(0)
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    texts = [
        f"{letter} {letter * 2} Ab{letter} {letter}s{rng.choice(WORD_END_PUNCTUATION)}s"
        for letter in PLAIN_LETTERS
    ]
    texts += ["".join(rng.choices(PLAIN_LETTERS + " " * 150, k=60)) for _ in range(500)]
    ids, offsets = CachedWordEncoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_encoder_matches_tokenizer(json.dumps(tokenizer_config))


@settings(deadline=None, database=None, max_examples=25)
@given(
    st.sampled_from([1, 2, 300, 65_536, LARGEST_ALPHABET]),
    st.integers(1, 20_000),
    st.floats(1.05, 4),
)
def test_range_coder_round_trips_token_ids(alphabet_size, count, skew):
    ids = (
        alphabet_size - np.random.default_rng(count).zipf(skew, count)
    ) % alphabet_size
    assert (
        decode_ids(encode_ids(ids, alphabet_size), count, alphabet_size) == ids
    ).all()


@pytest.mark.parametrize("order, most_bits", [(0, 6.6), (1, 0.6), (2, 1.6)])
def test_range_coder_meets_compression_target_for_each_context_order(order, most_bits):
    rng = np.random.default_rng(order)
    ids = rng.integers(64, size=200_000).tolist()
    permutation = rng.permutation(64).tolist()
    for i in range(2, len(ids) if order else 0):
        ids[i] = (
            (ids[i - 1] + 1) % 63
            if order == 1
            else (permutation[ids[i - 1]] + ids[i - 2]) % 64
        )
    assert 8 * len(encode_ids(np.array(ids) * 700, 50_000)) < most_bits * len(ids)


def test_blocks_decode_independently_and_corruption_is_detected():
    first, second = (
        pack_block((pa.array([n]), np.arange(n, n + 9), np.array([0, 9])))
        for n in (1, 2)
    )
    assert [
        ids[0] for _, ids, _ in unpack_blocks(io.BytesIO(second + first), "file")
    ] == [2, 1]
    # Simulate corruption with single-bit flips and truncation.
    bit_flipped_blocks = [
        first[:i] + bytes([first[i] ^ 1]) + first[i + 1 :] for i in range(len(first))
    ]
    for corrupt_block in (*bit_flipped_blocks, first[:-1], first[:5]):
        with pytest.raises(ValueError, match="damaged"):
            list(unpack_blocks(io.BytesIO(corrupt_block), "file"))


def test_query_matches_tokenizer_ids_in_document_order(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = []
    start = 0
    for doc_id, text in rows(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert rows(queries.stored_token_ids(spark, corpus_dir)) == expected


def test_edge_cases_round_trip_across_multiple_files_and_blocks(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "to kens"
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    index_df = write_token_files(
        create_documents_df(spark, EDGE_CASE_ROWS),
        str(output_dir),
        tokenizer_path(WORD_BPE),
        70_000,
        block_ids=10,
    )
    stored_rows = rows(
        read_token_files(spark, str(output_dir)),
        "start",
        "n_tokens",
        "doc_id",
        "token_ids",
    )
    assert index_df.count() > 2
    assert [start for start, *_ in stored_rows] == np.cumsum(
        [0, *(size for _, size, *_ in stored_rows)]
    )[:-1].tolist()
    assert [row[2] for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None),
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for *_, doc_id, ids in stored_rows
    ) == sort_rows(expected)
    (output_dir / index_df.first().file).write_bytes(b"")
    with pytest.raises(Exception, match="lacks blocks"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        create_documents_df(spark, []),
        str(tmp_path / "out"),
        tokenizer_path(WORD_BPE),
        2,
    ).isEmpty()
    assert rows(read_token_files(spark, str(tmp_path / "out"))) == []
