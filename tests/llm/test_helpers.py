"""Tests for word hashing, batch chunking, salted lookup joins, corpus-wide counts and connected components."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from lotbook.llm.components import find_component_roots
from lotbook.llm.corpus import chunk_batches, select_texts
from lotbook.llm.corpus_counts import Blocks
from lotbook.llm.joins import join_lookup_table
from lotbook.llm.words import WHITESPACE_TABLE, hash_ascii_words, hash_normalized_words
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import Scratch
from tests.llm.samples import create_documents_df, generate_text
from tests.samples import rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([" ", "\n", "\0", "a", "A", "é", "a" * 7, "b" * 30])
        ).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = hash_ascii_words(pa.array(texts, pa.string()), WHITESPACE_TABLE)
    expected = [re.findall(r"[^ \n]+", text.lower()) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(words))
        == len(set(actual.hashes))
        == len(set(zip(words, actual.hashes)))
    )


def test_normalization_ignores_case_and_typographic_punctuation():
    actual = hash_normalized_words(pa.array(["«ÉTÉ» — it’s “on”。", "été it s on"]))
    assert actual.hashes[:4].tolist() == actual.hashes[4:].tolist()


def test_chunk_sizes_are_independent_of_input_batch_size():
    table = pa.table(
        {"text": ["x" * size for size in (0, 500, 10, 3000, 0, 0, 400, 400, 400)]}
    )
    chunk_sizes = [
        [len(chunk) for chunk in chunk_batches(table.to_batches(size), 1000)]
        for size in (1, 4, 9)
    ]
    assert chunk_sizes == [[4, 4, 1]] * 3


def test_lookup_join_salts_skewed_key_and_matches_nulls(
    spark, set_conf, without_broadcasts
):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id = 0 THEN 7 WHEN id % 3 > 0 THEN 1 END AS key"
    )
    lookup_df = create_small_df(
        spark, [(1, "hot"), (None, "none"), (2, "unused")], "key int, name string"
    )
    joined_df = join_lookup_table(skewed_df, lookup_df, ["key"], "left", spread_by="id")
    assert rows(joined_df.groupBy("key", "name").count()) == [
        (1, "hot", 6000),
        (7, None, 1),
        (None, "none", 2999),
    ]
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 1200
    )


@pytest.mark.parametrize("fan_out", [2, 1024], ids=["through relays", "directly"])
def test_each_block_receives_corpus_totals_for_its_keys(spark, fan_out):
    texts = [generate_text(seed, 40, vocabulary=300) for seed in range(20)] + [""] * 8

    def count_words(block):
        return np.unique(
            hash_ascii_words(block["text"], WHITESPACE_TABLE).hashes, return_counts=True
        )

    def attach_totals(block, totals, corpus_stats):
        key_indices = np.unique(
            hash_ascii_words(block["text"], WHITESPACE_TABLE).hashes,
            return_inverse=True,
        )[1]
        words = pa.array(" ".join(block["text"].to_pylist()).split(), pa.string())
        return pa.record_batch(
            {
                "word": words,
                "total": totals[key_indices],
                "distinct": np.full(len(words), corpus_stats[0]),
            }
        )

    with Scratch(spark) as scratch:
        blocks = Blocks.store(
            select_texts(create_documents_df(spark, enumerate(texts))),
            scratch,
            block_bytes=500,
        )
        schema = "word string, total long, distinct long"
        actual = rows(
            blocks.map_with_totals(
                count_words, attach_totals, schema, lambda keys, _: [len(keys)], fan_out
            )
        )
    expected = Counter(" ".join(texts).split())
    assert blocks.count > 8
    assert actual == sorted(
        (word, expected[word], len(expected)) for word in expected.elements()
    )


def test_connected_components_handle_long_path_star_and_duplicate_edges(spark):
    path = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(10, 60)),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    with Scratch(spark) as scratch:
        roots = dict(
            rows(
                find_component_roots(
                    create_small_df(spark, edges, "a long, b long"), scratch
                )
            )
        )
    assert roots == {2: 1} | dict.fromkeys(range(11, 60), 10) | dict.fromkeys(
        range(101, 200), 100
    )
