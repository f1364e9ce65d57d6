"""Tests for exact deduplication, checked against reference SQL and hand-written expected results."""

import numpy as np
import pytest

from lotbook.llm import queries, sql
from lotbook.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df, query_duckdb
from tests.samples import rows
from tests.stops import losing_executors


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = query_duckdb(
        sql.EXACT_DUPLICATE_GROUPS,
        documents=queries.read_table(spark, corpus_dir, "documents"),
    )
    assert_same_rows(
        queries.exact_duplicate_groups(spark, corpus_dir).toArrow(), expected
    )


def test_multi_round_merge_handles_edge_cases_skew_and_executor_loss(
    spark, without_broadcasts
):
    skewed_rows = [
        (100 + n, "hot" if n % 3 == 0 else f"text {n % 700}") for n in range(3000)
    ]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + skewed_rows, partitions=7)
    with losing_executors(spark):
        actual = (
            find_exact_duplicates(docs_df, keep="largest", fan_in=2)
            .drop("text_hash")
            .toArrow()
        )
    assert_same_rows(
        actual, query_duckdb(sql.EXACT_DUPLICATE_GROUPS, documents=docs_df)
    )


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = create_documents_df(
        spark,
        [
            (3, "a"),
            (2, "a"),
            (2, "a"),
            (None, "a"),
            (2, "A"),
            (9, None),
            (8, ""),
            (None, "b"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        (2, "A"),
        (2, "a"),
        (8, ""),
        (None, "b"),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert rows(find_exact_duplicates(create_documents_df(spark, []))) == []


def test_merge_raises_on_digest_collision():
    # Simulate a hash collision: the same digest for two different texts.
    entries = np.array(
        [(b"d" * 32, 5, checksum, 0, 0, 1) for checksum in (1, 2)], ENTRY_DTYPE
    )
    with pytest.raises(ValueError, match="different texts"):
        merge_runs(entries)
