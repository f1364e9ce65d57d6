"""Tests for spaced-seed decontamination, checked against a brute-force comparison of all window pairs."""

import itertools
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from lotbook.llm import queries
from lotbook.llm.decontamination import (
    SeedSettings,
    find_benchmark_overlaps,
    measure_contamination,
    drop_contaminated,
)
from lotbook.sources.frames import create_small_df
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.samples import rows


def create_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id"
    )


def find_contaminated_word_indices(text: str, item: str) -> set[int]:
    """Return the indices of words in `text` that match `item` in a 13-word window with at most 2 substitutions."""
    text_windows, item_windows = (
        sliding_window_view(np.array(source.split()), 13) for source in (text, item)
    )
    matches = text_windows[:, None] == item_windows[None]
    starts, _, offsets = np.nonzero(
        matches & (matches.sum(axis=2, keepdims=True) >= 11)
    )
    return set((starts + offsets).tolist())


def test_overlaps_match_brute_force_with_partitioned_benchmark(spark):
    texts, items = (
        [generate_text(seed, 60, vocabulary=3) for seed in seeds]
        for seeds in (range(40), range(100, 106))
    )
    input_dfs = create_documents_df(spark, enumerate(texts)), create_benchmark_df(
        spark, enumerate(items)
    )
    actual = rows(
        find_benchmark_overlaps(*input_dfs, SeedSettings(part_bytes=500)).drop(
            "text_hash"
        )
    )
    assert 20 < len({row[:2] for row in actual}) < 200
    for pair in itertools.product(range(40), range(6)):
        expected, spans = find_contaminated_word_indices(
            texts[pair[0]], items[pair[1]]
        ), [r[2:] for r in actual if r[:2] == pair]
        assert set(itertools.chain(*spans)) <= expected
        assert all(
            any(first <= position <= last for first, last in spans)
            for position in expected
        )


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_text(0, 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    docs_df = create_documents_df(
        spark,
        [
            (
                n,
                f"{generate_text(1, 9)} {replace_words(item, positions)} {generate_text(2, 9)}",
            )
            for n, positions in enumerate(substitutions)
        ],
    )
    actual = rows(
        measure_contamination(docs_df, create_benchmark_df(spark, [(1, item)])),
        "doc_id",
        "contaminated",
    )
    assert actual == [
        (n, len(positions) == 2) for n, positions in enumerate(substitutions)
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedSettings(masks=("111111",))


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus_dir
):
    def read_normalized_texts(table_name, id_column):
        records = rows(
            queries.read_table(spark, corpus_dir, table_name), id_column, "text"
        )
        return {
            record_id: " ".join(re.findall(r"[^\W_]+", text.lower()))
            for record_id, text in records
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    ]
    assert (
        rows(
            queries.benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_handles_edge_cases_short_items_and_items_split_across_documents(
    spark, without_broadcasts
):
    short_item = generate_text(20, 8)
    long_item = generate_text(21, 20)
    split_item_rows = [
        (10, " ".join(long_item.split()[:10])),
        (11, " ".join(long_item.split()[10:])),
    ]
    contaminated_rows = [
        (5, long_item.upper().replace(" ", ",\n")),
        (None, f"so {short_item}"),
        (12, f"{generate_text(3, 300_000)} {long_item}"),
    ] * 2
    clean_rows = [
        *EDGE_CASE_ROWS,
        *split_item_rows,
        (13, replace_words(short_item, [2])),
    ]
    items = [
        (1, short_item),
        (None, long_item),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "nameless words here"),
    ]
    docs_df = create_documents_df(spark, clean_rows + contaminated_rows, partitions=1)
    assert rows(drop_contaminated(docs_df, create_benchmark_df(spark, items))) == rows(
        create_documents_df(spark, clean_rows)
    )
    report_df = (
        measure_contamination(docs_df, create_benchmark_df(spark, items))
        .filter("contaminated")
        .distinct()
    )
    assert rows(report_df) == [(5, True, 1, 20), (12, True, 1, 20), (None, True, 1, 8)]


@pytest.mark.parametrize("part_bytes", [300, 1 << 20], ids=["in parts", "whole"])
def test_drops_documents_matching_any_benchmark_partition(spark, part_bytes):
    items = [(n, generate_text(n, 20)) for n in range(8)]
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(100 + n, 30)} {generate_text(n, 20)}")
            for n in range(12)
        ],
    )
    clean_df = drop_contaminated(
        docs_df, create_benchmark_df(spark, items), SeedSettings(part_bytes=part_bytes)
    )
    assert rows(clean_df, "doc_id") == list(zip(range(8, 12)))


def test_handles_empty_corpus_or_benchmark(spark):
    assert rows(
        measure_contamination(
            create_documents_df(spark, [(1, generate_text(0, 20))]),
            create_benchmark_df(spark, []),
        )
    ) == [(1, False, 0, 0)]
    assert rows(
        drop_contaminated(
            create_documents_df(spark, [(1, generate_text(0, 20))]),
            create_benchmark_df(spark, []),
        ),
        "doc_id",
    ) == [(1,)]
    assert (
        rows(
            measure_contamination(
                create_documents_df(spark, []),
                create_benchmark_df(spark, [(1, generate_text(0, 20))]),
            )
        )
        == []
    )
