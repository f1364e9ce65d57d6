"""Tests comparing near-duplicate detection with brute force, and weighted MinHash with exact Jaccard similarity."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lotbook.llm import queries
from lotbook.llm.circles import NODE_METRICS_SCHEMA, SimilarityVerifier
from lotbook.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from lotbook.llm.weighted_minhash import compute_weighted_minhash
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import Scratch
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.samples import rows


def cluster_by_brute_force(texts: list[str]) -> list[int]:
    """Return, for each text, the index of the first text in its near-duplicate cluster."""
    tokenized_docs = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_docs
    ]
    doc_frequency = Counter(itertools.chain(*shingle_counts))
    smoothing = 1 + 0.01 * len(texts)
    idf = {
        key: 1 + math.log((len(texts) + smoothing) / (count + smoothing))
        for key, count in doc_frequency.items()
    }
    total_weights = [
        sum(count * idf[key] for key, count in counts.items())
        for counts in shingle_counts
    ]
    shared_shingles = [
        {key for key in counts if doc_frequency[key] > 1} for counts in shingle_counts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        intersection = sum(
            min(shingle_counts[a][key], shingle_counts[b][key]) * idf[key]
            for key in shared_shingles[a] & shared_shingles[b]
        )
        if intersection >= 0.8 * (total_weights[a] + total_weights[b] - intersection):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("size, spread", [(5, 1.0), (1500, 0.3), (1500, 2.0)])
def test_minhash_match_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    hashes = rng.integers(2**64, size=size, dtype=np.uint64)
    left, right = rng.lognormal(0, spread, (2, size)).astype(np.float32)
    match_rate = np.mean(
        compute_weighted_minhash(hashes, left, 4000)
        == compute_weighted_minhash(hashes, right, 4000)
    )
    assert match_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
    )


def test_query_matches_brute_force_clusters(spark, corpus_dir):
    doc_ids, texts = zip(
        *rows(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    )
    cluster_ids = [doc_ids[root_index] for root_index in cluster_by_brute_force(texts)]
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in zip(doc_ids, cluster_ids)
    ]
    assert len(set(cluster_ids)) < len(set(texts))
    assert rows(queries.near_duplicate_classes(spark, corpus_dir)) == expected


def test_large_group_with_outliers_and_edit_chains_matches_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(1)
    base_text = generate_text(0, 300)
    variants = [
        replace_words(base_text, rng.sample(range(300), rng.randrange(12)), f"v{n}x")
        for n in range(90)
    ]
    derived_variants = [
        replace_words(text, [rng.randrange(300)], "o") for text in variants[:30]
    ]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, n: replace_words(text, range(n * 5, 300, 75)),
            initial=base_text,
        )
    )
    texts = [
        *(generate_text(n, 60) for n in range(1, 200)),
        *variants,
        *derived_variants,
        *edit_chain,
        *[base_text] * 20,
    ]
    small_block_settings = NearDedupSettings(block_bytes=40_000, tile_shingles=20_000)
    actual = rows(
        find_near_duplicates(
            create_documents_df(spark, enumerate(texts)), small_block_settings
        ),
        "doc_id",
        "class_id",
    )
    assert actual == list(enumerate(cluster_by_brute_force(texts)))


def test_pruning_preserves_matches_among_divergent_versions_and_truncated_copies(spark):
    rng = random.Random(2)
    base_text = generate_text(0, 300)
    versions = [
        base_text,
        replace_words(base_text, range(100, 150), "second"),
        replace_words(base_text, range(200, 232), "third"),
    ]
    texts = [
        replace_words(
            versions[n % 3], rng.sample(range(300), rng.randrange(9)), f"v{n}x"
        )
        for n in range(150)
    ]
    texts += [" ".join(text.split()[rng.randrange(50) :]) for text in texts[:40]]
    texts += [generate_text(n, 20) for n in range(1, 500)]
    clusters_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)),
        NearDedupSettings(tile_shingles=4096),
    )
    assert rows(clusters_df, "doc_id", "class_id") == list(
        enumerate(cluster_by_brute_force(texts))
    )


def test_comparisons_stay_linear_for_candidate_group_with_multiple_clusters_and_heavy_edits(
    spark,
):
    uniform = random.Random(3).uniform
    # (distance, weight, maximum match weight, label); an isolated node is labeled with its own ID.
    main_cluster = [
        (uniform(0, 0.15), uniform(100, 110), 115.0, 0) for _ in range(3000)
    ]
    distant_cluster = [
        (uniform(0.4, 0.5), uniform(100, 110), 115.0, -1) for _ in range(3000)
    ]
    heavily_edited = [
        (uniform(0.21, 0.24), uniform(116, 120), uniform(91, 93), None)
        for _ in range(3000)
    ]
    edge_cases = [(0.22, 100.0, 125.0, None), (0.16, 85.0, 106.0, 0)]
    node_metrics = enumerate(
        [*main_cluster, *distant_cluster, *heavily_edited, *edge_cases], 1
    )
    members = [
        (0, node, 100, *metrics, node if label is None else label)
        for node, (*metrics, label) in node_metrics
    ]
    with Scratch(spark) as scratch:
        assignments_df = SimilarityVerifier(0.8, 4096, scratch).seat_strays(
            create_small_df(spark, members, f"{NODE_METRICS_SCHEMA}, label LONG")
        )
        side_counts = Counter(rows(assignments_df, "cohort", "probes"))
    cohorts = {cohort for cohort, _ in side_counts}
    assert sum(side_counts[cohort, True] for cohort in cohorts) == 6001
    assert sum(
        side_counts[cohort, True] * side_counts[cohort, False] for cohort in cohorts
    ) < 10 * len(members)


def test_boilerplate_and_repetition_do_not_cause_false_positives(spark):
    boilerplate = generate_text(0, 200)
    repeated_phrase = generate_text(1, 20)
    texts = [f"{boilerplate} {generate_text(n, 15)}" for n in range(2, 40)] + [
        f"{repeated_phrase} " * 2,
        f"{repeated_phrase} " * 9,
    ]
    assert (
        find_near_duplicates(create_documents_df(spark, enumerate(texts)))
        .filter("class_size > 1")
        .isEmpty()
    )


def test_keeps_one_document_per_cluster_for_edge_cases(spark):
    docs_df = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, replace_words(generate_text(7, 250_000), [0, 1000])),
            (9, "Nameless, WORDS here!"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        zip([-(2**63), 1, 3, 4, 5, 5, 6, 7, 9])
    )


def test_empty_input_returns_no_clusters(spark):
    assert rows(find_near_duplicates(create_documents_df(spark, []))) == []
