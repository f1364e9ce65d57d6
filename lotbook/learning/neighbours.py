"""Approximate nearest-neighbour search over ticker returns, avoiding an all-pairs comparison.

Tickers are sorted by their closest pivots, a small sample of tickers, and split into equal-sized blocks.
Each block is compared only with itself and nearby blocks, so the work is linear in the number of tickers
and a large cluster of similar tickers cannot cause task skew. The search is repeated with new pivots and
a wider window until mean similarity is close to that of an exact search on a validation sample. A window
that covers every block makes the search exact, which guarantees termination.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lotbook.learning.matrices import build_calendar, kept_returns, build_return_matrix
from lotbook.operators.numbering import with_row_numbers
from lotbook.operators.series import Batches, collect_ticker_series
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import checkpoint

NUM_NEIGHBOURS = 5
MIN_RETURNS = 60
BLOCK_SIZE = 1024
MIN_BLOCKS = 8
NUM_PIVOTS = 128
PIVOTS_IN_SORT_KEY = 3
ORDERINGS_PER_PASS = 2
VALIDATION_SAMPLE_SIZE = 128
MAX_SIMILARITY_SHORTFALL = 0.025

PAIR_SCHEMA = "ticker string, neighbour string, similarity double"


def find_similar_tickers(closes: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return (ticker, rank, neighbour, similarity), with the exact cosine similarity of the two return series."""
    norm_expr = "sqrt(aggregate(daily_return, 0D, (total, move) -> total + move * move)) AS norm"
    all_series = collect_ticker_series(kept_returns(closes)).selectExpr("*", norm_expr)
    series = checkpoint(all_series.filter(f"size(date) >= {MIN_RETURNS} AND norm > 0"))
    num_tickers = series.count()
    neighbours = _select_top_neighbours(
        create_small_df(closes.sparkSession, [], PAIR_SCHEMA)
    )
    if num_tickers < 2:
        return neighbours

    num_blocks = min(num_tickers, max(MIN_BLOCKS, math.ceil(num_tickers / block_size)))
    validation_sample = _sample(series, VALIDATION_SAMPLE_SIZE, seed=-1)
    exact_similarity = _mean_similarity(
        _select_top_neighbours(
            series.mapInArrow(_make_brute_force_search(validation_sample), PAIR_SCHEMA)
        )
    )
    for seed in itertools.count():
        blocked_series = series.join(
            _assign_blocks(series, num_tickers, num_blocks, seed), "ticker"
        )
        pairs = _search_blocks(
            blocked_series, num_blocks, reach=min(2**seed, num_blocks // 2)
        )
        neighbours = checkpoint(
            _select_top_neighbours(pairs.unionByName(neighbours.drop("rank")))
        )
        shortfall = exact_similarity - _mean_similarity(
            neighbours.filter(
                col("ticker").isin(validation_sample["ticker"].to_pylist())
            )
        )
        if (
            shortfall <= MAX_SIMILARITY_SHORTFALL
            and neighbours.count() == num_tickers * min(NUM_NEIGHBOURS, num_tickers - 1)
        ):
            return neighbours


def _select_top_neighbours(pairs: DataFrame) -> DataFrame:
    distinct_pairs = (
        pairs.repartition("ticker")
        .groupBy("ticker", "neighbour")
        .agg(expr("max(similarity) AS similarity"))
    )
    rank_expr = "row_number() OVER (PARTITION BY ticker ORDER BY similarity DESC, neighbour) AS rank"
    return distinct_pairs.selectExpr(
        "ticker", rank_expr, "neighbour", "similarity"
    ).filter(f"rank <= {NUM_NEIGHBOURS}")


def _mean_similarity(pairs: DataFrame) -> float:
    return pairs.selectExpr("avg(similarity)").first()[0]


def _sample(series: DataFrame, size: int, seed: int) -> pa.Table:
    return series.orderBy(expr(f"xxhash64(ticker, {seed})")).limit(size).toArrow()


def _assign_blocks(
    series: DataFrame, num_tickers: int, num_blocks: int, seed: int
) -> DataFrame:
    """Return the (ticker, line_up, block) assignments for one pass. Block sizes differ by at most one."""
    sample = _sample(series, NUM_PIVOTS * ORDERINGS_PER_PASS, seed)
    calendar = build_calendar(sample)
    pivot_sets = [
        *map(
            _centre_and_order_pivots,
            np.array_split(
                _normalised_return_matrix(sample, calendar), ORDERINGS_PER_PASS
            ),
        )
    ]
    sort_keys = series.mapInArrow(
        _make_sort_key_fn(pivot_sets, calendar),
        "ticker string, line_up long, sort_key long",
    )
    ranked = with_row_numbers(
        checkpoint(sort_keys), "place", ["sort_key", "ticker"], within=["line_up"]
    )
    return ranked.selectExpr(
        "ticker", "line_up", f"(place - 1) * {num_blocks} DIV {num_tickers} AS block"
    )


def _centre_and_order_pivots(pivots: np.ndarray) -> np.ndarray:
    """Mean-centre the pivots and order them greedily, following each with its most similar unvisited pivot."""
    centred = pivots - pivots.mean(axis=0)
    similarities = centred @ centred.T
    order = [0]
    while len(order) < len(pivots):
        similarities[:, order[-1]] = -np.inf
        order.append(similarities[order[-1]].argmax())
    return centred[order]


def _make_sort_key_fn(pivot_sets: Sequence[np.ndarray], calendar: np.ndarray):
    def compute_sort_keys(batches: Batches) -> Batches:
        for batch in batches:
            returns = build_return_matrix(batch, calendar)
            for ordering_id, pivots in enumerate(pivot_sets):
                closest_pivots = np.argsort(-returns @ pivots.T, axis=1)[
                    :, :PIVOTS_IN_SORT_KEY
                ]
                sort_key = (
                    closest_pivots
                    @ NUM_PIVOTS ** np.arange(closest_pivots.shape[1])[::-1]
                )
                ordering_ids = np.full(len(batch), ordering_id)
                yield pa.record_batch(
                    {
                        "ticker": batch["ticker"],
                        "line_up": ordering_ids,
                        "sort_key": sort_key,
                    }
                )

    return compute_sort_keys


def _make_brute_force_search(queries: pa.Table):
    def search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _find_nearest_neighbours(
                queries, pa.Table.from_batches([batch])
            ).to_batches()

    return search


def _search_blocks(blocked_series: DataFrame, num_blocks: int, reach: int) -> DataFrame:
    """Compare each block with itself and the blocks up to `reach` away on either side, wrapping around at the ends."""
    replicated = blocked_series.selectExpr(
        "*", f"explode(sequence({-reach}, {reach})) AS offset"
    ).selectExpr(
        "*",
        f"pmod(block - greatest(offset, 0), {num_blocks}) AS first_block",
        "abs(offset) AS distance",
    )
    group_keys = ("line_up", "first_block", "distance")
    num_partitions = max(
        blocked_series.sparkSession.sparkContext.defaultParallelism, num_blocks * reach
    )
    return (
        replicated.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(lambda group: _find_nearest_neighbours(group, group), PAIR_SCHEMA)
    )


def _find_nearest_neighbours(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the most similar candidates for each query, taking one extra to allow for a self-match."""
    calendar = build_calendar(queries)
    similarities = (
        _normalised_return_matrix(queries, calendar)
        @ _normalised_return_matrix(candidates, calendar).T
    )
    top_k = min(NUM_NEIGHBOURS + 1, len(candidates))
    rows = np.arange(len(queries)).repeat(top_k)
    columns = np.argpartition(similarities, -top_k, axis=1)[:, -top_k:].ravel()
    pairs = {
        "ticker": queries["ticker"].take(rows),
        "neighbour": candidates["ticker"].take(columns),
    }
    return pa.table({**pairs, "similarity": similarities[rows, columns]}).filter(
        pc.not_equal(*pairs.values())
    )


def _normalised_return_matrix(series: pa.Table, calendar: np.ndarray) -> np.ndarray:
    return build_return_matrix(series, calendar) / series["norm"].to_numpy()[:, None]
