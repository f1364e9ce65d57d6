"""Verify near-duplicate candidates by weighted Jaccard similarity, avoiding all-pairs comparison within a group.

Each candidate group has a representative node, its `head`. Every member is compared with the head, which resolves
a group of near-duplicates in linear time. Unmatched members may still be similar to each other or to a matched
member. Three exact bounds prune most of those pairs:

- Jaccard distance satisfies the triangle inequality, so similar nodes are at similar distances from the head.
- An unmatched node can share only shingles that occur elsewhere, which bounds the weight of any similar node.
- Nodes in the same connected component need no further edge.

Unmatched nodes with similar bounds form a cohort, which is compared with every member within those bounds. All
comparisons run in tiles of bounded size, so a large group is distributed over many tasks without losing edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from lotbook.llm.arrays import (
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from lotbook.llm.components import find_component_roots
from lotbook.llm.joins import join_lookup_table
from lotbook.sources.scratch import Scratch

# Each node counts as at least 512 shingles, which bounds the number of nodes per tile.
TILE_SHARE = "greatest(size, 512)"

# Unmatched nodes are grouped by component label and distance band, falling back to weight bound and distance band.
DISTANCE_BAND = "floor(distance / 0.05)"
COHORT_KEYS = (
    f"xxhash64('class', label, {DISTANCE_BAND})",
    f"xxhash64('weight', floor(ln(heaviest_match) / 0.02), {DISTANCE_BAND})",
)

NODE_METRICS_SCHEMA = "head LONG, node LONG, size LONG, distance DOUBLE, weight DOUBLE, heaviest_match DOUBLE"
GRID_KEYS = ("head", "cohort")


@dataclass(frozen=True)
class SimilarityVerifier:
    """Connects nodes with similarity of at least `threshold`, using tiles of about `tile_shingles` shingles per side."""

    threshold: float
    tile_shingles: int
    scratch: Scratch

    def class_roots(self, candidates: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return (node, root) for the connected components of similar pairs within candidate groups (head, node, size).

        `vectors` holds each node's `hashes` and `weights`, plus `shared`, the weight of its shingles that occur elsewhere.
        """
        threshold = self.threshold
        assignments = candidates.selectExpr(
            "*", "0L AS cohort", "node AS label", "node = head AS probes"
        )
        metrics = self._tiles(assignments, vectors).applyInArrow(
            lambda tile: _Tile(tile).measures(threshold), NODE_METRICS_SCHEMA
        )
        metrics = self.scratch.table(metrics)
        matched = metrics.filter(col("distance") <= 1 - threshold)
        roots = find_component_roots(
            matched.selectExpr("head AS a", "node AS b"), self.scratch
        )
        members = join_lookup_table(metrics, roots, ["node"], "left").withColumn(
            "label", coalesce("root", "node")
        )
        tiles = self._tiles(self.seat_strays(members), vectors)
        edges = tiles.applyInArrow(
            lambda tile: _Tile(tile).links(threshold), "a LONG, b LONG"
        )
        return find_component_roots(edges.union(roots), self.scratch)

    def seat_strays(self, members: DataFrame) -> DataFrame:
        """Assign unmatched nodes to cohorts as probes, and the members they could match as targets.

        `members` has the `NODE_METRICS_SCHEMA` columns plus a component `label`.
        """
        max_distance = 1 - self.threshold
        unmatched = self._in_cohorts(members.filter(col("distance") > max_distance))
        bounds = unmatched.groupBy(*GRID_KEYS).agg(
            (F.min("distance") - max_distance).alias("nearest"),
            (F.max("distance") + max_distance).alias("farthest"),
            expr("max(heaviest_match) AS heaviest"),
            expr("if(min(label) = max(label), min(label), NULL) AS only_label"),
        )
        targets = join_lookup_table(
            members, self.scratch.table(bounds), ["head"], "inner", spread_by="node"
        ).filter(
            "distance BETWEEN nearest AND farthest AND weight <= heaviest AND NOT label <=> only_label"
        )
        columns = (*GRID_KEYS, "node", "size", "label")
        return self.scratch.table(
            unmatched.selectExpr(*columns, "true AS probes").union(
                targets.selectExpr(*columns, "false")
            )
        )

    def _in_cohorts(self, unmatched: DataFrame) -> DataFrame:
        """Assign a `cohort` to unmatched nodes that share a cohort key and fill one side of a tile. The rest get 0."""
        unmatched = unmatched.selectExpr("*", "0L AS cohort")
        for key_expr in COHORT_KEYS:
            keyed = unmatched.selectExpr(
                "*", f"if(cohort = 0, {key_expr}, cohort) AS kind"
            ).drop("cohort")
            cohort_sizes = keyed.groupBy("head", "kind").agg(
                expr(f"sum({TILE_SHARE}) AS shingles")
            )
            large_cohorts = cohort_sizes.filter(
                col("shingles") >= self.tile_shingles
            ).selectExpr("head", "kind", "kind AS cohort")
            unmatched = join_lookup_table(
                keyed,
                self.scratch.table(large_cohorts),
                ["head", "kind"],
                "left",
                spread_by="node",
            )
            unmatched = unmatched.selectExpr(
                "* EXCEPT (kind, cohort)", "coalesce(cohort, 0) AS cohort"
            )
        return unmatched

    def _tiles(self, assignments: DataFrame, vectors: DataFrame) -> GroupedData:
        """Split each cohort into a grid of tiles, hash-partitioning probes across rows and targets across columns."""

        def num_splits_expr(condition: str) -> str:
            return f"least(ceil(sum({TILE_SHARE}) FILTER (WHERE {condition}) / {self.tile_shingles}), count_if({condition}))"

        grids = assignments.groupBy(*GRID_KEYS).agg(
            expr(f"{num_splits_expr('probes')} AS high"),
            expr(f"{num_splits_expr('NOT probes')} AS wide"),
        )
        grid_nodes = join_lookup_table(
            assignments,
            self.scratch.table(grids.filter("high * wide > 0")),
            GRID_KEYS,
            "inner",
            spread_by="node",
        )
        row = "pmod(xxhash64(node), high)"
        column = "pmod(xxhash64(node), wide)"
        row_tiles = f"sequence({row} * wide, ({row} + 1) * wide - 1)"
        column_tiles = f"sequence({column}, high * wide - 1, wide)"
        return (
            join_lookup_table(
                vectors, self.scratch.table(grid_nodes), ["node"], "inner"
            )
            .selectExpr(
                "* EXCEPT (high, wide)",
                f"explode(if(probes, {row_tiles}, {column_tiles})) AS tile",
            )
            .groupBy(*GRID_KEYS, "tile")
        )


class _Tile:
    """The probe nodes of one tile and the target nodes that each probe is compared with."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        hashes, self._offsets = flatten_binary_column(rows["hashes"], np.uint64)
        self._weights, _ = flatten_binary_column(rows["weights"], np.float32)
        self._totals = segment_sums(self._weights, self._offsets)
        unique_hashes, self._places = np.unique(hashes, return_inverse=True)
        self._dense = np.zeros(len(unique_hashes), np.float32)
        is_probe = rows["probes"].to_numpy()
        self._probes = np.flatnonzero(is_probe)
        self._targets = np.flatnonzero(~is_probe)
        target_sizes = np.diff(self._offsets)[self._targets]
        shingle_indices = concat_ranges(self._offsets[self._targets], target_sizes)
        self._target_offsets = lengths_to_offsets(target_sizes)
        self._target_places, self._target_weights = (
            self._places[shingle_indices],
            self._weights[shingle_indices],
        )

    def measures(self, threshold: float) -> pa.Table:
        """Return a `NODE_METRICS_SCHEMA` row for each target. The head must be the tile's only probe."""
        (head,) = self._probes
        targets = self._rows.select(["head", "node", "size", "shared"]).take(
            self._targets
        )
        weights = self._totals[self._targets]
        return pa.table(
            {
                **{name: targets[name] for name in ("head", "node", "size")},
                "distance": 1 - self._similarities(head),
                "weight": weights,
                # Similarity to a node of weight w is at most shared / (weight + w - shared).
                "heaviest_match": targets["shared"].to_numpy() * (1 + 1 / threshold)
                - weights,
            }
        )

    def links(self, threshold: float) -> pa.Table:
        """Return a spanning forest over the labels of similar pairs, so there are never more edges than nodes."""
        labels = self._rows["label"].to_numpy().copy()
        edges = []
        for probe in self._probes:
            label = labels[probe]
            if (labels[self._targets] == label).all():
                continue
            matches = self._targets[self._similarities(probe) >= threshold]
            matched_labels = list(set(labels[matches].tolist()) - {label})
            edges += [(label, other) for other in matched_labels]
            labels[np.isin(labels, matched_labels)] = label
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    def _similarities(self, probe: int) -> np.ndarray:
        probe_slice = slice(self._offsets[probe], self._offsets[probe + 1])
        self._dense[self._places[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._dense.take(self._target_places), self._target_weights
        )
        self._dense[self._places[probe_slice]] = 0
        intersection = segment_sums(min_weights, self._target_offsets)
        return intersection / (
            self._totals[probe] + self._totals[self._targets] - intersection
        )
