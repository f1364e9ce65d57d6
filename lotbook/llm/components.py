"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from lotbook.llm.joins import join_lookup_table
from lotbook.sources.scratch import Scratch


def find_component_roots(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges (a, b) between numeric ids, return (node, root) for every non-root node.

    The root is the smallest id in a component, and a node's parent is its smallest neighbour. Each iteration points
    every node at its grandparent (pointer jumping) and moves all other edges to the parents of their endpoints, until
    every component is a star. Path lengths halve each time, so the number of iterations is logarithmic.
    """
    edges = scratch.table(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        parents = scratch.table(edges.groupBy("high").agg(F.min("low").alias("parent")))
        endpoints = join_lookup_table(
            edges, parents, ["high"], "inner", spread_by="low"
        )
        endpoints = join_lookup_table(
            endpoints,
            parents.toDF("low", "above_low"),
            ["low"],
            "left",
            spread_by="high",
        ).selectExpr(
            "if(low = parent, high, parent) AS a",
            "coalesce(above_low, low) AS b",
            "low != parent OR above_low IS NOT NULL AS moved",
        )
        grouped_edges = endpoints.filter("a != b").groupBy(
            expr("greatest(a, b) AS high"), expr("least(a, b) AS low")
        )
        next_edges = scratch.table(grouped_edges.agg(bool_or("moved").alias("moved")))
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "root")
