"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.runtime import materialize_as_parquet


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """Return each `node` in the edges (a, b) with its `component`, identified by a member node.

    Each iteration labels every node with its minimum neighbour, itself included, and contracts
    nodes that share a label. Iterations alternate between id order, which collapses a star around
    its smallest node in one step, and a pseudorandom order, which roughly halves any chain.
    """
    label_stack: list[DataFrame] = []
    while not label_stack or not edges.isEmpty():
        endpoints = explode(array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).withColumn("near", endpoints)
        sort_key = (
            xxhash64("near", lit(len(label_stack)))
            if len(label_stack) % 2
            else col("near")
        )
        labels = neighbours.groupBy("node").agg(
            min_by("near", sort_key).alias("component")
        )
        label_stack.append(materialize_as_parquet(labels, folder))
        contracted = rename(
            rename(edges, "a", label_stack[-1]), "b", label_stack[-1]
        ).filter("a != b")
        edges = materialize_as_parquet(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct(),
            folder,
        )

    labels = label_stack.pop()
    while label_stack:
        labels = materialize_as_parquet(
            rename(label_stack.pop(), "component", labels), folder
        )
    return labels


def rename(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(node_col), col("component").alias("_name")
    )
    joined = skew_safe_join(df, labels, [node_col])
    return joined.withColumn(node_col, coalesce("_name", node_col)).drop("_name")
