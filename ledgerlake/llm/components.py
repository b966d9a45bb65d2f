"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import saved


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, label`` for each node of the links ``(a, b)``; the label is some node of the component, the same for all of it.

    In each round every node joins the neighbour, or itself, that comes first
    in a random order of the nodes, and the links are drawn anew between the
    joined nodes, until none is left.  Two rounds share an order, which is
    enough for a star; then it changes, so a long chain shrinks by a constant
    factor like any other component.  All steps are joins and aggregates; a
    node with very many links is split.
    """
    edges = saved(links.where("a != b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.lit(len(steps) // 2)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", order).alias("place"), "b")).alias("x"))
        step = saved(first.select(F.col("a").alias("node"), F.when(F.col("x.place") < F.xxhash64("a", order), F.col("x.b")).otherwise(F.col("a")).alias("label")))
        edges = saved(relabelled(relabelled(edges, "a", step), "b", step).where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        steps.append(step)
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    # from the last round back: each table is much smaller than the one before
    labels = steps.pop()
    while steps:
        labels = relabelled(steps.pop(), "label", labels)
    return saved(labels)


def relabelled(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """``df`` with the nodes in a column replaced by their labels; nodes without one stay."""
    known = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    return df.join(known, column, "left").withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for each node of the links ``(a, b)``; the label is the component's smallest node."""
    labels = linked_groups(links)
    smallest = saved(labels.groupBy("label").agg(F.min("node").alias("smallest")))
    return labels.join(smallest, "label").select("node", F.col("smallest").alias("label"))
