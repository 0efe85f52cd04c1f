"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; a component is its smallest node.

    In each round every node takes the smallest label among its neighbours and then the
    label of the node that its label names, so the rounds grow with the logarithm of the
    longest chain.  Rounds end when no label changes.
    """
    checkpoint_root(links.sparkSession)
    links = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select(
        "node", F.least("node", "label").alias("label")
    ).checkpoint()
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        better = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("via")
        )
        named = labels.select(F.col("node").alias("via"), F.col("label").alias("jump"))
        moved = better.join(named, "via").select("node", "old", F.least("via", "jump").alias("label")).checkpoint()
        labels = moved.select("node", "label")
        if moved.where(F.col("old") != F.col("label")).isEmpty():
            return labels.withColumnRenamed("label", "component")
