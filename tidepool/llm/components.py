"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, root``: the smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Each round hangs every node's larger and then
    its smaller neighbours on the smallest node next to it, until only stars are left. That
    takes a number of rounds logarithmic in the size of the components, and a node with very
    many links costs one minimum and a join that can be split, never one list. Every round is
    stored, so a lost executor repeats one round at most.
    """
    edges = stored(
        links.where("a <> b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct(),
        "components",
    )
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(edges.distinct(), "components")
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(
            edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .where("a <> b").union(low).distinct(),
            "components",
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
