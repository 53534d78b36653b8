"""Connected components of a distributed graph by alternating stars.

Each round rewires every node's larger neighbours to its smallest neighbour (large star) and
then its smaller neighbours likewise (small star), which keeps the components and ends with
one star per component around its smallest node (Kiveris et al., *Connected Components in
MapReduce and Beyond*, 2014). Only edges are moved; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return (
        both.join(least, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rewired = edges.join(least, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rewired.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a long, b long)`` but the roots themselves;
    ``root`` is the smallest node of its component. Loops and repeated edges are harmless."""
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        if now[0] == 0:
            break
        edges = stored(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
