"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.workspace import cut_lineage


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Pairs `(node, other)` with the smallest id among the node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").where("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node's component by its smallest node.

    Takes two columns of node ids, in any direction; edges with a NULL end are ignored.
    Returns `node, component` for every node with an edge to another one.

    Alternates two steps until nothing changes: each node links its larger neighbours, then
    its smaller ones, to the smallest node it knows. The rounds grow with the logarithm of
    the longest path. No step gathers a node's neighbours: the smallest is found by an
    aggregation with map-side combine and joined back, where Spark splits skewed keys.
    """
    first, second = edges.columns
    edges = edges.dropna(subset=[first, second])
    edges = cut_lineage(_edges(edges.select(F.greatest(first, second), F.least(first, second))))
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))
        ).first()
        if state == before:
            break
        before = state
        both = edges.selectExpr("high AS node", "low AS other").union(edges.selectExpr("low AS node", "high AS other"))
        large = _edges(_with_lowest(both).where("other > node").select("other", "lowest"))
        small = _with_lowest(large.selectExpr("high AS node", "low AS other"))
        edges = cut_lineage(_edges(small.select("other", "lowest").union(small.select("node", "lowest"))))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots)
