"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.llm.storage import stored


def _to_smallest(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link every neighbour of a node (only the smaller ones if
    ``keep_smaller``) to the smallest of the node and its neighbours."""
    if keep_smaller:
        sides = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        sides = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("s")).select("s.*")
    least = sides.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    linked = sides.join(least, "node")
    if keep_smaller:
        linked = linked.select("least", "other").unionByName(least.select("least", F.col("node").alias("other")))
    else:
        linked = linked.where("other > node").select("least", "other")
    return linked.where("least <> other").select(F.col("least").alias("a"), F.col("other").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the component is
    its smallest node. Alternates linking each node's larger neighbours and
    then its smaller ones to the smallest node it sees, until nothing
    changes; that takes a number of passes logarithmic in the nodes. Hubs are
    reduced by partial aggregation and joined by ordinary joins, which
    adaptive execution splits."""
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        edges = stored(_to_smallest(_to_smallest(edges, False), True), "edges")
    inner = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return inner.unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
