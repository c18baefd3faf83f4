"""Connected components of a graph given by its links, as a loop of Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.work import Work


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only larger ones, or else smaller ones and itself) to its least neighbour."""
    both = links if not larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame, work: Work) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its least node.

    ``links`` has columns ``a`` and ``b``.  Large and small stars alternate until every node
    has one link to the least node of its component and no other; each pass joins links with one
    least neighbour per node, so a node with very many links costs no more than these links.
    """
    now = work.table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        upper, lower = F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))
        nodes = now.select(F.explode(F.array(upper, lower)).alias("end")).groupBy("end.node").agg(F.max("end.up").alias("up"), F.count(F.lit(1)).alias("n"))
        if not nodes.agg(F.count_if((F.col("up") == 1) & (F.col("n") > 1))).first()[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before, now = now, work.table(_stars(_stars(now, larger_only=True), larger_only=False))
        work.drop(before)
