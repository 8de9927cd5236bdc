"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: (node, root).

    In every round a node takes the smallest root among its neighbours and
    then its root's root, so chains halve and few rounds are needed.  Each
    round is written to shared storage, which also cuts the lineage.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        nearest = (both.join(roots.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(nearest, "node").select("node", F.col("root").alias("old"),
                                                   F.least("root", "near").alias("root"))
        jumps = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(lower.join(jumps, "root", "left")
                       .select("node", "old", F.coalesce("next", "root").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root != old").isEmpty():
            return roots
