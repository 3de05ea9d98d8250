"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.keys import common_keys, join_unique
from roadlake.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of ``edges`` (``a``, ``b``).

    In each round a node takes the smallest label around it, the old label's own node follows to the
    smallest new one, and labels are replaced by their labels. So a chain of n nodes ends after about
    log n rounds. Runs until nothing changes. Edges with a null are left out. Neither a node with very
    many edges nor the label of a very large component gathers its rows in one task.
    """
    both = edges.select("a", "b").dropna()
    both = checkpointed(both.union(both.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")) \
        .select("node", F.least("node", "low").alias("label"))
    labels, hubs = checkpointed(labels), checkpointed(common_keys(both, "b"))
    while True:
        around = join_unique(both, labels.withColumnRenamed("node", "b"), "b", common=hubs).groupBy("a").agg(F.min("label").alias("low"))
        near = labels.join(around, F.col("node") == F.col("a")).select("node", "label", F.least("label", "low").alias("low"))
        hooks = near.where("low < label").groupBy(F.col("label").alias("root")).agg(F.min("low").alias("lower"))
        moved = checkpointed(near.join(hooks, F.col("node") == F.col("root"), "left")
                             .select("node", "label", F.least("low", "lower").alias("low")))
        above = moved.select(F.col("node").alias("low"), F.col("low").alias("top"))
        following = checkpointed(join_unique(moved, above, "low")
                                 .select("node", F.col("top").alias("label"), (F.col("top") < F.col("label")).alias("changed")))
        labels = following.select("node", "label")
        if not following.where("changed").limit(1).count():
            return labels.withColumnRenamed("label", "component")
