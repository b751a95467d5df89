"""Connected components of a large graph, by label passing over joins.

Only the nodes that have a link take part. Every round gives each node the
smallest label among itself and its neighbours and then follows labels one step
(pointer jumping), so the number of rounds grows with the logarithm of the longest
chain. State is cut with ``checkpoint()`` after every round and survives lost
executors; nothing but a change count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for links in ``a`` and ``b``.

    Self links, repeated links and null ends change nothing; an empty table gives an
    empty result.
    """
    known = links.where("a is not null and b is not null and a <> b").select("a", "b")
    # Both directions come from one reading of a link, so they agree even if the links are computed anew.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = known.select(ways).select("way.a", "way.b").distinct().checkpoint()
    labels = (
        both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        .withColumnRenamed("a", "node").checkpoint()
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a").agg(F.min("root").alias("near"))
        )
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root")
        )
        ahead = labels.select(F.col("node").alias("at"), F.col("root").alias("next"))
        moved = (
            lower.join(ahead, lower["root"] == ahead["at"])
            .select("node", "old", F.least("root", "next").alias("root"))
            .checkpoint()
        )
        changed = moved.where("root <> old").limit(1).count()
        labels = moved.select("node", "root")
        if not changed:
            return labels
