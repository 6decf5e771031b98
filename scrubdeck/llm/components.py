"""Connected components of links that may be as many as the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import shared_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node in ``links`` (a, b).

    Each round takes the smallest label among the neighbours and then the label of
    that label, so chains shorten by half or more.  Every round is written to the shared
    checkpoint folder; a lost executor costs one round at most.
    """
    shared_root(links.sparkSession)
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = links.select(ways.alias("way")).select("way.*").toDF("node", "other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("label")))
        lower = labels.join(near, "node").select("node", F.least("component", "label").alias("via"),
                                                 F.col("component").alias("before"))
        jumped = lower.join(labels.toDF("via", "next"), "via").select(
            "node", F.least("via", "next").alias("component"), "before").checkpoint()
        changed = jumped.where("component < before").limit(1).count()
        labels = jumped.select("node", "component")
        if not changed:
            return labels
