"""The nearest rows of the same group along one number, ties included.

Sorting a group in one task fails once a group holds a third of all rows.  Here all groups
lie in one order over the cluster, (group, position), and running totals number the positions along it.
Consecutive ones are put into blocks of BLOCK.  Each query knows its own place in the numbering, so the
``k`` positions below and above it lie in its block or a neighbouring one: it meets two blocks at most,
whatever the size of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import running_total

BLOCK = 32


def nearest(points: DataFrame, queries: DataFrame, group: str, position: str, value: str, k: int) -> DataFrame:
    """For each distinct query (``group``, ``position``) the ``k`` nearest points of its group, and all that tie with the last.

    Points are rows with ``group``, a numeric ``position`` and ``value``; repeated rows count each.  Rows with a
    null group or position take no part.  Returns ``group``, ``position``, ``n`` (points found),
    ``reach`` (their greatest distance) and ``found``: an array of (value, c), c times each value.  Queries without
    points have no row.
    """
    if 2 * k > BLOCK:
        raise ValueError(f"k may be at most {BLOCK // 2}")
    whole = F.col(group).isNotNull() & F.col(position).isNotNull()
    # -0.0 is 0.0
    g, at = F.col(group).alias("g"), (F.col(position).cast("double") + F.lit(0.0)).alias("at")
    held = (points.where(whole).groupBy(g, at, F.col(value).alias("value")).agg(F.count("*").alias("c"))
            .groupBy("g", "at").agg(F.sum("c").alias("n"), F.collect_list(F.struct("value", "c")).alias("values")))
    asked = queries.where(whole).select(g, at).distinct()
    stream = (held.select("g", "at", "n", "values", F.lit(1).alias("one"))
              .unionByName(asked.withColumn("one", F.lit(0)), allowMissingColumns=True))
    numbered = running_total(stream, ["g", "at", F.desc("one")], "one", "place")  # a point comes before its own queries
    blocks = (numbered.where("one = 1").groupBy(F.floor((F.col("place") - 1) / BLOCK).alias("block"))
              .agg(F.collect_list(F.struct("g", "at", "place", "n", "values")).alias("points")))
    near = F.array(*[F.floor((F.col("place") + d) / BLOCK) for d in (-k, k - 1)])
    met = (numbered.where("one = 0").select("g", "at", "place", F.explode(F.array_distinct(near)).alias("block"))
           .join(blocks, "block").select("g", "at", F.transform(
               F.filter("points", lambda p: (p["g"] == F.col("g")) & (F.abs(p["place"] - F.col("place") - 0.5) <= k)),
               lambda p: F.struct(p["at"].alias("at"), p["n"].alias("n"), p["values"].alias("values"))).alias("points"))
           .groupBy("g", "at").agg(F.flatten(F.collect_list("points")).alias("points")))
    by_distance = F.array_sort(F.transform("points", lambda p: F.struct(
        F.abs(p["at"] - F.col("at")).alias("away"), p["n"].alias("n"), p["values"].alias("values"))))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("reach"))
    reach = F.aggregate("near", start, lambda s, p: F.when(s["n"] >= k, s).otherwise(
        F.struct((s["n"] + p["n"]).alias("n"), p["away"].alias("reach"))))["reach"]
    chosen = (met.select("g", "at", by_distance.alias("near")).where(F.size("near") > 0).withColumn("reach", reach)
              .withColumn("near", F.filter("near", lambda p: p["away"] <= F.col("reach"))))
    return chosen.select(
        F.col("g").alias(group), F.col("at").alias(position),
        F.aggregate("near", F.lit(0).cast("bigint"), lambda s, p: s + p["n"]).alias("n"), "reach",
        F.flatten(F.transform("near", lambda p: p["values"])).alias("found"))


def counted_median(found: Column, total: Column) -> Column:
    """The middle of the numbers in an array of (value, c), each value c times; the mean of the two middle ones if even.

    ``total`` is the sum of all c.
    """
    ordered = F.array_sort(found)

    def value_at(rank):
        start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("double").alias("value"))
        return F.aggregate(ordered, start, lambda s, x: F.when(s["n"] > rank, s).otherwise(
            F.struct((s["n"] + x["c"]).alias("n"), x["value"].cast("double").alias("value"))))["value"]

    return (value_at(F.floor((total - 1) / 2)) + value_at(F.floor(total / 2))) / 2
