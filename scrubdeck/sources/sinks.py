"""Writers for report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.distribution import with_row


def write_frequency_json(counts: DataFrame, key: str, count: str, path: str) -> None:
    """Write ``counts`` as a single JSON object ``{key: count, ...}``, largest count first.

    The entries are range-sorted across the cluster; one writer task then
    streams them, in order, as one text file (``path``/part-*), one entry per
    line.  The first entry - found by a global ``min_by`` - opens the object
    and the others lead with a comma, so no task ever holds the whole object.
    Ties in count are written in key order.
    """
    entries = counts.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), F.col(count).cast("bigint").alias("c"))
    first = entries.agg(F.min_by("k", F.struct(-F.col("c"), F.col("k"))).alias("first_k"))
    pair = F.concat(F.to_json(F.array(F.col("k"))).substr(F.lit(2), F.length(F.to_json(F.array(F.col("k")))) - 2),
                    F.lit(":"), F.col("c").cast("string"))
    lines = (with_row(entries, first)
             .select(F.when(F.col("k") == F.col("first_k"), F.concat(F.lit("{"), pair))
                     .otherwise(F.concat(F.lit(","), pair)).alias("value"),
                     F.lit(1).alias("part"), (-F.col("c")).alias("o1"), F.col("k").alias("o2")))
    closing = first.select(F.when(F.col("first_k").isNull(), F.lit("{}")).otherwise(F.lit("}"))
                           .alias("value"), F.lit(2).alias("part"),
                           F.lit(None).cast("bigint").alias("o1"), F.lit(None).cast("string").alias("o2"))
    ordered = lines.unionByName(closing).repartition(1).sortWithinPartitions("part", "o1", "o2")
    ordered.select("value").write.mode("errorifexists").text(path)


def read_frequency_json(spark: SparkSession, path: str, key: str = "key",
                        count: str = "n") -> DataFrame:
    """Read a frequency JSON object back as ``(position, key, count)`` rows in file order."""
    doc = spark.read.text(path, wholetext=True)
    return doc.select(F.posexplode(F.from_json("value", "map<string,bigint>"))).select(
        (F.col("pos") + 1).alias("position"), F.col("key").alias(key), F.col("value").alias(count))
