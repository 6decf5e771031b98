"""Global positions and running totals without a single-partition window.

A window with no ``PARTITION BY`` moves every row into one task.  Instead:

1. range-sort the rows across the cluster (``orderBy``: sampled range
   partitioning, each task sorts its own range);
2. tag each row with ``monotonically_increasing_id`` - partition index in the
   high bits, position inside the partition in the low bits - and checkpoint,
   so the layout is fixed in the shared checkpoint folder and a lost executor
   cannot reshuffle it;
3. total each partition (one row per partition), turn the totals into offsets
   with a window over those few rows, and broadcast them back.

Position = partition offset + position in partition.  Weighted running totals
add a window per partition (ordered by the tag), which splits the work by the
range partitions rather than by key.  Callers add tie-breaking columns to the
sort so that a value holding a third of all rows still spreads over many ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import shared_root

_LOW_BITS = 33


def _tagged(df: DataFrame, order) -> DataFrame:
    shared_root(df.sparkSession)  # makes sure a checkpoint folder is set
    tagged = df.orderBy(*order).withColumn("__tag", F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    return (fixed.withColumn("__part", F.shiftright(F.col("__tag"), _LOW_BITS))
            .withColumn("__local", F.col("__tag").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))


def _offsets(tagged: DataFrame, weight) -> DataFrame:
    sizes = tagged.groupBy("__part").agg(F.sum(weight).alias("__size"))
    # one row per partition of the sorted data: a bounded, tiny window
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))


def global_row_number(df: DataFrame, order, out: str = "rank") -> DataFrame:
    """``df`` with ``out`` = 1-based position of the row in ``order``."""
    tagged = _tagged(df, order)
    offsets = F.broadcast(_offsets(tagged, F.lit(1)))
    ranked = tagged.join(offsets, "__part").withColumn(
        out, (F.col("__offset") + F.col("__local") + 1).cast("bigint"))
    return ranked.drop("__tag", "__part", "__local", "__offset")


def running_total(df: DataFrame, order, weight: str, out: str = "running") -> DataFrame:
    """``df`` with ``out`` = sum of ``weight`` over all rows up to and including this one."""
    tagged = _tagged(df, order)
    offsets = F.broadcast(_offsets(tagged, F.col(weight)))
    within = Window.partitionBy("__part").orderBy("__local").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (tagged.join(offsets, "__part")
              .withColumn(out, F.col("__offset") + F.sum(weight).over(within)))
    return ranked.drop("__tag", "__part", "__local", "__offset")


def average_ranks(counts: DataFrame, group: str, value: str, count: str,
                  out: str = "avg_rank") -> DataFrame:
    """Tie-averaged ranks of ``value`` within each ``group`` from (group, value, count) rows.

    A value seen ``c`` times after ``b`` smaller values (within its group)
    takes positions b+1..b+c, so its rank is ``b + (c + 1) / 2``.
    """
    run = running_total(counts, [group, value], count, "__cum")
    totals = counts.groupBy(group).agg(F.sum(count).alias("__gtotal"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    # one row per group: bounded by the number of groups
    starts = totals.select(group, F.coalesce(F.sum("__gtotal").over(before), F.lit(0)).alias("__gstart"))
    ranked = run.join(F.broadcast(starts), group)
    return ranked.select(group, value, count,
                         (F.col("__cum") - F.col("__gstart") - (F.col(count) - 1) / 2.0).alias(out))
