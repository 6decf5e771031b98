"""Frequencies, distinct values and their approximate forms.

Counts are grouped aggregations with map-side partial aggregation: each task
reduces its rows to one counter per distinct value before the exchange, so a
value holding a third of all rows costs one counter per task, not a third of
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, out: str = "n", keep_null: bool = False,
                 alias: str | None = None) -> DataFrame:
    """Rows per distinct exact value of ``column``; null excluded unless ``keep_null``."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(F.col(column).alias(alias or column)).agg(F.count(F.lit(1)).alias(out))


def distinct_count(df: DataFrame, column: str, out: str = "n_distinct") -> DataFrame:
    """Distinct values of ``column``, null counted as one value when present."""
    return (df.agg(F.count_distinct(column).alias("__nn"),
                   F.max(F.when(F.col(column).isNull(), 1).otherwise(0)).alias("__null"))
            .select((F.col("__nn") + F.coalesce(F.col("__null"), F.lit(0))).cast("bigint").alias(out)))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values, plus the exact non-null count."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("estimate"),
                  F.count(column).alias("n_rows"))


def approx_heavy_hitters(df: DataFrame, column: str, support: float = 0.0075,
                         max_items_tracked: int = 10000, out: str = "n_estimate") -> DataFrame:
    """Values holding at least ``support`` of the non-null rows, with estimated counts.

    Uses Spark's frequent-items sketch (``approx_top_k``); each task keeps a
    bounded sketch, and sketches merge in the final aggregate.  With
    ``max_items_tracked`` slots the count error is at most about
    ``3.5 N / max_items_tracked``; at least ``1/support`` candidates are kept.
    """
    k = max(int(1 / support) + 1, 10)
    tracked = max(max_items_tracked, 2 * k)
    sketch = df.where(F.col(column).isNotNull()).agg(
        F.count(F.lit(1)).alias("__n"),
        F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("__top"))
    items = sketch.select("__n", F.inline("__top"))
    return (items.where(F.col("count") >= F.lit(support) * F.col("__n"))
            .select(F.col("item").alias(column), F.col("count").cast("bigint").alias(out)))
