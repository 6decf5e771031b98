"""Repairs of numeric columns: range checks and group-median fills.

A group median is a grouped aggregate over value counts, joined back to the rows on
the group keys.  The join, not a window, is used on purpose: a window over
(brand, model) would sort every row of a hot group in one task and would
treat null keys as a group; the aggregate collapses each task's rows first, and
rows with a null key simply find no median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import MAX_BROADCAST_ROWS, sized_broadcast
from .quantiles import value_counts


def valid_range(c: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """True where ``c`` is non-null, not NaN and within [lo, hi] (either bound optional)."""
    cond = c.isNotNull() & ~F.isnan(c)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def group_medians(df: DataFrame, column: str, keys: list[str], valid: Column | None = None,
                  median: str = "median", count: str = "n_valid") -> DataFrame:
    """Per group with all keys non-null: the count and median of valid values.

    Groups whose values are all invalid are kept with count 0 and a null median.
    """
    valid = F.col(column).isNotNull() if valid is None else valid
    value = F.when(valid, F.col(column).cast("double"))
    keyed = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return keyed.groupBy(*keys).agg(F.count(value).alias(count), F.median(value).alias(median))


def fill_with_group_median(df: DataFrame, column: str, keys: list[str],
                           valid: Column | None = None, replace: Column | None = None,
                           max_groups: int | None = None) -> DataFrame:
    """Replace ``column`` by its group median where ``replace`` holds (default: where null).

    Medians come from :func:`group_medians` over the rows where ``valid`` holds.
    Rows with a null key, or in a group without valid values, get null.
    Column order is unchanged.

    ``max_groups`` is a proven upper bound on the number of groups (for keys
    drawn from dictionaries, the product of their target counts).  Within the
    broadcast limit the medians are broadcast without running them twice;
    without a bound their size is checked first; above the limit the join is
    left to the planner (sort-merge, with adaptive skew splitting).
    """
    replace = F.col(column).isNull() if replace is None else replace
    medians = group_medians(df, column, keys, valid, median="__median").drop("n_valid")
    if max_groups is None:
        medians = sized_broadcast(medians)
    elif max_groups <= MAX_BROADCAST_ROWS:
        medians = F.broadcast(medians)
    flagged = df.withColumn("__replace", replace)
    joined = flagged.join(medians, on=keys, how="left")
    out = joined.withColumn(column, F.when(F.col("__replace"), F.col("__median"))
                            .otherwise(F.col(column)))
    return out.select(*df.columns)


def fill_with_medians(df: DataFrame, columns: list[str], keys: list[str], max_groups: int) -> DataFrame:
    """Fill the nulls of several numeric ``columns`` with the median of the row's group.

    Rows with a null key, or in a group without values, stay null.  ``max_groups`` is as
    in :func:`fill_with_group_median`.
    """
    keyed = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    long = keyed.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("__column"), F.col(c).alias("__v"))
                                                  for c in columns])))
    medians = value_counts(long.where("__v IS NOT NULL"), [*keys, "__column"], "__v").groupBy(*keys).agg(*[
        F.percentile(F.when(F.col("__column") == c, F.col("__v")), F.lit(0.5), F.col("__c")).alias(f"__median_{c}")
        for c in columns])
    joined = df.join(F.broadcast(medians) if max_groups <= MAX_BROADCAST_ROWS else medians, keys, "left")
    return joined.select(*[F.coalesce(c, f"__median_{c}").alias(c) if c in columns else c for c in df.columns])


def above(c: Column, bound: float) -> Column:
    """True where ``c`` is a number above ``bound``; null and NaN never qualify.

    The comparison comes first so that it is pushed into the Parquet scan.
    """
    return (c > F.lit(bound)) & ~F.isnan(c)


def drop_out_of_range(df: DataFrame, column: str, lo: float | None = None,
                      hi: float | None = None) -> DataFrame:
    """Keep rows whose ``column`` is missing (null or NaN) or within [lo, hi]."""
    c = F.col(column)
    return df.where(c.isNull() | F.isnan(c) | valid_range(c, lo, hi))


def drop_unidentified(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where every one of ``columns`` is null."""
    return df.dropna(how="all", subset=columns)
