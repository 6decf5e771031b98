"""Distribution tables: equal-width histograms, kernel density curves, box plots.

Each report needs bounds or quartiles before it can place values, so it runs
as two passes: a first global aggregate gives one small row of statistics per
column (a proven size: one row per column), which is broadcast; the second
pass aggregates the values against it.  Both passes are single ``agg`` calls
with map-side partial aggregation; no pairing of values, no per-value driver loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row statistics frame to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row); it is broadcast,
    so this is a projection of ``df``, not a pairing of two tables.
    """
    return df.join(F.broadcast(one_row), how="cross")


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the non-null values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"`{c}`").cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def histogram_bounds(values: DataFrame, bins: int) -> DataFrame:
    """Per column: lo, hi (widened by 0.5 when equal) and width over (column_name, value)."""
    stats = values.groupBy("column_name").agg(F.min("value").alias("vmin"),
                                              F.max("value").alias("vmax"))
    same = F.col("vmin") == F.col("vmax")
    return (stats.select("column_name",
                         F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo"),
                         F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi"))
            .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))))


def histograms(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Equal-width histograms of several columns: (column_name, bin, lower, upper, n).

    Bin of x is ``floor((x - lo) / width)`` capped at ``bins - 1``, so every bin
    is [lower, upper) except the last, which also holds the maximum.  Empty
    bins are kept; a column with no value has no rows.
    """
    values = _long(df, columns)
    bounds = F.broadcast(histogram_bounds(values, bins))
    placed = values.join(bounds, "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")),
                F.lit(bins - 1)).cast("int").alias("bin"))
    counts = placed.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("column_name", "lo", "width",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of one column: (bin, lower, upper, n)."""
    return histograms(df, [column], bins).drop("column_name")


def kernel_density(df: DataFrame, column: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of ``column`` on ``points`` equally spaced points.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` (s the sample standard
    deviation).  Values are first reduced to (value, count) pairs.  Each pair
    then yields its contribution to every point as one array (a higher-order
    ``transform``, in generated code), the arrays are exploded by position and
    summed per point - a partial aggregate, so each task ships ``points`` sums.
    ``count_scale`` rescales the curve to the height of a ``bins``-bin
    histogram.  No rows when fewer than two values or zero spread.
    """
    x = F.col(f"`{column}`").cast("double")
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    weighted = values.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    stats = weighted.agg(F.sum("w").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
                         F.sum(F.col("w") * F.col("v")).alias("sx"))
    spread = (with_row(weighted, stats)
              .agg(F.first("n").alias("n"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
                   F.sum(F.col("w") * (F.col("v") - F.col("sx") / F.col("n")) ** 2).alias("ss")))
    params = (spread.where(F.col("n") >= 2)
              .withColumn("s", F.sqrt(F.col("ss") / (F.col("n") - 1)))
              .where(F.col("s") > 0)
              .withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
              .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))))
    grid = F.sequence(F.lit(0), F.lit(points - 1))

    def contribution(i):
        z = (F.col("lo") + i * F.col("step") - F.col("v")) / F.col("h")
        return F.col("w") * F.exp(-(z * z) / 2.0)

    spread_out = with_row(weighted, params).select(
        "n", "lo", "hi", "h", "step", F.posexplode(F.transform(grid, contribution)).alias("point", "k"))
    curve = spread_out.groupBy("point", "n", "lo", "hi", "h", "step").agg(F.sum("k").alias("k"))
    density = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return curve.select(F.col("point").cast("int").alias("point"),
                        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
                        density.alias("density"),
                        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
                        .alias("count_scale"))


def box_statistics(df: DataFrame, columns: list[str], exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics per column.

    (column_name, n, q1, median, q3, iqr, lower_fence, upper_fence,
    lower_whisker, upper_whisker, n_outliers).  Whiskers are the furthest data
    values inside the 1.5 IQR fences.  First pass: quartiles of every column
    (:func:`scrubdeck.operators.profile.column_quartiles`); second pass: the
    values, one (column, value) row each, against the broadcast fences (one row
    per column), with conditional min / max / count per column.
    """
    from .profile import column_quartiles
    quart = column_quartiles(df, columns, exact, accuracy)
    iqr = F.col("q75") - F.col("q25")
    fences = quart.select("column_name", "n", F.col("q25").alias("q1"), F.col("q50").alias("median"),
                          F.col("q75").alias("q3"), iqr.alias("iqr"),
                          (F.col("q25") - 1.5 * iqr).alias("lower_fence"),
                          (F.col("q75") + 1.5 * iqr).alias("upper_fence"))
    values = _long(df, columns).join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")),
                                     "column_name")
    v, lf, uf = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    tails = values.groupBy("column_name").agg(
        F.min(F.when(v >= lf, v)).alias("lower_whisker"), F.max(F.when(v <= uf, v)).alias("upper_whisker"),
        F.count_if((v < lf) | (v > uf)).alias("n_outliers"))
    out = fences.join(tails, "column_name", "left")
    return out.select("column_name", "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                      "lower_whisker", "upper_whisker",
                      F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"))


def box_outliers(df: DataFrame, column: str, keep: list[str], exact: bool = True) -> DataFrame:
    """Rows whose ``column`` lies outside the 1.5 IQR fences, with side 'low' or 'high'."""
    from .profile import column_quartiles
    x = F.col(f"`{column}`").cast("double")
    quart = column_quartiles(df, [column], exact)
    fences = quart.select((F.col("q25") - 1.5 * (F.col("q75") - F.col("q25"))).alias("__lf"),
                          (F.col("q75") + 1.5 * (F.col("q75") - F.col("q25"))).alias("__uf"))
    flagged = with_row(df, fences).withColumn(
        "side", F.when(x < F.col("__lf"), "low").when(x > F.col("__uf"), "high"))
    return flagged.where(F.col("side").isNotNull()).select(*keep, "side")
