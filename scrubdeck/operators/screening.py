"""Feature screens: reproducible splits, rank correlation and chi-square tests.

All statistics are built from grouped counts, so rows are reduced on the
executors before anything moves, and global ranks come from the distributed
running totals of :mod:`scrubdeck.operators.ranking` (no single-task window).
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..workspace import shared_root
from .binning import explaining_bands
from .ranking import average_ranks

SPLIT_BUCKETS = 1_000_000
#: Numbers are compared with texts by so many bands of their values.
BANDS = 20


def hash_part(key: Column, fraction: float, seed: int, held_out: str = "validation",
              kept: str = "train") -> Column:
    """'validation' for about ``fraction`` of key values, else 'train'.

    The part depends only on the key and the seed (64-bit xxHash), so equal keys
    share a part and the split is the same on any cluster or partitioning.
    """
    bucket = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < F.lit(int(round(fraction * SPLIT_BUCKETS))), F.lit(held_out)).otherwise(F.lit(kept))


def spearman(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Spearman rank correlation of each feature with ``target``: (feature, n, rho).

    Per feature, over rows where both are non-null: tie-averaged ranks of each
    column, then the Pearson correlation of the ranks.  Null when n < 2 or a
    rank column is constant.

    Rows are first reduced to distinct (feature, x, y) pairs with counts
    (partial aggregation), ranks come from the value counts, and the weighted
    sums run over the pairs.  Tie-averaged ranks of n values always have mean
    (n + 1) / 2, so the sums are taken over exactly centred ranks.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("x"),
                               F.col(f"`{target}`").cast("double").alias("y")) for f in features])
    long = df.select(F.inline(pairs)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    # every later step reads the pair counts: fix them once in the shared checkpoint folder
    shared_root(df.sparkSession)
    joint = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("c")).checkpoint(eager=True)
    x_counts = joint.groupBy("feature", "x").agg(F.sum("c").alias("c"))
    y_counts = joint.groupBy("feature", "y").agg(F.sum("c").alias("c"))
    x_ranks = average_ranks(x_counts, "feature", "x", "c", "rx").drop("c")
    y_ranks = average_ranks(y_counts, "feature", "y", "c", "ry").drop("c")
    sizes = joint.groupBy("feature").agg(F.sum("c").alias("n"))
    ranked = (joint.join(x_ranks, ["feature", "x"]).join(y_ranks, ["feature", "y"])
              .join(F.broadcast(sizes), "feature"))
    mid = (F.col("n") + 1) / 2.0
    dx, dy, c = F.col("rx") - mid, F.col("ry") - mid, F.col("c")
    stats = ranked.groupBy("feature").agg(F.first("n").alias("n"), F.sum(c * dx * dy).alias("sxy"),
                                          F.sum(c * dx * dx).alias("sxx"), F.sum(c * dy * dy).alias("syy"))
    rho = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
                 F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    present = stats.select("feature", "n", rho.alias("rho"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(present, "feature", "left").select(
        "feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rho")


def association(df: DataFrame, numbers: list[str], texts: list[str], target: str) -> DataFrame:
    """How much of the variation of ``target`` each feature explains: (feature, n_groups, association).

    One measure for all: the squared correlation ratio, between the values of a text or the bands of a number
    that explain most.  Missing values are a group of their own.  It is corrected for the number of groups, since
    many small groups explain something by chance; only a feature that leaves nothing unexplained has 1.
    Null when the target does not vary.
    """
    df = df.where(F.col(target).isNotNull())
    listed = lambda names, kind: F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value"), F.col(target).alias("target")) for c in names]))
    groups = []
    if numbers:
        groups.append(explaining_bands(df.select(listed(numbers, "double")), "feature", "value", "target", BANDS).select("feature", "n", "mean"))
    if texts:
        groups.append(df.select(listed(texts, "string")).groupBy("feature", "value")
                      .agg(F.count(F.lit(1)).alias("n"), F.avg("target").alias("mean")).select("feature", "n", "mean"))
    whole = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(target).alias("middle"), F.var_pop(target).alias("variance"))
    between = (reduce(DataFrame.unionByName, groups).join(F.broadcast(whole))  # one row
               .groupBy("feature", "rows", "variance")
               .agg(F.count(F.lit(1)).alias("n_groups"), F.sum(F.col("n") * (F.col("mean") - F.col("middle")) ** 2).alias("between")))
    left = 1 - F.try_divide("between", F.col("rows") * F.col("variance"))
    corrected = 1 - left * F.try_divide(F.col("rows") - 1, F.col("rows") - F.col("n_groups"))
    return between.select("feature", "n_groups", F.when(left < 1e-9, F.lit(1.0)).when(left.isNotNull(), F.coalesce(
        F.greatest(corrected, F.lit(0.0)), F.lit(0.0))).alias("association"))


def _chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if stat is None or dof is None or math.isnan(stat):
        return float("nan")
    if dof <= 0:
        return 1.0
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    log_pre = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        # series for the lower incomplete gamma
        term = total = 1.0 / a
        ap = a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_pre))
    # continued fraction (modified Lentz) for the upper incomplete gamma
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_pre) * h)


@F.pandas_udf(T.DoubleType())
def chi2_upper_tail(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised wrapper of the chi-square upper tail, one value per test row."""
    return pd.Series([_chi2_sf(s, d) for s, d in zip(stat, dof)], dtype="float64")


def chi_square_tests(df: DataFrame, columns: list[str]) -> DataFrame:
    """Chi-square independence test of every unordered pair of ``columns``.

    (column_a, column_b, n, dof, statistic, p_value).  Yates' continuity
    correction applies when dof = 1.  The statistic needs only observed
    cells: sum (O-E)^2/E over all cells equals sum O^2/E over observed cells
    minus n; with the correction (a 2x2 table) the four cells are enumerated
    from the two levels of each column.  Distinct combinations of all columns are counted
    first, so only those are listed once for each pair.
    """
    pairs = list(combinations(columns, 2))
    cells = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(f"`{a}`").cast("string").alias("a"),
                               F.col(f"`{b}`").cast("string").alias("b")) for a, b in pairs])
    combined = df.groupBy(*[f"`{c}`" for c in columns]).agg(F.count(F.lit(1)).alias("__k"))
    long = combined.select("__k", F.inline(cells)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    key = ["column_a", "column_b"]
    shared_root(df.sparkSession)
    observed = long.groupBy(*key, "a", "b").agg(F.sum("__k").alias("o")).checkpoint(eager=True)
    rows = observed.groupBy(*key, "a").agg(F.sum("o").alias("ra"))
    cols = observed.groupBy(*key, "b").agg(F.sum("o").alias("cb"))
    sizes = observed.groupBy(*key).agg(F.sum("o").alias("n"),
                                       F.count_distinct("a").alias("r"),
                                       F.count_distinct("b").alias("c"))
    sizes = sizes.withColumn("dof", ((F.col("r") - 1) * (F.col("c") - 1)).cast("bigint"))
    # the 2x2 tables: all four cells, observed or not
    two = sizes.where(F.col("dof") == 1).select(*key, "n")
    grid = (rows.join(two, key).select(*key, "a", "ra", "n")
            .join(cols.join(two.select(*key), key), key))
    grid = grid.join(observed, [*key, "a", "b"], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    e = F.col("ra") * F.col("cb") / F.col("n")
    gap = F.abs(F.col("o") - e)
    yates = (grid.withColumn("term", (gap - F.least(F.lit(0.5), gap)) ** 2 / e)
             .groupBy(*key).agg(F.sum("term").alias("corrected")))
    general = (observed.join(rows, [*key, "a"]).join(cols, [*key, "b"]).join(sizes.select(*key, "n"), key)
               .groupBy(*key, "n").agg(F.sum(F.col("o") * F.col("o") / (F.col("ra") * F.col("cb") / F.col("n")))
                                       .alias("s2"))
               .select(*key, (F.col("s2") - F.col("n")).alias("plain")))
    out = sizes.join(general, key, "left").join(yates, key, "left")
    stat = (F.when(F.col("dof") == 0, F.lit(0.0))
            .when(F.col("dof") == 1, F.col("corrected"))
            .otherwise(F.greatest(F.col("plain"), F.lit(0.0))))
    tested = out.select(*key, "n", "dof", stat.alias("statistic"))
    tested = tested.withColumn("p_value", F.when(F.col("dof") == 0, F.lit(1.0))
                               .otherwise(chi2_upper_tail(F.col("statistic"), F.col("dof").cast("double"))))
    names = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    return names.join(tested, key, "left").select(
        *key, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("dof"), F.lit(0)).cast("bigint").alias("dof"),
        F.coalesce(F.col("statistic"), F.lit(0.0)).alias("statistic"),
        F.coalesce(F.col("p_value"), F.lit(1.0)).alias("p_value"))
