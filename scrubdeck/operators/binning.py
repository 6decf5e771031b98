"""Supervised binning: cut a number's range into the few bands that best explain another number.

The best cuts follow from sums per value (rows, total, squares), which merge in any order.  Neighbouring values
are first gathered into at most a few thousand cells, none of which holds more than a small share of the rows or of
the variation unless it is a single value.  Dynamic programming then finds the best bands of whole cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_total

#: Cells per feature for its rows, and as many for its variation.
CELLS = 500


def best_cuts(n: np.ndarray, total: np.ndarray, most: int) -> list[int]:
    """Ends of at most ``most`` runs of cells whose means differ most: the sum of total² / n is greatest."""
    rows, sums = np.append(0, np.cumsum(n)).astype(float), np.append(0, np.cumsum(total))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (sums[None, :] - sums[:, None]) ** 2 / (rows[None, :] - rows[:, None])
    gain[np.tril_indices(len(rows))] = -np.inf
    best, cuts = gain[0], []
    for _ in range(min(most, len(n)) - 1):
        reached = best[:, None] + gain
        cuts.append(reached.argmax(axis=0))
        best = reached.max(axis=0)
    ends = [len(n)]
    for step in reversed(cuts):
        ends.append(int(step[ends[-1]]))
    return ends[::-1]


def explaining_bands(rows: DataFrame, feature: str, value: str, target: str, most: int = 5) -> DataFrame:
    """Bands of ``value`` for each ``feature``: band, low, high, n, mean and ``explained``.

    ``rows`` has a row per feature and observation.  ``explained`` is the share of the target's variation that lies
    between the bands, null where there is none.  Rows without a value form band 0 and take no part in it.  NaN is the highest value.
    """
    middle = rows.agg(F.coalesce(F.avg(target), F.lit(0.0)).alias("middle")).first()["middle"]  # keeps squares small
    off = F.col(target) - middle
    cells = rows.groupBy(feature, value).agg(F.count(F.lit(1)).alias("n"), F.sum(off).alias("total"), F.sum(off * off).alias("squares"))
    all_ = cells.where(F.col(value).isNotNull()).groupBy(feature).agg(F.sum("n").alias("all_n"), F.sum("squares").alias("all_squares"))
    weight = F.col("n") / F.col("all_n") + F.coalesce(F.try_divide("squares", "all_squares"), F.lit(0.0))
    placed = running_total(cells.where(F.col(value).isNotNull()).join(F.broadcast(all_), feature).withColumn("weight", weight),
                           [feature, value], "weight", "reached")  # one row for each feature is broadcast
    # a value that reaches into the next cell has one of its own, between those of its neighbours
    before, after = (F.floor(c * CELLS) for c in (F.col("reached") - F.col("weight"), F.col("reached")))
    merged = placed.groupBy(feature, (2 * after + (before == after).cast("int")).alias("cell")).agg(
        F.min(value).alias("low"), F.max(value).alias("high"), *[F.sum(c).alias(c) for c in ("n", "total", "squares")])

    def cut(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("cell")
        ends = best_cuts(found["n"].to_numpy(), found["total"].to_numpy(), most)
        band = np.searchsorted(ends, np.arange(len(found)), "right")
        out = found.assign(band=band).groupby("band", as_index=False).agg(
            {feature: "first", "low": "first", "high": "last", "n": "sum", "total": "sum"})
        n, total = found["n"].sum(), found["total"].sum()
        whole = found["squares"].sum() - total ** 2 / n
        between = (out["total"] ** 2 / out["n"]).sum() - total ** 2 / n
        flat = whole <= 1e-12 * max(found["squares"].sum(), 1e-300)
        out["band"] = np.arange(1, len(out) + 1)
        return out.assign(mean=out["total"] / out["n"] + middle, explained=None if flat else min(1.0, between / whole))[
            [feature, "band", "low", "high", "n", "mean", "explained"]]

    kind = rows.schema[feature].dataType.simpleString()
    bands = merged.groupBy(feature).applyInPandas(
        cut, f"`{feature}` {kind}, band int, low double, high double, n bigint, mean double, explained double")
    explained = bands.groupBy(feature).agg(F.first("explained").alias("explained"))
    missing = cells.where(F.col(value).isNull()).join(explained, feature, "left").select(
        feature, F.lit(0).alias("band"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
        "n", (F.col("total") / F.col("n") + middle).alias("mean"), "explained")
    return bands.unionByName(missing)
