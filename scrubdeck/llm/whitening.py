"""Whiten embeddings: uncorrelated components of unit variance, by Golub-Kahan-Lanczos bidiagonalisation.

The singular vectors of the centred vectors X are the directions of greatest variance, and
the singular values their deviations.  X is far too long for a decomposition, so two small orthonormal
bases are built in turn: U from products X v and V from products Xᵀ u, both spread over the
cluster.  Seen through them, X is a small bidiagonal matrix, whose decomposition gives that of X.

* Vectors go in blocks as wide as the number of components asked for.  A pass over the rows thus
  serves a whole block, and equal deviations are all found.
* A column of U has a number for each row of X.  It is never stored: it is X w for a short w, which
  the driver keeps.  One pass computes X w and at once Xᵀ (X w).
* Each new block is made orthogonal to all earlier ones of its basis, twice.  Xᵀ (X w)
  also holds the products of X w with every earlier column of U, so this needs no further pass.

Components are fitted on distinct vectors, so that a vector with a million copies counts once.
Vectors are held as whole numbers (``scale`` times an entry, rounded down): sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import fresh_folder
from .texts import table

#: Added to every whole number; it cancels out when vectors are centred.
OFFSET = 1_000_000
#: Directions whose variance is a smaller share of the greatest are rounding errors.
LEAST_VARIANCE = 1e-20


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _total(rows: DataFrame, width: int, func: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``func`` (vectors in, a fixed number of values out) over all ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                part = func(_matrix(batch.column(0), width)).ravel()
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array([sums])], ["part"])

    found = (rows.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part"))
             .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    return np.array([r["total"] for r in found])


def _orthogonal(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Orthonormal columns that span ``block`` without ``basis``; directions shorter than ``least`` are dropped."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > least]
    left = left - basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def components(squares: Callable[[np.ndarray], np.ndarray], width: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The right singular vectors of X with the ``most`` greatest singular values, and those values.

    ``squares(w)`` gives Xᵀ (X w) for the columns of ``w``.  Fewer come back where X has a lower rank.
    """
    most = min(most, width)
    fresh = _orthogonal(np.random.default_rng(0).standard_normal((width, most)), np.zeros((width, 0)), 0)
    v, w, xu = fresh, np.zeros((width, 0)), np.zeros((width, 0))  # U = X w and xu = Xᵀ U
    greatest = 0.0
    while True:
        new_w, new_xu = fresh, squares(fresh)
        for _ in range(2):  # take earlier columns of U out of the new ones
            shared = w.T @ new_xu
            new_w, new_xu = new_w - w @ shared, new_xu - xu @ shared
        for _ in range(2):  # make the new ones orthonormal
            size, turn = np.linalg.eigh((new_w.T @ new_xu + new_xu.T @ new_w) / 2)
            greatest = max(greatest, size.max(initial=0))
            turn = turn[:, size > greatest * LEAST_VARIANCE] / np.sqrt(size[size > greatest * LEAST_VARIANCE])
            new_w, new_xu = new_w @ turn, new_xu @ turn
            greatest = max(greatest, 1e-300)
            if not new_w.shape[1]:
                break
        w, xu = np.hstack([w, new_w]), np.hstack([xu, new_xu])
        left, deviations, right = np.linalg.svd(xu.T @ v, full_matrices=False)  # the small bidiagonal matrix
        top = deviations.max(initial=0)
        rest = new_xu - v @ (v.T @ new_xu)
        missed = np.linalg.norm(rest @ left[-new_w.shape[1]:, :most], axis=0) if new_w.shape[1] else np.zeros(1)
        fresh = _orthogonal(rest, v, top * 1e-13)
        if v.shape[1] == width or not fresh.shape[1] or missed.max(initial=0) <= top * 1e-14:
            found = (v @ right.T)[:, :most]
            held = deviations[:most] > top * np.sqrt(LEAST_VARIANCE) * 1e3
            return found[:, held], deviations[:most][held]
        v = np.hstack([v, fresh])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16, scale: int = 64) -> DataFrame:
    """Per row of ``vectors`` its place along each component.

    Returns ``key``, ``n`` (distinct vectors), ``deviation`` (decimal: n² times the squared distance
    from the mean, exact), ``whitened`` and ``explained`` (arrays, one entry for each of at most ``most``
    components, greatest variance first) and ``identity_error`` (how far the covariance of the
    whitened distinct vectors is from the identity).

    Rows are left out if their vector is null or empty, holds null or an entry that is not finite, or has another
    length than most vectors.  Repeated rows and keys stay.  Where all vectors are equal, there are no components.
    """
    spark = vectors.sparkSession
    kept = (vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.coalesce(F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False)) & (F.size("v") > 0)))
    sizes = kept.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = sizes["width"] if sizes else 1
    whole = (kept.where(F.size("v") == width)
             .select("key", F.transform("v", lambda c: F.floor(c * scale) + OFFSET).alias("x")))
    path = fresh_folder(spark, "distinct-vectors")
    whole.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)

    sums = _total(distinct, width, lambda x: np.append(x.sum(axis=0), len(x)), "bigint") if sizes else np.zeros(2, np.int64)
    n, sums = int(sums[-1]), sums[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n  # exact up to the division

    found, deviations = components(lambda w: _total(
        distinct, width, lambda x: (z := centred(x)).T @ (z @ w)).reshape(w.shape), width, most) if n else (np.zeros((width, 0)), sums[:0])
    unit = found * (np.sqrt(n) / deviations)
    k = unit.shape[1]
    if k:
        spread = _total(distinct, width, lambda x: np.append((y := (z := centred(x)) @ unit).T @ y, [(z * z).sum(), *y.sum(axis=0)]))
        products, squared, means = spread[:k * k].reshape(k, k) / n, spread[k * k], spread[k * k + 1:] / n
        error = float(np.abs(products - np.outer(means, means) - np.eye(k)).max())
        explained = (deviations ** 2 / squared).tolist()
    else:
        error, explained = 0.0, []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            far = n * x - sums
            small = np.abs(far).max(initial=0) < 2 ** 31 / np.sqrt(width)
            deviation = (far if small else far.astype(object)) ** 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(d) for d in deviation.sum(axis=1)]), pa.array(list(far / n @ unit), pa.list_(pa.float64()))],
                ["key", "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return whole.mapInArrow(run, f"key {kind}, deviation string, whitened array<double>").select(
        F.col("key").alias(key), F.lit(n).cast("bigint").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first 16 components, one row for each vector and component."""
    white = whiten(table(spark, data_dir, "embeddings"))
    rows = white.select("*", F.posexplode("whitened").alias("place", "along"))
    return rows.select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n",
                       F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.col("along").alias("whitened"),
                       F.get("explained", "place").alias("explained"), "identity_error")
