"""Distributed ranks against pandas, and the feature screens against brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from scrubdeck.operators.ranking import average_ranks, global_row_number, running_total
from scrubdeck.operators.screening import _chi2_sf, chi_square_tests, hash_part, spearman


def test_global_row_number_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(1)
    # a third of the rows share one year; the id tie-break spreads them
    years = np.where(rng.random(3000) < 0.33, 2019.0, rng.integers(1990, 2021, 3000).astype(float))
    pdf = pd.DataFrame({"id": np.arange(3000), "year": years})
    pdf.loc[::97, "year"] = np.nan
    rows = [(int(i), None if math.isnan(y) else float(y)) for i, y in zip(pdf["id"], pdf["year"])]
    df = spark.createDataFrame(rows, "id long, year double").repartition(9)
    from pyspark.sql import functions as F
    ranked = global_row_number(df, [F.col("year").desc_nulls_last(), F.col("id")], "rank").toPandas()
    ranked = ranked.sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 3001))
    expected = pdf.sort_values(["year", "id"], ascending=[False, True], na_position="last")
    assert list(ranked["id"]) == list(expected["id"])


def test_running_total(spark):
    pdf = pd.DataFrame({"k": np.arange(500) % 37, "w": np.arange(500) % 5 + 1})
    got = running_total(spark.createDataFrame(pdf).repartition(5), ["k", "w"], "w", "cum").toPandas()
    got = got.sort_values(["k", "w", "cum"])
    expected = pdf.sort_values(["k", "w"])["w"].cumsum().to_numpy()
    assert list(got["cum"]) == list(expected)


def test_average_ranks_match_pandas(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 800), "v": rng.integers(0, 40, 800).astype(float)})
    counts = spark.createDataFrame(pdf).groupBy("g", "v").count()
    got = average_ranks(counts, "g", "v", "count", "r").toPandas().set_index(["g", "v"])["r"]
    pdf["r"] = pdf.groupby("g")["v"].rank(method="average")
    expected = pdf.drop_duplicates(["g", "v"]).set_index(["g", "v"])["r"]
    assert np.allclose(got.sort_index().to_numpy(), expected.sort_index().to_numpy())


def test_spearman_matches_pandas(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 20, 600).astype(float)
    y = x * 3 + rng.normal(0, 10, 600)
    pdf = pd.DataFrame({"x": x, "c": np.ones(600), "y": np.round(y)})
    pdf.loc[::11, "x"] = np.nan
    rows = [tuple(None if math.isnan(v) else float(v) for v in t) for t in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "x double, c double, y double")
    got = {r["feature"]: (r["n"], r["rho"]) for r in spearman(df, ["x", "c"], "y").collect()}
    both = pdf.dropna(subset=["x", "y"])
    expected = both["x"].rank().corr(both["y"].rank())
    assert got["x"][0] == len(both) and math.isclose(got["x"][1], expected, rel_tol=1e-9)
    assert got["c"][1] is None


def _chi_square_brute(a, b):
    table = pd.crosstab(pd.Series(a), pd.Series(b)).to_numpy().astype(float)
    n = table.sum()
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / n
    dof = (table.shape[0] - 1) * (table.shape[1] - 1)
    gap = np.abs(table - e)
    k = np.minimum(0.5, gap) if dof == 1 else 0.0
    return int(n), dof, float(((gap - k) ** 2 / e).sum()) if dof > 0 else 0.0


@pytest.mark.parametrize("levels", [(2, 2), (3, 4), (1, 3)])
def test_chi_square_matches_brute_force(spark, levels):
    rng = np.random.default_rng(sum(levels))
    a = [f"a{i}" for i in rng.integers(0, levels[0], 400)]
    b = [f"b{(i + j) % levels[1]}" for i, j in zip(rng.integers(0, levels[1], 400), range(400))]
    df = spark.createDataFrame(list(zip(a, b)), "p string, q string")
    r = chi_square_tests(df, ["p", "q"]).first()
    n, dof, stat = _chi_square_brute(a, b)
    assert (r["n"], r["dof"]) == (n, dof)
    assert math.isclose(r["statistic"], stat, rel_tol=1e-9, abs_tol=1e-12)
    if dof == 0:
        assert r["p_value"] == 1.0


def test_chi_square_tail():
    assert math.isclose(_chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(_chi2_sf(5.991464547107979, 2), 0.05, rel_tol=1e-9)
    assert math.isclose(_chi2_sf(124.3421, 100), 0.05, rel_tol=1e-4)
    assert math.isclose(_chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)


def test_hash_split_is_stable_and_balanced(spark):
    from pyspark.sql import functions as F
    ids = spark.range(40000).withColumnRenamed("id", "car_id")
    a = ids.withColumn("part", hash_part(F.col("car_id"), 0.25, 42))
    b = ids.repartition(13).withColumn("part", hash_part(F.col("car_id"), 0.25, 42))
    assert a.exceptAll(b).count() == 0
    share = a.where("part = 'validation'").count() / 40000
    assert abs(share - 0.25) < 0.01
    c = ids.withColumn("part", hash_part(F.col("car_id"), 0.25, 7))
    assert a.join(c, "car_id").where(a.part != c.part).count() > 0
