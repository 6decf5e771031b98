"""Hand-derived cases and brute-force checks for profiles, distributions and repairs."""

import math

import numpy as np
import pytest

from scrubdeck.operators import distribution as dist
from scrubdeck.operators import profile, repair
from scrubdeck.operators.frequency import distinct_count, value_counts


def _values(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_describe_example(spark):
    r = profile.describe(_values(spark, [1, 2, 3, 4, None]), ["x"]).first()
    assert r["n"] == 4 and r["mean"] == 2.5
    assert math.isclose(r["std"], 1.290994, rel_tol=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)


def test_describe_degenerate(spark):
    one = profile.describe(_values(spark, [7]), ["x"]).first()
    assert one["n"] == 1 and one["std"] is None and one["q50"] == 7.0
    empty = profile.describe(_values(spark, [None, None]), ["x"]).first()
    assert empty["n"] == 0 and empty["mean"] is None and empty["q25"] is None


def test_distinct_and_frequencies(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    assert distinct_count(df, "c").first()[0] == 3
    assert {r["c"]: r["n"] for r in value_counts(df, "c").collect()} == {"a": 2, "b": 1}


def test_histogram_example(spark):
    got = dist.histogram(_values(spark, [0, 1, 2, 10]), "x", 5).orderBy("bin").collect()
    assert [r["n"] for r in got] == [2, 1, 0, 0, 1]
    assert got[0]["lower"] == 0.0 and got[-1]["upper"] == 10.0


def test_histogram_constant_and_empty(spark):
    got = dist.histogram(_values(spark, [5, 5, 5]), "x", 30).orderBy("bin").collect()
    assert len(got) == 30 and got[0]["lower"] == 4.5 and sum(r["n"] for r in got) == 3
    assert got[15]["n"] == 3
    assert dist.histogram(_values(spark, [None]), "x", 30).count() == 0


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = list(np.round(rng.normal(2015, 4, 2000), 1))
    got = [r["n"] for r in dist.histogram(_values(spark, values), "x", 30).orderBy("bin").collect()]
    lo, hi = min(values), max(values)
    width = (hi - lo) / 30
    expected = [0] * 30
    for v in values:
        expected[min(int(math.floor((v - lo) / width)), 29)] += 1
    assert got == expected


def test_box_example(spark):
    r = dist.box_statistics(_values(spark, [1, 2, 3, 4, 100]), ["x"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_fence"], r["upper_fence"]) == (-1.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_box_empty_keeps_one_row(spark):
    r = dist.box_statistics(_values(spark, [None]), ["x"]).collect()
    assert len(r) == 1 and r[0]["n"] == 0 and r[0]["q1"] is None and r[0]["n_outliers"] == 0


def test_outliers_side(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100, -50])],
                               "id long, x double")
    got = {r["id"]: r["side"] for r in dist.box_outliers(df, "x", ["id", "x"]).collect()}
    assert got == {4: "high", 5: "low"}


def test_density_matches_numpy(spark):
    rng = np.random.default_rng(5)
    values = list(np.round(rng.normal(2016, 3, 500)))
    got = dist.kernel_density(_values(spark, values), "x", 200, 30).orderBy("point").collect()
    v = np.array(values)
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
    dens = np.exp(-(((xs[:, None] - v[None, :]) / h) ** 2) / 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([r["density"] for r in got], dens, rtol=1e-9)
    assert np.allclose([r["count_scale"] for r in got], dens * n * (v.max() - v.min()) / 30, rtol=1e-9)


def test_density_needs_spread(spark):
    assert dist.kernel_density(_values(spark, [3, 3, 3]), "x").count() == 0
    assert dist.kernel_density(_values(spark, [3]), "x").count() == 0


def test_future_year_repair_example(spark):
    df = spark.createDataFrame([("A", "m", 2016.0), ("A", "m", 2019.0), ("A", "m", 2030.0),
                                ("A", "m", None), (None, "m", None), ("B", "m", 2031.0)],
                               "brand string, model string, year double")
    valid = repair.valid_range(df["year"], hi=2020)
    replaced = repair.fill_with_group_median(df, "year", ["brand", "model"], valid=valid,
                                             replace=df["year"] > 2020)
    assert sorted([r["year"] for r in replaced.collect()], key=lambda x: (x is None, x)) == \
        [2016.0, 2017.5, 2019.0, None, None, None]
    repaired = repair.fill_with_group_median(df, "year", ["brand", "model"], valid=valid, replace=~valid)
    got = sorted([(r["brand"] or "", r["year"]) for r in repaired.collect()], key=str)
    assert got == sorted([("A", 2016.0), ("A", 2019.0), ("A", 2017.5), ("A", 2017.5), ("", None),
                          ("B", None)], key=str)


def test_drop_helpers(spark):
    df = spark.createDataFrame([("a", None, 2030.0), (None, None, 2019.0), (None, "m", None)],
                               "brand string, model string, year double")
    assert repair.drop_unidentified(df, ["brand", "model"]).count() == 2
    assert repair.drop_out_of_range(df, "year", hi=2020).count() == 2


def test_null_counts_only_sql_nulls(spark):
    df = spark.createDataFrame([("", 1.0), ("n/a", None), (None, 2.0)], "s string, x double")
    got = {r["column_name"]: r["n_null"] for r in profile.null_counts(df).collect()}
    assert got == {"s": 1, "x": 1}


@pytest.mark.parametrize("n", [1, 3, 7])
def test_first_rows_stored_order(spark, tmp_path, n):
    path = str(tmp_path / "t.parquet")
    spark.range(50).selectExpr("id", "id * 2 AS v").coalesce(1).write.parquet(path)
    got = profile.first_rows(spark.read.parquet(path), n).collect()
    assert [r["id"] for r in got] == list(range(n)) and [r["position"] for r in got] == list(range(1, n + 1))


def test_nan_is_never_a_future_year(spark):
    df = _values(spark, [2020, 2021, None, float("nan")], "year")
    assert [r["year"] for r in df.where(repair.above(df["year"], 2020)).collect()] == [2021.0]
    kept = sorted((r["year"] for r in repair.drop_out_of_range(df, "year", hi=2020).collect()), key=str)
    assert len(kept) == 3 and 2021.0 not in kept


def test_distributed_quartiles_equal_percentile(spark, small_dir):
    from scrubdeck.sources.tables import read_table
    df = read_table(spark, small_dir, "car_train")
    cols = ["car_id", "year", "price", "mileage", "has_damage"]
    by_counter = {r["column_name"]: tuple(r)[1:] for r in profile.column_quartiles(df, cols).collect()}
    by_rank = {r["column_name"]: tuple(r)[1:] for r in profile.column_quartiles(df, cols, max_counters=0).collect()}
    assert by_counter.keys() == by_rank.keys()
    for c in cols:
        assert by_counter[c][0] == by_rank[c][0]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(by_counter[c][1:], by_rank[c][1:])), c


def test_grouped_quartiles_paths_agree(spark, small_dir):
    from scrubdeck.plans import prices
    by_counter = {(r["brand"], r["model"]): tuple(r)[2:] for r in prices.price_by_model(spark, small_dir).collect()}
    by_rank = {(r["brand"], r["model"]): tuple(r)[2:]
               for r in prices.price_by_model(spark, small_dir, max_counters=0).collect()}
    assert by_counter.keys() == by_rank.keys()
    for key, a in by_counter.items():
        b = by_rank[key]
        assert all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a, b)), key
