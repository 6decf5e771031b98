"""Plan shape of the cleaning job, and the promised bounds of the approximate reports."""

import math

from pyspark.sql import functions as F

from scrubdeck.plans import distributions, prices, profiling
from scrubdeck.plans.cleaning import clean_frame, counted_trace, load_dictionaries
from scrubdeck.sources.tables import read_table


def _plan(df) -> str:
    """The executed (final adaptive) physical plan of ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_row_cleaning_plan_is_one_scan_and_broadcast_joins(spark, small_dir):
    listings = read_table(spark, small_dir, "car_train", spread=False)
    plan = _plan(clean_frame(listings, load_dictionaries(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning(car_id" not in plan
    assert plan.count("car_train.parquet") == 1


def test_counted_reports_aggregate_before_cleaning(spark, small_dir):
    plan = _plan(counted_trace(spark, small_dir))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan


def test_scan_prunes_columns(spark, small_dir):
    df = profiling.present_years(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<car_id:bigint,year:double>" in plan
    assert "IsNotNull(year)" in plan


def _rank_ok(values, v, p, slack):
    n = len(values)
    target = math.ceil(p * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and min(abs(pos - target) for pos in positions) <= slack


def test_approx_quartiles_within_rank_bounds(spark, medium_dir):
    exact = {r["column_name"]: r for r in profiling.describe_numeric(spark, medium_dir).collect()}
    approx = profiling.approx_describe_numeric(spark, medium_dir).collect()
    train = read_table(spark, medium_dir, "car_train")
    for r in approx:
        values = sorted(x[0] for x in train.select(F.col(r["column_name"]).cast("double"))
                        .where(F.col(r["column_name"]).isNotNull()).collect())
        e = exact[r["column_name"]]
        assert (r["n"], r["min"], r["max"]) == (e["n"], e["min"], e["max"])
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, r[q], p, 0.01 * len(values)), (r["column_name"], q)


def test_approx_box_summary_consistent(spark, medium_dir):
    r = distributions.approx_year_box_summary(spark, medium_dir).first()
    years = sorted(x[0] for x in read_table(spark, medium_dir, "car_train").where("year IS NOT NULL")
                   .select("year").collect())
    assert r["n"] == len(years)
    for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert _rank_ok(years, r[q], p, 0.01 * len(years))
    lf, uf = r["q1"] - 1.5 * r["iqr"], r["q3"] + 1.5 * r["iqr"]
    assert r["lower_whisker"] == min(y for y in years if y >= lf)
    assert r["upper_whisker"] == max(y for y in years if y <= uf)
    assert r["n_outliers"] == sum(1 for y in years if y < lf or y > uf)


def test_approx_distinct_and_heavy_hitters(spark, medium_dir):
    train = read_table(spark, medium_dir, "car_train").where("model IS NOT NULL")
    exact = {r["model"]: r["count"] for r in train.groupBy("model").count().collect()}
    n = sum(exact.values())
    est = profiling.approx_distinct_model_spellings(spark, medium_dir).first()
    assert est["n_rows"] == n and abs(est["estimate"] - len(exact)) <= 0.05 * len(exact)
    top = {r["model"]: r["n_estimate"] for r in profiling.approx_top_model_spellings(spark, medium_dir).collect()}
    assert all(v in top for v, f in exact.items() if f >= 0.01 * n)
    assert all(exact[v] >= 0.005 * n for v in top)
    assert all(abs(top[v] - exact[v]) <= 0.005 * n for v in top)


def test_approx_median_price_within_rank_bound(spark, medium_dir):
    exact = {}
    for r in prices._priced(spark, medium_dir).select("brand", "model", "price").collect():
        exact.setdefault((r["brand"], r["model"]), []).append(r["price"])
    got = prices.approx_price_median_by_model(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        values = sorted(exact[(r["brand"], r["model"])])
        assert r["n"] == len(values)
        assert _rank_ok(values, r["median_price"], 0.5, math.ceil(0.01 * len(values)))


def test_spread_only_touches_coarse_scans(spark, tmp_path, medium_dir):
    from scrubdeck.sources.tables import spread_partitions
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 100000, numPartitions=cores * 3)
    assert spread_partitions(wide) is wide
    one = read_table(spark, medium_dir, "car_train", spread=False)
    spread = read_table(spark, medium_dir, "car_train")
    assert one.rdd.getNumPartitions() < cores
    assert one.rdd.getNumPartitions() <= spread.rdd.getNumPartitions() <= cores
    assert spread.count() == one.count()
