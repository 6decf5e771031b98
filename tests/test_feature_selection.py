"""Association of features with the price, and the selections built on it."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from scrubdeck.operators.screening import association
from scrubdeck.plans.modeling import FEATURES, compare_feature_selections, select_features
from scrubdeck.sources.tables import read_table


def test_association_of_texts_and_numbers(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abc"), float(rng.randint(0, 4)), rng.choice(["u", "v", None])) for i in range(400)]
    rows = [(f"id{i}", t, x, noise, 100.0 * "abc".index(t) + 10 * x) for i, t, x, noise in rows]
    df = spark.createDataFrame(rows, "id string, kind string, x double, noise string, price double")
    df = df.withColumn("twice", 2 * F.col("price"))
    found = {r.feature: r.association for r in association(df, ["x", "twice"], ["id", "kind", "noise"], "price").collect()}
    assert found["twice"] == found["id"] == 1.0
    for column, at in (("kind", 1), ("x", 2), ("noise", 3)):
        groups = {}
        for r in rows:
            groups.setdefault(r[at], []).append(r[4])
        within = sum(statistics.pvariance(g) * len(g) for g in groups.values())
        whole = statistics.pvariance([r[4] for r in rows]) * len(rows)
        assert found[column] == pytest.approx(max(0.0, 1 - within / whole * (len(rows) - 1) / (len(rows) - len(groups))))


def test_association_without_variation(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), (None, None, 5.0)], "t string, x double, price double")
    assert {r.association for r in association(df, ["x"], ["t"], "price").collect()} == {None}
    assert association(df.limit(0), ["x"], ["t"], "price").count() == 0


def test_a_feature_that_sets_the_price_is_always_chosen(spark, small_dir):
    listings = read_table(spark, small_dir, "car_train")
    colour = F.pmod(F.xxhash64("car_id"), F.lit(40))
    told = listings.withColumn("transmission", F.concat(F.lit("t"), colour)).withColumn("price", 1000.0 + 500 * colour)
    for features in select_features(told).values():
        assert "transmission" in features and len(set(features)) == 5
    for features in select_features(listings.withColumn("tax", F.col("price") / 7)).values():
        assert "tax" in features


def test_comparison(spark, small_dir):
    found = {r.selection: r for r in compare_feature_selections(spark, small_dir).collect()}
    assert set(found) == {"all", "filter", "wrapper", "embedded"}
    assert sorted(found["all"].features) == sorted(FEATURES)
    prices = [r.price for r in read_table(spark, small_dir, "car_train").select("price").collect()]
    middle = statistics.median(prices)
    assert all(r.mae < statistics.mean(abs(p - middle) for p in prices) for r in found.values())
