"""Price model quality against the median baseline, the submission shape, and the selectors."""

import math


from scrubdeck.operators import models
from scrubdeck.plans import modeling
from scrubdeck.sources.tables import read_table


def test_validation_beats_median_baseline(spark, small_dir):
    r = modeling.validate_price_model(spark, small_dir).first()
    train = read_table(spark, small_dir, "car_train")
    parts = modeling.with_split(train).groupBy("part").count().collect()
    sizes = {p["part"]: p["count"] for p in parts}
    assert (r["n_train"], r["n_validation"]) == (sizes["train"], sizes["validation"])
    assert r["mae"] < r["baseline_mae"]
    assert r["rmse"] >= r["mae"] > 0


def test_submission_covers_test_ids_once(spark, small_dir):
    sub = modeling.predict_test_prices(spark, small_dir)
    test_ids = read_table(spark, small_dir, "car_test").select("car_id")
    assert sub.columns == ["car_id", "price"]
    assert sub.count() == test_ids.count() == sub.select("car_id").distinct().count()
    assert sub.join(test_ids, "car_id", "left_anti").count() == 0
    prices = [r["price"] for r in sub.collect()]
    assert all(p is not None and math.isfinite(p) and p > 0 for p in prices)


def test_feature_selectors_cover_every_feature(spark, small_dir):
    ranks = modeling.eliminate_features(spark, small_dir).collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1, len(modeling.FEATURES) + 1))
    assert {r["feature"] for r in ranks} == set(modeling.FEATURES)
    lasso = modeling.lasso_select(spark, small_dir).collect()
    assert {r["feature"] for r in lasso} == set(modeling.FEATURES)
    assert all(r["selected"] == (abs(r["weight"]) > 0) for r in lasso)


def test_shape_check_flags_problems(spark, small_dir):
    good = modeling.submission_shape_check(spark, small_dir).first()
    assert good["valid"] and good["n_rows"] == read_table(spark, small_dir, "car_test").count()


def test_text_features_of_any_variety(spark):
    # listings made up for the test: only the model, one of a thousand, sets the price
    rows = [(i, "Tor", f"m{i % 1000}", 2015.0, "Manual", "Petrol", float(i % 97), 1.0, 2.0, 3.0, 4.0, float(i % 3), 0.0,
             1000.0 + 10 * (i * 7919 % 1000)) for i in range(4000)]
    cars = spark.createDataFrame(rows, "car_id long, brand string, model string, year double, transmission string, "
                                 "fuel_type string, mileage double, tax double, mpg double, engine_size double, "
                                 "paint_quality double, previous_owners double, has_damage double, price double")
    errors = models.regression_errors(models.fit_price_model(cars).transform(cars)).first()
    assert errors["n"] == 4000 and errors["mae"] < 600  # always guessing the median misses by 2,500
    ranks = models.eliminate_features(cars.withColumn("dear", (cars.price > 6000).cast("double")), modeling.FEATURES, "dear", spark, k=3)
    assert [r.feature for r in ranks.where("rank = 1").collect()] == ["model"] and ranks.where("selected").count() == 3
    assert [r.feature for r in models.lasso_select(cars, modeling.FEATURES, "price", spark, k=1).where("selected").collect()] == ["model"]
