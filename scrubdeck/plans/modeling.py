"""Price modelling jobs: split, screens, feature selection, fit, validate, submit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models, screening
from ..sources.tables import read_table
from ..operators.distribution import with_row
from ..operators.quantiles import median_row
from .cleaning import clean_frame, cleaned_listings, load_dictionaries, write_table

VALIDATION_FRACTION = 0.25
SPLIT_SEED = 42

SCREEN_FEATURES = ["year", "mileage", "tax", "mpg", "engine_size", "paint_quality",
                   "previous_owners", "has_damage"]
CATEGORICAL = ["brand", "model", "transmission", "fuel_type"]
FEATURES = SCREEN_FEATURES + CATEGORICAL


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("part", screening.hash_part(F.col("car_id"), VALIDATION_FRACTION, SPLIT_SEED))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training listing's part ('train' or 'validation'), by a seeded hash of its id."""
    return with_split(read_table(spark, data_dir, "car_train").select("car_id"))


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each numeric feature with the price."""
    return screening.spearman(read_table(spark, data_dir, "car_train"), SCREEN_FEATURES, "price")


def chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence tests between the cleaned categorical columns."""
    return screening.chi_square_tests(cleaned_listings(spark, data_dir), CATEGORICAL)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training listings with their price kept on each row."""
    return clean_frame(read_table(spark, data_dir, "car_train"), load_dictionaries(spark, data_dir),
                       drop_target=False)


def _with_expensive(data: DataFrame) -> DataFrame:
    """``data`` with ``expensive``: 1 for a price above the median, else 0."""
    return (with_row(data, median_row(data, "price"))
            .withColumn("expensive", (F.col("price") > F.col("m")).cast("double")))


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ranking by recursive elimination, classifying prices above the median."""
    return models.eliminate_features(_with_expensive(_labelled(spark, data_dir)), FEATURES, "expensive", spark)


def lasso_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated L1 regression of price on the listing features."""
    return models.lasso_select(_labelled(spark, data_dir), FEATURES, "price", spark)


def select_features(train: DataFrame, k: int = 5) -> dict[str, list[str]]:
    """The ``k`` best price features by three methods, learnt from ``train``.

    'filter' takes the features most strongly associated with the price, 'wrapper' those left after the weakest
    feature of a fitted model was dropped again and again, 'embedded' the heaviest in an L1-penalised regression.
    """
    spark = train.sparkSession
    best = lambda scores, by: [r["feature"] for r in scores.orderBy(F.desc_nulls_last(by), "feature").limit(k).collect()]
    return {"filter": best(screening.association(train, SCREEN_FEATURES, CATEGORICAL, "price"), "association"),
            "wrapper": best(models.eliminate_features(_with_expensive(train), FEATURES, "expensive", spark, k), -F.col("rank")),
            "embedded": best(models.lasso_select(train, FEATURES, "price", spark), F.abs("weight"))}


def compare_feature_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price models on all features and on the best five by three methods, with their error on held-out listings."""
    data = write_table(with_split(_labelled(spark, data_dir)), spark, "feature_selection_input")
    train, valid = data.where("part = 'train'"), data.where("part = 'validation'")
    found = []
    for selection, features in {"all": FEATURES, **select_features(train)}.items():
        scored = models.fit_price_model(train, features).transform(valid)
        found.append((selection, features, len(features), models.regression_errors(scored).first()["mae"]))
    return spark.createDataFrame(found, "selection string, features array<string>, n_features bigint, mae double")


def validate_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the 'train' part, score on 'validation', against a median-price baseline."""
    data = with_split(_labelled(spark, data_dir))
    train = data.where(F.col("part") == "train")
    valid = data.where(F.col("part") == "validation")
    model = models.fit_price_model(train)
    scored = models.regression_errors(model.transform(valid))
    baseline = (with_row(valid, median_row(train, "price"))
                .agg(F.avg(F.abs(F.col("price") - F.col("m"))).alias("baseline_mae")))
    sizes = data.agg(F.count_if(F.col("part") == "train").alias("n_train"),
                     F.count_if(F.col("part") == "validation").alias("n_validation"))
    return (with_row(with_row(sizes, scored.drop("n")), baseline)
            .select("n_train", "n_validation", "mae", "rmse", "baseline_mae"))


def predict_test_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training part of the cleaned listings, predict the test listings, write the submission."""
    dicts = load_dictionaries(spark, data_dir)
    model = models.fit_price_model(with_split(_labelled(spark, data_dir)).where("part = 'train'"))
    test = clean_frame(read_table(spark, data_dir, "car_test"), dicts)
    predicted = model.transform(test).select("car_id", F.col("prediction").alias("__p"))
    floor = F.lit(1.0)
    template = read_table(spark, data_dir, "submission_template").select("car_id")
    # a listing without a prediction keeps a missing price, which the shape check reports
    submission = template.join(predicted, "car_id", "left").select(
        "car_id", F.when(F.col("__p").isNotNull(), F.greatest("__p", floor)).alias("price"))
    return write_table(submission, spark, "predict_test_prices")


def submission_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the submission covers each test listing exactly once with a usable price."""
    sub = read_table(spark, data_dir, "submission_template")
    test = read_table(spark, data_dir, "car_test").select("car_id").distinct()
    ids = sub.select("car_id").distinct()
    missing = test.join(ids, "car_id", "left_anti").agg(F.count(F.lit(1)).alias("missing_ids"))
    extra = ids.join(test, "car_id", "left_anti").agg(F.count(F.lit(1)).alias("extra_ids"))
    repeated = (sub.groupBy("car_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_ids")))
    p = F.col("price")
    bad = p.isNull() | F.isnan(p) | (F.abs(p) == F.lit(float("inf"))) | (p <= 0)
    shape = sub.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("bad_prices"))
    n_test = read_table(spark, data_dir, "car_test").agg(F.count(F.lit(1)).alias("n_test"))
    out = shape
    for one_row in (missing, extra, repeated, n_test):
        out = with_row(out, one_row)
    valid = ((F.col("missing_ids") == 0) & (F.col("extra_ids") == 0) & (F.col("repeated_ids") == 0)
             & (F.col("bad_prices") == 0) & (F.col("n_rows") == F.col("n_test")))
    return out.select("n_rows", "missing_ids", "extra_ids", "repeated_ids", "bad_prices",
                      valid.alias("valid"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

SPEARMAN_SCREEN_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS feature, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS rho
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
      FROM (SELECT {f}::DOUBLE AS x, price::DOUBLE AS y FROM car_train
            WHERE {f} IS NOT NULL AND price IS NOT NULL))""" for f in SCREEN_FEATURES)

SUBMISSION_SHAPE_CHECK_SQL = """
WITH s AS (SELECT * FROM submission_template),
c AS (
  SELECT (SELECT count(*) FROM s) AS n_rows,
         (SELECT count(*) FROM (SELECT DISTINCT car_id FROM car_test
                                WHERE car_id NOT IN (SELECT car_id FROM s WHERE car_id IS NOT NULL))) AS missing_ids,
         (SELECT count(*) FROM (SELECT DISTINCT car_id FROM s
                                WHERE car_id NOT IN (SELECT car_id FROM car_test WHERE car_id IS NOT NULL))) AS extra_ids,
         (SELECT count(*) FROM (SELECT car_id FROM s GROUP BY car_id HAVING count(*) > 1)) AS repeated_ids,
         (SELECT count(*) FROM s WHERE price IS NULL OR isnan(price) OR isinf(price) OR price <= 0) AS bad_prices,
         (SELECT count(*) FROM car_test) AS n_test)
SELECT n_rows, missing_ids, extra_ids, repeated_ids, bad_prices,
       missing_ids = 0 AND extra_ids = 0 AND repeated_ids = 0 AND bad_prices = 0 AND n_rows = n_test AS valid
FROM c"""
