"""Asking prices: summaries per cleaned brand and model, and the prices of comparable cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.binning import explaining_bands
from ..operators.nearest import counted_median, nearest
from ..operators.profile import MAX_PERCENTILE_DISTINCT, QUARTILES
from ..operators.quantiles import grouped_quartiles
from ..sources.tables import NUMERIC_FEATURES, read_table
from .cleaning import CLEAN_TEST_LISTINGS_SQL, cleaning_trace_sql, clean_by_spelling, load_dictionaries


def _priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training listings with the price kept on each row."""
    return clean_by_spelling(read_table(spark, data_dir, "car_train"), load_dictionaries(spark, data_dir),
                             drop_target=False)


def price_by_model(spark: SparkSession, data_dir: str,
                   max_counters: int = MAX_PERCENTILE_DISTINCT) -> DataFrame:
    """Count, mean, std, exact quartiles and extremes of prices per (brand, model).

    Null brands or models form their own groups.  Quartiles come from
    :func:`scrubdeck.operators.quantiles.grouped_quartiles`: per-group
    ``percentile`` (in one aggregate with the moments) while the price column
    has few enough distinct values - sized on the raw table, since cleaning
    leaves prices alone - and distributed ranks otherwise.
    """
    p = F.col("price")
    distinct = read_table(spark, data_dir, "car_train").agg(
        F.approx_count_distinct(p, 0.05).alias("d")).first()["d"]
    moments = [F.avg(p).alias("mean"), F.stddev_samp(p).alias("std"), F.min(p).alias("min"),
               F.max(p).alias("max")]
    out = grouped_quartiles(_priced(spark, data_dir), ["brand", "model"], "price", QUARTILES,
                            max_counters, distinct=distinct, extra=moments)
    return out.select("brand", "model", "n", "mean", "std", "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max")


def approx_price_median_by_model(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Rows and an approximate median price per (brand, model).

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    n / ``accuracy``) and returns a price of the group, so groups below
    ``accuracy`` rows get their exact middle value.
    """
    p = F.col("price")
    return _priced(spark, data_dir).groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(p, 0.5, accuracy).alias("median_price"))


def comparable_prices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each test listing the prices of the ``k`` training listings of its brand, model and year nearest in mileage.

    Listings that tie with the last are included; exact repeats of a training listing count once.
    """
    dicts = load_dictionaries(spark, data_dir)
    kind = F.when(F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("year").isNotNull(),
                  F.struct("brand", "model", (F.col("year") + F.lit(0.0)).alias("year"))).alias("kind")
    asked = clean_by_spelling(read_table(spark, data_dir, "car_test"), dicts).select("car_id", kind, (F.col("mileage") + F.lit(0.0)).alias("mileage"))
    listings = read_table(spark, data_dir, "car_train")
    # repeats are told by id, price, mileage and a hash of the whole row, so that the row itself stays where it is;
    # hashes skip nulls, so which columns are null is hashed as well
    whole = F.xxhash64(*[x for c in listings.columns for x in (F.col(c), F.col(c).isNull())])
    offers = (clean_by_spelling(listings.where("mileage IS NOT NULL").withColumn("row", whole), dicts, drop_target=False)
              .select("car_id", "row", kind, "mileage", "price").where("kind IS NOT NULL").distinct())
    found = nearest(offers, asked, "kind", "mileage", "price", k).select(
        "kind", "mileage", F.col("n").alias("comparables"), counted_median(F.col("found"), F.col("n")).alias("median_price"),
        F.array_min("found.value").alias("min_price"), F.array_max("found.value").alias("max_price"), F.col("reach").alias("mileage_gap"))
    return asked.join(found, ["kind", "mileage"], "left").select(
        "car_id", F.coalesce("comparables", F.lit(0)).cast("bigint").alias("n"), "median_price", "min_price", "max_price", "mileage_gap")



def price_breakpoints(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """For each numeric feature the at most ``most`` bands of values between which prices differ most."""
    listings = read_table(spark, data_dir, "car_train")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), "price") for c in NUMERIC_FEATURES]))
    return explaining_bands(listings.select(values), "feature", "value", "price", most).withColumnRenamed("mean", "mean_price").select(
        "feature", "band", "low", "high", "n", "mean_price", "explained")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

PRICE_BY_MODEL_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_final AS brand, model_cleaned AS model, count(price) AS n, avg(price) AS mean,
       stddev_samp(price) AS std, min(price) AS min, quantile_cont(price, 0.25) AS q25,
       quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75, max(price) AS max
FROM trace GROUP BY brand_final, model_cleaned"""

COMPARABLE_PRICES_SQL = cleaning_trace_sql("(SELECT DISTINCT * FROM car_train)") + f""",
offers AS (SELECT brand_final AS brand, model_cleaned AS model, year, mileage, price FROM trace WHERE mileage IS NOT NULL),
asked AS (SELECT row_number() OVER () AS i, * FROM ({CLEAN_TEST_LISTINGS_SQL})),
placed AS (SELECT i, price, abs(o.mileage - a.mileage) AS away,
                  rank() OVER (PARTITION BY i ORDER BY abs(o.mileage - a.mileage)) AS place
           FROM asked a JOIN offers o USING (brand, model, year)),
found AS (SELECT i, count(*) AS n, median(price) AS median_price, min(price) AS min_price,
                 max(price) AS max_price, max(away) AS mileage_gap FROM placed WHERE place <= 10 AND away IS NOT NULL GROUP BY i)
SELECT car_id, coalesce(n, 0) AS n, median_price, min_price, max_price, mileage_gap FROM asked LEFT JOIN found USING (i)"""
