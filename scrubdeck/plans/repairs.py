"""Repairs and filters of cleaned listings: future years, group-median fills, drops.

Registration years after 2020 (the year the listings were collected) are
invalid.  They can be dropped, or replaced by the median valid year of the
same cleaned brand and model; missing years can be filled the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import repair
from ..operators.distribution import box_statistics, histogram, kernel_density
from ..operators.ranking import global_row_number
from ..sources.tables import read_table
from .cleaning import (CLEAN_LISTINGS_SQL, clean_frame, cleaned_pair_bound, load_dictionaries,
                       write_table)

COLLECTION_YEAR = 2020
GROUP_KEYS = ["brand", "model"]


def _valid_year():
    return repair.valid_range(F.col("year"), hi=COLLECTION_YEAR)


def _cleaned_with_bound(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    dicts = load_dictionaries(spark, data_dir)
    return clean_frame(read_table(spark, data_dir, "car_train"), dicts), cleaned_pair_bound(dicts)


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned_with_bound(spark, data_dir)[0]


def future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings registered after 2020."""
    return cleaned_listings(spark, data_dir).where(repair.above(F.col("year"), COLLECTION_YEAR))


def drop_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings without those registered after 2020 (null years stay)."""
    return repair.drop_out_of_range(cleaned_listings(spark, data_dir), "year", hi=COLLECTION_YEAR)


def drop_unidentified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings except those with neither brand nor model."""
    return repair.drop_unidentified(cleaned_listings(spark, data_dir), GROUP_KEYS)


def model_year_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median valid year and valid-year count per cleaned (brand, model)."""
    return repair.group_medians(cleaned_listings(spark, data_dir), "year", GROUP_KEYS,
                                valid=_valid_year(), median="median_year", count="n_valid")


def fill_year_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing years filled with the median year of the same brand and model."""
    cars, bound = _cleaned_with_bound(spark, data_dir)
    return repair.fill_with_group_median(cars, "year", GROUP_KEYS, max_groups=bound)


def replace_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years after 2020 replaced with the median valid year of the same brand and model."""
    cars, bound = _cleaned_with_bound(spark, data_dir)
    return repair.fill_with_group_median(cars, "year", GROUP_KEYS, valid=_valid_year(),
                                         replace=repair.above(F.col("year"), COLLECTION_YEAR),
                                         max_groups=bound)


def repaired_years(df: DataFrame, max_groups: int | None = None) -> DataFrame:
    """Null years after 2020, then fill every missing year with its group's median valid year."""
    return repair.fill_with_group_median(df, "year", GROUP_KEYS, valid=_valid_year(),
                                         replace=~_valid_year(), max_groups=max_groups)


def repair_listing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings with invalid or missing years repaired, written as a table."""
    cars, bound = _cleaned_with_bound(spark, data_dir)
    return write_table(repaired_years(cars, bound), spark, "repair_listing_years")


def nearly_new_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned listings under 1,000 miles with no previous owner, newest year first, ranked."""
    cars = cleaned_listings(spark, data_dir).where(
        (F.col("mileage") < 1000) & (F.col("previous_owners") == 0))
    # car_id breaks ties so one busy year still spreads over many sort ranges
    ranked = global_row_number(cars, [F.col("year").desc_nulls_last(), F.col("car_id")], "rank")
    return ranked.select("rank", *cars.columns)


def inspect_year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long report on cleaned years: histogram bins, density points, box summary,
    future-year and nearly-new counts, as (section, item, value) rows."""
    cars = cleaned_listings(spark, data_dir)
    hist = histogram(cars, "year").select(F.lit("histogram").alias("section"),
                                          F.col("bin").cast("string").alias("item"),
                                          F.col("n").cast("double").alias("value"))
    dens = kernel_density(cars, "year").select(F.lit("density").alias("section"),
                                               F.col("point").cast("string").alias("item"),
                                               F.col("count_scale").alias("value"))
    box = box_statistics(cars, ["year"]).select(F.inline(F.array(*[
        F.struct(F.lit("box").alias("section"), F.lit(k).alias("item"), F.col(k).cast("double").alias("value"))
        for k in ["n", "q1", "median", "q3", "lower_fence", "upper_fence", "lower_whisker",
                  "upper_whisker", "n_outliers"]])))
    flags = cars.agg(
        F.count_if(repair.above(F.col("year"), COLLECTION_YEAR)).alias("future"),
        F.count_if((F.col("mileage") < 1000) & (F.col("previous_owners") == 0)).alias("nearly_new"))
    counts = flags.select(F.inline(F.array(
        F.struct(F.lit("anomaly").alias("section"), F.lit("future_years").alias("item"),
                 F.col("future").cast("double").alias("value")),
        F.struct(F.lit("anomaly").alias("section"), F.lit("nearly_new_cars").alias("item"),
                 F.col("nearly_new").cast("double").alias("value")))))
    return hist.unionByName(dens).unionByName(box).unionByName(counts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

FUTURE_YEARS_SQL = f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) WHERE year > {COLLECTION_YEAR}"

DROP_FUTURE_YEARS_SQL = (f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) "
                         f"WHERE year IS NULL OR year <= {COLLECTION_YEAR}")

DROP_UNIDENTIFIED_SQL = (f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) "
                         "WHERE brand IS NOT NULL OR model IS NOT NULL")

MODEL_YEAR_MEDIANS_SQL = f"""
SELECT brand, model, count(year) FILTER (WHERE year <= {COLLECTION_YEAR}) AS n_valid,
       quantile_cont(year, 0.5) FILTER (WHERE year <= {COLLECTION_YEAR}) AS median_year
FROM ({CLEAN_LISTINGS_SQL}) WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model"""


def _filled_sql(valid: str, replace: str) -> str:
    return f"""
WITH c AS ({CLEAN_LISTINGS_SQL}),
m AS (SELECT brand, model, quantile_cont(year, 0.5) FILTER (WHERE {valid}) AS med FROM c
      WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model)
SELECT c.car_id, c.brand, c.model, CASE WHEN {replace} THEN m.med ELSE c.year END AS year,
       c.transmission, c.mileage, c.fuel_type, c.tax, c.mpg, c.engine_size, c.paint_quality,
       c.previous_owners, c.has_damage
FROM c LEFT JOIN m ON m.brand = c.brand AND m.model = c.model"""


FILL_YEAR_GROUP_MEDIAN_SQL = _filled_sql("year IS NOT NULL", "c.year IS NULL")

REPLACE_FUTURE_YEARS_SQL = _filled_sql(f"year <= {COLLECTION_YEAR}", f"c.year > {COLLECTION_YEAR}")

REPAIR_LISTING_YEARS_SQL = _filled_sql(f"year <= {COLLECTION_YEAR}",
                                       f"(c.year IS NULL OR c.year > {COLLECTION_YEAR})")
