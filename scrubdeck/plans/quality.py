"""Data-quality reports on the raw listings: repeated listings and implausible numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.isolation import oddness
from ..sources.tables import NUMERIC_FEATURES, read_table

# Plausible range of each numeric listing column: (lowest, highest, whole numbers only).
# None leaves a side open.  These are this library's own data-quality rules.
NUMERIC_RULES = {
    "year": (1900.0, 2020.0, True),
    "price": (100.0, None, False),
    "mileage": (0.0, None, False),
    "tax": (0.0, None, False),
    "mpg": (0.0, 300.0, False),
    "engine_size": (0.0, 10.0, False),
    "paint_quality": (0.0, 100.0, False),
    "previous_owners": (0.0, None, True),
    "has_damage": (0.0, 1.0, True),
}


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids stored more than once, as exact repeats or as re-listings.

    One row per repeated car_id: rows, distinct whole rows, distinct prices, the
    price range, and kind 'exact_repeat' (every row identical) or 'relisting'.

    Only (car_id, row fingerprint, price) is shuffled; the fingerprint is two independent hashes
    of the whole row (96 bits), compared only among the few rows of one id.  Repeats are counted
    before anything moves, so an id that a placeholder gave to many listings fills no task.
    """
    listings = read_table(spark, data_dir, "car_train")
    # the hashes skip nulls, so which columns are null is hashed as well
    cols = [x for c in listings.columns for x in (F.col(c), F.col(c).isNull())]
    narrow = listings.select("car_id", F.xxhash64(*cols).alias("fp1"), F.hash(*cols).alias("fp2"), "price")
    rows = narrow.groupBy("car_id", "fp1", "fp2", "price").agg(F.count(F.lit(1)).alias("k"))
    groups = (rows.groupBy("car_id")
              .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
                   F.count_distinct("price").alias("n_prices"),
                   F.min("price").alias("min_price"), F.max("price").alias("max_price"))
              .where(F.col("n_rows") > 1))
    kind = F.when(F.col("n_distinct_rows") == 1, F.lit("exact_repeat")).otherwise(F.lit("relisting"))
    return groups.select("car_id", F.col("n_rows").cast("bigint"), "n_distinct_rows", "n_prices",
                         "min_price", "max_price", kind.alias("kind"))


def odd_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each listing's numbers are together, price included: wrong entries that no single column gives away."""
    listings = read_table(spark, data_dir, "car_train")
    return listings.select("car_id", oddness(listings, [*NUMERIC_FEATURES, "price"]).alias("oddness"))


def numeric_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: values present, below or above the plausible range, and
    fractional where whole numbers are expected (one aggregation pass)."""
    listings = read_table(spark, data_dir, "car_train")
    aggs = []
    for i, (column, (lo, hi, whole)) in enumerate(NUMERIC_RULES.items()):
        x = F.col(column).cast("double")
        below = F.count_if(x < F.lit(lo)) if lo is not None else F.lit(0).cast("bigint")
        above = F.count_if(x > F.lit(hi)) if hi is not None else F.lit(0).cast("bigint")
        fraction = F.count_if(x != F.floor(x)) if whole else F.lit(0).cast("bigint")
        aggs += [F.count(x).alias(f"n{i}"), below.alias(f"lo{i}"), above.alias(f"hi{i}"),
                 fraction.alias(f"fr{i}")]
    rows = [F.struct(F.lit(column).alias("column_name"), F.col(f"n{i}").alias("n_values"),
                     F.col(f"lo{i}").alias("below_range"), F.col(f"hi{i}").alias("above_range"),
                     F.col(f"fr{i}").alias("not_whole"))
            for i, column in enumerate(NUMERIC_RULES)]
    return listings.agg(*aggs).select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

DUPLICATE_LISTINGS_SQL = """
SELECT car_id, count(*) AS n_rows,
       count(DISTINCT (car_id, brand, model, year, price, transmission, mileage, fuel_type, tax, mpg,
                       engine_size, paint_quality, previous_owners, has_damage)) AS n_distinct_rows,
       count(DISTINCT price) AS n_prices, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN count(DISTINCT (car_id, brand, model, year, price, transmission, mileage, fuel_type, tax,
                                 mpg, engine_size, paint_quality, previous_owners, has_damage)) = 1
            THEN 'exact_repeat' ELSE 'relisting' END AS kind
FROM car_train GROUP BY car_id HAVING count(*) > 1"""


def _range_sql(column: str, lo, hi, whole) -> str:
    below = f"count(*) FILTER (WHERE {column} < {lo})" if lo is not None else "0"
    above = f"count(*) FILTER (WHERE {column} > {hi})" if hi is not None else "0"
    fraction = f"count(*) FILTER (WHERE {column} <> floor({column}))" if whole else "0"
    return (f"SELECT '{column}' AS column_name, count({column}) AS n_values, {below} AS below_range, "
            f"{above} AS above_range, {fraction} AS not_whole FROM car_train")


NUMERIC_RANGE_AUDIT_SQL = "\nUNION ALL\n".join(_range_sql(c, *r) for c, r in NUMERIC_RULES.items())
