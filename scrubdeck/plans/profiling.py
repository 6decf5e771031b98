"""Profiles of the raw listing tables: shapes, columns, nulls, numeric summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import frequency, profile
from ..sources.tables import FEATURE_COLUMNS, TARGET, read_table
from ..workspace import fresh_folder

RAW_TABLES = ["car_train", "car_test", "submission_template"]

# Numeric columns summarised for the training listings, in report order.
TRAIN_NUMERIC = ["car_id", "year", "price", "mileage", "tax", "mpg", "engine_size",
                 "paint_quality", "previous_owners", "has_damage"]
TEST_NUMERIC = [c for c in TRAIN_NUMERIC if c != TARGET]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the training, test and submission tables."""
    return _union([profile.table_shape(read_table(spark, data_dir, t), t) for t in RAW_TABLES])


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of every training-listing column."""
    return profile.column_info(read_table(spark, data_dir, "car_train"))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column info of the three raw tables with each table's row and column counts."""
    frames = []
    for t in RAW_TABLES:
        df = read_table(spark, data_dir, t)
        wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
        entries = [F.struct(F.lit(t).alias("table_name"),
                            F.lit(i + 1).cast("int").alias("position"),
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                            F.col(f"c{i}").alias("non_null"),
                            F.col("n_rows").alias("n_rows"),
                            F.lit(len(df.columns)).cast("int").alias("n_columns"))
                   for i, f in enumerate(df.schema.fields)]
        frames.append(wide.select(F.inline(F.array(*entries))))
    return _union(frames)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric training column."""
    return profile.describe(read_table(spark, data_dir, "car_train"), TRAIN_NUMERIC)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric, with approximate (rank-bounded) quartiles."""
    return profile.describe(read_table(spark, data_dir, "car_train"), TRAIN_NUMERIC, exact=False)


def profile_test_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_numeric over the test listings."""
    return profile.describe(read_table(spark, data_dir, "car_test"), TEST_NUMERIC)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL nulls per column of the training listings, price included."""
    return profile.null_counts(read_table(spark, data_dir, "car_train"))


def columns_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns with at least one null."""
    return null_counts(spark, data_dir).where(F.col("n_null") > 0)


def compare_train_test_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and rates of each column, training and test side by side."""
    train = profile.null_profile(read_table(spark, data_dir, "car_train")).select(
        "column_name", F.col("n_null").alias("train_null"), F.col("n_rows").alias("train_rows"))
    test = profile.null_profile(read_table(spark, data_dir, "car_test")).select(
        "column_name", F.col("n_null").alias("test_null"), F.col("n_rows").alias("test_rows"))
    both = train.join(test, "column_name", "full")
    return both.select("column_name", "train_null", "test_null",
                       F.try_divide(F.col("train_null").cast("double"), F.col("train_rows")).alias("train_rate"),
                       F.try_divide(F.col("test_null").cast("double"), F.col("test_rows")).alias("test_rate"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five training listings in stored order."""
    return profile.first_rows(read_table(spark, data_dir, "car_train", spread=False), 5)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training listing with all columns but the price target."""
    return read_table(spark, data_dir, "car_train").drop(TARGET).select(*FEATURE_COLUMNS)


def target_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price target with its listing id."""
    return read_table(spark, data_dir, "car_train").select("car_id", TARGET)


def present_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """car_id and year of listings whose year is present."""
    return read_table(spark, data_dir, "car_train").select("car_id", "year").where(F.col("year").isNotNull())


def distinct_raw_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored brand spellings, null included, with row counts."""
    return frequency.value_counts(read_table(spark, data_dir, "car_train"), "brand",
                                  out="n_rows", keep_null=True)


def raw_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct stored (non-null) model spelling."""
    return frequency.value_counts(read_table(spark, data_dir, "car_train"), "model")


def approx_distinct_model_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct raw model spellings and the exact non-null count."""
    return frequency.approx_distinct(read_table(spark, data_dir, "car_train"), "model")


def approx_top_model_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model spellings holding at least about 1% of the rows, with sketch counts."""
    return frequency.approx_heavy_hitters(read_table(spark, data_dir, "car_train"), "model",
                                          out="n_estimate").withColumnRenamed("model", "model")


def export_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model counts, saved as one JSON object (largest count first) and as a table."""
    from ..sources.sinks import write_frequency_json
    counts = raw_model_counts(spark, data_dir)
    folder = fresh_folder(spark, "export_model_counts")
    counts.write.mode("errorifexists").parquet(f"{folder}/table")
    saved = spark.read.schema(counts.schema).parquet(f"{folder}/table")
    write_frequency_json(saved, "model", "n", f"{folder}/json")
    return saved


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

def _info_sql(table: str, columns: list[tuple[str, str]], with_table: bool) -> str:
    parts = []
    for i, (name, dtype) in enumerate(columns):
        head = f"'{table}' AS table_name, " if with_table else ""
        tail = (f", (SELECT count(*) FROM {table}) AS n_rows, {len(columns)} AS n_columns"
                if with_table else "")
        parts.append(f"SELECT {head}{i + 1} AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
                     f"count({name}) AS non_null{tail} FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _declared(table: str) -> list[tuple[str, str]]:
    from ..sources.tables import SCHEMAS
    return [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(_declared(t))} AS n_columns FROM {t}"
    for t in RAW_TABLES)

COLUMN_INFO_SQL = _info_sql("car_train", _declared("car_train"), False)

PROFILE_RAW_TABLES_SQL = "\nUNION ALL\n".join(_info_sql(t, _declared(t), True) for t in RAW_TABLES)


def _describe_sql(table: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
        f"stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min, "
        f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
        f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM {table}"
        for c in columns)


DESCRIBE_NUMERIC_SQL = _describe_sql("car_train", TRAIN_NUMERIC)

PROFILE_TEST_LISTINGS_SQL = _describe_sql("car_test", TEST_NUMERIC)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM car_train"
    for c, _ in _declared("car_train"))

COLUMNS_WITH_NULLS_SQL = f"SELECT * FROM ({NULL_COUNTS_SQL}) WHERE n_null > 0"


def _null_rates_sql(table: str, prefix: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS {prefix}_null, "
        f"count(*) AS {prefix}_rows FROM {table}" for c, _ in _declared(table))


COMPARE_TRAIN_TEST_NULLS_SQL = f"""
SELECT column_name, train_null, test_null,
       CASE WHEN train_rows > 0 THEN train_null::DOUBLE / train_rows END AS train_rate,
       CASE WHEN test_rows > 0 THEN test_null::DOUBLE / test_rows END AS test_rate
FROM ({_null_rates_sql('car_train', 'train')}) a
FULL JOIN ({_null_rates_sql('car_test', 'test')}) b USING (column_name)"""

PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, *
FROM (SELECT * FROM car_train LIMIT 5)"""

FEATURE_COLUMNS_SQL = ("SELECT car_id, brand, model, year, transmission, mileage, fuel_type, tax, mpg, "
                       "engine_size, paint_quality, previous_owners, has_damage FROM car_train")

TARGET_COLUMN_SQL = "SELECT car_id, price FROM car_train"

PRESENT_YEARS_SQL = "SELECT car_id, year FROM car_train WHERE year IS NOT NULL"

DISTINCT_RAW_BRANDS_SQL = "SELECT brand, count(*) AS n_rows FROM car_train GROUP BY brand"

RAW_MODEL_COUNTS_SQL = "SELECT model, count(*) AS n FROM car_train WHERE model IS NOT NULL GROUP BY model"

EXPORT_MODEL_COUNTS_SQL = RAW_MODEL_COUNTS_SQL
