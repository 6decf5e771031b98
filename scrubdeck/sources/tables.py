"""Declared schemas of the listing tables and a reader that applies them.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files).  Reading with the declared schema keeps column types stable across
files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Listing columns in stored order, with their types.
LISTING_COLUMNS = [
    ("car_id", T.LongType()),
    ("brand", T.StringType()),
    ("model", T.StringType()),
    ("year", T.DoubleType()),
    ("price", T.DoubleType()),
    ("transmission", T.StringType()),
    ("mileage", T.DoubleType()),
    ("fuel_type", T.StringType()),
    ("tax", T.DoubleType()),
    ("mpg", T.DoubleType()),
    ("engine_size", T.DoubleType()),
    ("paint_quality", T.DoubleType()),
    ("previous_owners", T.DoubleType()),
    ("has_damage", T.DoubleType()),
]

TARGET = "price"

# Numeric features of a listing (everything numeric but the id and the target).
NUMERIC_FEATURES = ["year", "mileage", "tax", "mpg", "engine_size", "paint_quality",
                    "previous_owners", "has_damage"]

CATEGORICAL_FEATURES = ["brand", "model", "transmission", "fuel_type"]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "car_train": _struct(LISTING_COLUMNS),
    "car_test": _struct([f for f in LISTING_COLUMNS if f[0] != TARGET]),
    "submission_template": _struct([("car_id", T.LongType()), ("price", T.DoubleType())]),
    "listing_csv_lines": _struct([("line_id", T.LongType()), ("file_name", T.StringType()),
                                  ("line_no", T.IntegerType()), ("line", T.StringType())]),
    "brand_aliases": _struct([("entry_no", T.IntegerType()), ("alias", T.StringType()),
                              ("brand", T.StringType())]),
    "model_aliases": _struct([("entry_no", T.IntegerType()), ("alias", T.StringType()),
                              ("model", T.StringType())]),
    "model_rules": _struct([("rule_no", T.IntegerType()), ("pattern", T.StringType()),
                            ("replacement", T.StringType())]),
    "model_brands": _struct([("entry_no", T.IntegerType()), ("model", T.StringType()),
                             ("brand", T.StringType())]),
}

FEATURE_COLUMNS = [n for n, _ in LISTING_COLUMNS if n != TARGET]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry the per-row work (regexes, parsing, model fitting).
ROW_TABLES = {"car_train", "car_test", "listing_csv_lines"}

# A scan with at most so many splits is small enough to be dealt out anew.
FEW_SPLITS = 2


def spread_partitions(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan with one or two splits over all cores.

    Such a table is small, yet one task would do all the work on its rows.  Any
    larger one is returned as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= min(FEW_SPLITS, cores - 1) else df


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Listing and line tables are spread over the cores when their scan is too
    coarse (see :func:`spread_partitions`); pass ``spread=False`` to keep the
    scan as it is, e.g. to read the stored position of each row.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return spread_partitions(df) if spread and name in ROW_TABLES else df
