"""What listings without a brand or model have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.contrast import telling_sets
from ..sources.tables import FEATURE_COLUMNS, SCHEMAS, read_table
from .cleaning import clean_trace, load_dictionaries, write_table

COLUMNS = [c for c in FEATURE_COLUMNS if c != "car_id"]


def why_labels_are_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values as typed that go together with a brand or model missing after cleaning, those that explain most rows first."""
    double = {c for c in COLUMNS if SCHEMAS["car_train"][c].dataType.typeName() == "double"}
    typed = [(F.col(c) + F.lit(0.0)).alias(c) if c in double else F.col(c) for c in COLUMNS]
    rows = write_table(clean_trace(read_table(spark, data_dir, "car_train"), load_dictionaries(spark, data_dir)).select(
        *typed, F.col("brand_final").isNull().alias("no_brand"), F.col("model_cleaned").isNull().alias("no_model")), spark, "missing_labels")
    found = []
    for label in ("brand", "model"):
        for values, n, n_missing, excess in telling_sets(rows, COLUMNS, f"no_{label}"):
            found.append((label, ",".join(c for c in COLUMNS if c in values), *[values.get(c) for c in COLUMNS], n, n_missing, excess))
    kinds = ", ".join(f"{c} {'double' if c in double else 'string'}" for c in COLUMNS)
    return spark.createDataFrame(found, f"label string, given string, {kinds}, n bigint, n_missing bigint, excess double")
