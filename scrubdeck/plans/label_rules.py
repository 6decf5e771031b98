"""Rules learnt from the listings that tell a missing label from other columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dependencies import counted_rows, find_rules, rule_lookups
from ..sources.tables import CATEGORICAL_FEATURES, FEATURE_COLUMNS, read_table
from .cleaning import load_dictionaries, with_canonical_brand, with_canonical_model, write_table

COLUMNS = [c for c in FEATURE_COLUMNS if c != "car_id"]


def label_lookups(listings: DataFrame, dicts) -> DataFrame:
    """The lookup tables of all good rules in ``listings``, as :func:`rule_lookups` gives them."""
    named = with_canonical_model(with_canonical_brand(listings, dicts), dicts).select(
        F.col("brand_cleaned").alias("brand"), F.col("model_cleaned").alias("model"), *COLUMNS[2:])
    rows = counted_rows(named, COLUMNS)
    return rule_lookups(rows, COLUMNS, CATEGORICAL_FEATURES, find_rules(rows, COLUMNS, CATEGORICAL_FEATURES))


def learn_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns determine a label, with the rows, combinations and exceptions of each rule.

    Brands are not filled from models beforehand, so that a rule shows what the listings say.  What each
    rule says is written as one lookup table to a ``label_lookups`` folder; the result sums it up.
    """
    lookups = write_table(label_lookups(read_table(spark, data_dir, "car_train"), load_dictionaries(spark, data_dir)),
                          spark, "label_lookups")
    return lookups.groupBy("label", "determined_by").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_groups"), F.sum(F.col("n") - F.col("n_value")).alias("n_wrong"))
