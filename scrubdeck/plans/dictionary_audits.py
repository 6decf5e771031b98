"""Audits of the cleaning dictionaries themselves and of how well they cover the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import MODEL_KEY_FORM, normalize_brand_label
from ..operators.lookup import MAX_BROADCAST_ROWS
from ..sources import dictionaries as D
from ..sources.tables import read_table
from .cleaning import brand_label_sql, cleaning_trace_sql, counted_trace, load_dictionaries

DICTIONARIES = ["brand_aliases", "model_aliases", "model_brands"]


def brand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand alias dictionary: one brand per exact alias, the later entry winning."""
    return D.brand_dictionary(spark, data_dir).select("alias", "brand", "n_entries")


def model_alias_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model alias dictionary with whether each alias can ever equal a model key."""
    return D.model_alias_dictionary(spark, data_dir).select(
        "alias", "model", "n_entries", F.col("alias").rlike(MODEL_KEY_FORM).alias("reachable"))


def fill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-to-brand dictionary: one brand per model, the later entry winning."""
    return D.fill_dictionary(spark, data_dir).select("model", "brand", "n_entries")


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys listed more than once in a dictionary: entries, distinct targets, winner."""
    frames = []
    for name in DICTIONARIES:
        key, target = D.DICTIONARY_COLUMNS[name]
        conflicts = D.dictionary_conflicts(read_table(spark, data_dir, name), key, target)
        frames.append(conflicts.select(F.lit(name).alias("dictionary"), F.col(key).alias("key"),
                                       "n_entries", "n_targets", "winner"))
    return reduce(DataFrame.unionByName, frames)


def _unreachable(spark: SparkSession, data_dir: str) -> DataFrame:
    brands = D.brand_dictionary(spark, data_dir)
    normalized = normalize_brand_label("alias")
    dead_brands = brands.where((normalized != F.col("alias")) | (normalized == "")).select(
        F.lit("brand_aliases").alias("dictionary"), "alias", F.col("brand").alias("target"))
    models = D.model_alias_dictionary(spark, data_dir)
    dead_models = models.where(~F.col("alias").rlike(MODEL_KEY_FORM)).select(
        F.lit("model_aliases").alias("dictionary"), "alias", F.col("model").alias("target"))
    return dead_brands.unionByName(dead_models)


def unreachable_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary keys that no normalised value can ever equal."""
    return _unreachable(spark, data_dir)


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary: keys, targets, dead keys, and the distinct data values it resolves."""
    dicts = load_dictionaries(spark, data_dir)
    trace = counted_trace(spark, data_dir)
    inputs = trace.select(F.inline(F.array(
        F.struct(F.lit("brand_aliases").alias("dictionary"), F.col("brand_normalized").alias("value")),
        F.struct(F.lit("model_aliases").alias("dictionary"), F.col("model_rewritten").alias("value")),
        F.struct(F.lit("model_brands").alias("dictionary"),
                 F.when(F.col("brand_cleaned").isNull(), F.col("model_cleaned")).alias("value")))))
    inputs = inputs.where(F.col("value").isNotNull()).distinct()
    keys = (dicts.brands.select(F.lit("brand_aliases").alias("dictionary"), F.col("alias").alias("value"))
            .unionByName(dicts.models.select(F.lit("model_aliases").alias("dictionary"),
                                             F.col("alias").alias("value")))
            .unionByName(dicts.fill.select(F.lit("model_brands").alias("dictionary"),
                                           F.col("model").alias("value")))
            .withColumn("is_key", F.lit(True)))
    n_keys = sum(k for k, _ in (dicts.sizes or {}).values()) if dicts.sizes else None
    if n_keys is not None and n_keys <= MAX_BROADCAST_ROWS:
        keys = F.broadcast(keys)
    matched = inputs.join(keys, ["dictionary", "value"], "left")
    use = matched.groupBy("dictionary").agg(
        F.count(F.lit(1)).alias("looked_up"),
        F.count_if(F.col("is_key").isNotNull()).alias("resolved"),
        F.count_distinct(F.when(F.col("is_key").isNotNull(), F.col("value"))).alias("keys_used"))
    sizes = []
    for name in DICTIONARIES:
        key, target = D.DICTIONARY_COLUMNS[name]
        sizes.append(read_table(spark, data_dir, name).agg(
            F.lit(name).alias("dictionary"), F.count_distinct(key).alias("n_keys"),
            F.count_distinct(target).alias("n_targets")))
    dead = _unreachable(spark, data_dir).groupBy("dictionary").agg(F.count(F.lit(1)).alias("n_unreachable"))
    out = reduce(DataFrame.unionByName, sizes).join(dead, "dictionary", "left").join(use, "dictionary", "left")
    return out.select("dictionary", "n_keys", "n_targets",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["n_unreachable", "looked_up", "resolved", "keys_used"]])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

BRAND_DICTIONARY_SQL = """
SELECT alias, arg_max(brand, entry_no) AS brand, count(*) AS n_entries
FROM brand_aliases GROUP BY alias"""

MODEL_ALIAS_DICTIONARY_SQL = """
SELECT alias, arg_max(model, entry_no) AS model, count(*) AS n_entries,
       regexp_full_match(alias, '[a-z0-9+]+') AS reachable
FROM model_aliases GROUP BY alias"""

FILL_DICTIONARY_SQL = """
SELECT model, arg_max(brand, entry_no) AS brand, count(*) AS n_entries
FROM model_brands GROUP BY model"""

DICTIONARY_CONFLICTS_SQL = """
SELECT 'brand_aliases' AS dictionary, alias AS key, count(*) AS n_entries,
       count(DISTINCT brand) AS n_targets, arg_max(brand, entry_no) AS winner
FROM brand_aliases GROUP BY alias HAVING count(*) >= 2
UNION ALL
SELECT 'model_aliases', alias, count(*), count(DISTINCT model), arg_max(model, entry_no)
FROM model_aliases GROUP BY alias HAVING count(*) >= 2
UNION ALL
SELECT 'model_brands', model, count(*), count(DISTINCT brand), arg_max(brand, entry_no)
FROM model_brands GROUP BY model HAVING count(*) >= 2"""

UNREACHABLE_ALIASES_SQL = f"""
SELECT 'brand_aliases' AS dictionary, alias, arg_max(brand, entry_no) AS target
FROM brand_aliases GROUP BY alias
HAVING {brand_label_sql('alias')} <> alias OR {brand_label_sql('alias')} = ''
UNION ALL
SELECT 'model_aliases', alias, arg_max(model, entry_no)
FROM model_aliases GROUP BY alias HAVING NOT regexp_full_match(alias, '[a-z0-9+]+')"""

DICTIONARY_COVERAGE_SQL = cleaning_trace_sql("car_train") + f"""
, inputs AS (
  SELECT DISTINCT 'brand_aliases' AS dictionary, brand_normalized AS value FROM trace
  UNION SELECT DISTINCT 'model_aliases', model_rewritten FROM trace
  UNION SELECT DISTINCT 'model_brands', model_cleaned FROM trace WHERE brand_cleaned IS NULL),
keys AS (
  SELECT DISTINCT 'brand_aliases' AS dictionary, alias AS value FROM brand_aliases
  UNION SELECT DISTINCT 'model_aliases', alias FROM model_aliases
  UNION SELECT DISTINCT 'model_brands', model FROM model_brands),
use AS (
  SELECT i.dictionary, count(*) AS looked_up, count(k.value) AS resolved,
         count(DISTINCT k.value) AS keys_used
  FROM inputs i LEFT JOIN keys k ON k.dictionary = i.dictionary AND k.value = i.value
  WHERE i.value IS NOT NULL GROUP BY i.dictionary),
sizes AS (
  SELECT 'brand_aliases' AS dictionary, count(DISTINCT alias) AS n_keys, count(DISTINCT brand) AS n_targets
  FROM brand_aliases
  UNION ALL SELECT 'model_aliases', count(DISTINCT alias), count(DISTINCT model) FROM model_aliases
  UNION ALL SELECT 'model_brands', count(DISTINCT model), count(DISTINCT brand) FROM model_brands),
dead AS (SELECT dictionary, count(*) AS n_unreachable FROM ({UNREACHABLE_ALIASES_SQL}) GROUP BY dictionary)
SELECT s.dictionary, s.n_keys, s.n_targets, coalesce(d.n_unreachable, 0) AS n_unreachable,
       coalesce(u.looked_up, 0) AS looked_up, coalesce(u.resolved, 0) AS resolved,
       coalesce(u.keys_used, 0) AS keys_used
FROM sizes s LEFT JOIN dead d USING (dictionary) LEFT JOIN use u USING (dictionary)"""
