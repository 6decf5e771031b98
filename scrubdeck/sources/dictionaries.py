"""Dictionaries as lookup tables: one target per key, the later entry winning.

A dictionary arrives as rows ``(entry_no, key, target)``.  Keys may repeat;
the entry with the highest ``entry_no`` wins.  Resolving the winner is a
grouped ``max_by`` - partial aggregation on each executor, then one small
exchange - so a dictionary of any size is reduced without a driver round trip.

The same shape is produced from a flat JSON object file (``{"key": "target"}``),
where the position in the file plays the part of ``entry_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

# Dictionary tables of the listing data: table -> (key column, target column).
DICTIONARY_COLUMNS = {
    "brand_aliases": ("alias", "brand"),
    "model_aliases": ("alias", "model"),
    "model_brands": ("model", "brand"),
}


def latest_entries(entries: DataFrame, key: str, target: str,
                   order: str = "entry_no") -> DataFrame:
    """One row per distinct exact key: the winning target and the entry count."""
    return (entries.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(target, order).alias(target),
                 F.count(F.lit(1)).alias("n_entries")))


def read_dictionary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Resolved dictionary ``name``: columns (key, target, n_entries)."""
    key, target = DICTIONARY_COLUMNS[name]
    return latest_entries(read_table(spark, data_dir, name), key, target)


def brand_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dictionary(spark, data_dir, "brand_aliases")


def model_alias_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dictionary(spark, data_dir, "model_aliases")


def fill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dictionary(spark, data_dir, "model_brands")


def dictionary_conflicts(entries: DataFrame, key: str, target: str,
                         order: str = "entry_no") -> DataFrame:
    """Keys listed more than once: entries, distinct targets and the winner."""
    return (entries.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.count_distinct(target).alias("n_targets"),
                 F.max_by(target, order).alias("winner"))
            .where(F.col("n_entries") >= 2))


# ---------------------------------------------------------------------------
# JSON dictionary files
# ---------------------------------------------------------------------------

def _json_entries(text: Column, value_type: str) -> Column:
    return F.from_json(text, f"map<string,{value_type}>")


def read_json_dictionary(spark: SparkSession, path: str, key: str = "key",
                         target: str = "target") -> DataFrame:
    """Read flat JSON object files as ``(entry_no, key, target)`` entries.

    Repeated keys are kept as separate entries in file order, so
    :func:`latest_entries` resolves them exactly as for a dictionary table.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.posexplode(_json_entries(F.col("value"), "string")))
    return parsed.select((F.col("pos") + 1).cast("int").alias("entry_no"),
                         F.col("key").alias(key), F.col("value").alias(target))


def read_json_ruleset(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a rule-set JSON file ``{"aliases": {...}, "regex_rules": [...]}``.

    Returns ``(aliases, rules)``: alias entries ``(entry_no, alias, model)`` and
    rules ``(rule_no, pattern, replacement)`` in file order.  A missing section
    reads as empty.
    """
    schema = ("struct<aliases:map<string,string>,"
              "regex_rules:array<struct<pattern:string,replace:string>>>")
    doc = spark.read.text(path, wholetext=True).select(
        F.from_json("value", schema).alias("doc"))
    aliases = doc.select(F.posexplode(F.coalesce(
        F.col("doc.aliases"), F.create_map().cast("map<string,string>"))))
    aliases = aliases.select((F.col("pos") + 1).cast("int").alias("entry_no"),
                             F.col("key").alias("alias"), F.col("value").alias("model"))
    rules = doc.select(F.posexplode(F.coalesce(
        F.col("doc.regex_rules"),
        F.array().cast("array<struct<pattern:string,replace:string>>"))))
    rules = rules.select((F.col("pos") + 1).cast("int").alias("rule_no"),
                         F.col("col.pattern").alias("pattern"),
                         F.col("col.replace").alias("replacement"))
    return aliases, rules
