"""Help with extending the dictionaries: what an unresolved spelling was probably meant to be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.normalize import normalize_model_key
from ..operators.similar_text import near_texts
from ..sources.tables import read_table
from .cleaning import CleaningDictionaries, load_dictionaries, with_canonical_brand, with_canonical_model


def unresolved_keys(listings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    """``dictionary``, ``lookup_key`` and ``n`` (rows) of all lookup keys that no entry resolves."""
    brands = with_canonical_brand(listings.groupBy("brand").count(), dicts)
    models = with_canonical_model(listings.groupBy("model").count(), dicts)
    keys = (brands.where("brand_cleaned IS NULL AND brand_normalized <> ''")
            .select(F.lit("brand_aliases").alias("dictionary"), F.col("brand_normalized").alias("lookup_key"), "count")
            .union(models.where("model_cleaned IS NULL AND model_rewritten IS NOT NULL")
                   .select(F.lit("model_aliases"), "model_rewritten", "count")))
    return keys.groupBy("dictionary", "lookup_key").agg(F.sum("count").alias("n"))


def suggest_targets(keys: DataFrame, entries: DataFrame, most: int = 2) -> DataFrame:
    """The targets of the aliases nearest to each key, at a distance of ``most`` or less.

    ``keys`` has dictionary, lookup_key and n; ``entries`` has dictionary, alias and target.  A distance as great as
    the key's length says nothing, as then no letter need agree.  Keys without a near alias keep one row of nulls.
    """
    by_rank = Window.partitionBy("dictionary", "lookup_key").orderBy("distance")
    near = None
    for name in ("brand_aliases", "model_aliases"):
        own = entries.where(F.col("dictionary") == name)
        pairs = near_texts(keys.where(F.col("dictionary") == name), "lookup_key", own, "alias", most).join(own, "alias")
        near = pairs if near is None else near.unionByName(pairs)
    best = (near.where(F.col("distance") < F.length("lookup_key")).withColumn("place", F.rank().over(by_rank)).where("place = 1")
            .select("dictionary", "lookup_key", F.col("target").alias("suggestion"), "distance").distinct())
    return keys.join(best, ["dictionary", "lookup_key"], "left").select("dictionary", "lookup_key", "n", "suggestion", "distance")


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed dictionary entries for the brand and model spellings that cleaning cannot resolve.

    A model that the fill dictionary lists can be suggested even if it has no alias yet.
    """
    dicts = load_dictionaries(spark, data_dir)
    entries = (dicts.brands.select(F.lit("brand_aliases").alias("dictionary"), "alias", F.col("brand").alias("target"))
               .union(dicts.models.select(F.lit("model_aliases"), "alias", "model"))
               .union(dicts.fill.select(F.lit("model_aliases"), normalize_model_key("model"), "model")))
    return suggest_targets(unresolved_keys(read_table(spark, data_dir, "car_train"), dicts), entries)
