"""Join texts to known ones at a small edit distance, through deletion neighbourhoods.

Two texts within ``most`` insertions, deletions and replacements of each other have a form in
common that arises from either by deleting at most ``most`` characters.  Joining on such
forms finds all pairs by equality; the exact distance of the few that meet is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lookup import sized_broadcast


def deletion_forms(c: Column, most: int) -> Column:
    """All distinct texts that arise from ``c`` by deleting up to ``most`` characters."""
    forms = F.array(c)
    for _ in range(most):
        shorter = F.flatten(F.transform(forms, lambda t: F.transform(
            F.sequence(F.lit(0), F.greatest(F.length(t) - 1, F.lit(0))),
            lambda i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t))))))
        forms = F.array_distinct(F.concat(forms, shorter))
    return forms


def near_texts(texts: DataFrame, text: str, known: DataFrame, alias: str, most: int = 2) -> DataFrame:
    """Pairs of distinct values ``text`` and ``alias`` at a distance of at most ``most``, with their ``distance``.

    Nulls have no partner.  Texts longer than every alias by more than ``most`` are passed over before
    their forms are made, so long free text costs nothing.
    """
    aliases = known.select(F.col(alias).alias("__alias")).where("__alias IS NOT NULL").distinct()
    longest = aliases.agg(F.max(F.length("__alias")).alias("__longest"))  # one row
    wanted = (texts.select(F.col(text).alias("__text")).where("__text IS NOT NULL").distinct()
              .join(F.broadcast(longest), F.length("__text") <= F.col("__longest") + most).drop("__longest"))
    forms = sized_broadcast(aliases.select("__alias", F.explode(deletion_forms(F.col("__alias"), most)).alias("__form")))
    met = wanted.select("__text", F.explode(deletion_forms(F.col("__text"), most)).alias("__form")).join(forms, "__form")
    pairs = met.select("__text", "__alias").distinct().withColumn("distance", F.levenshtein("__text", "__alias").cast("bigint"))
    return pairs.where(F.col("distance") <= most).select(F.col("__text").alias(text), F.col("__alias").alias(alias), "distance")
