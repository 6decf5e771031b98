"""Try out edits of the dictionaries before they replace those in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.distribution import with_row
from ..sources.dictionaries import DICTIONARY_COLUMNS, latest_entries
from ..sources.tables import read_table
from .cleaning import CleaningDictionaries, clean_trace, dictionary_sizes, load_dictionaries, write_table


def apply_edits(entries: DataFrame, edits: DataFrame, key: str, target: str) -> DataFrame:
    """``entries`` (entry_no, ``key``, ``target``) after the ``edits`` (edit_no, action, entry, target).

    An edit settles its entry whatever stood there, so only the last one of each entry counts: 'set' leaves one row,
    'remove' none.  Other actions, and 'set' without a target, are skipped.  New rows are numbered after the old ones.
    """
    valid = edits.where("entry IS NOT NULL AND (action = 'remove' OR action = 'set' AND target IS NOT NULL)")
    last = valid.groupBy("entry").agg(F.max(F.struct("edit_no", "action", "target")).alias("edit")).select("entry", "edit.*")
    highest = entries.agg(F.coalesce(F.max("entry_no"), F.lit(0)).alias("highest"))
    fresh = with_row(last.where("action = 'set'"), highest).select(
        (F.col("highest") + F.col("edit_no")).cast("int").alias("entry_no"), F.col("entry").alias(key), F.col("target").alias(target))
    kept = entries.join(last.select(F.col("entry").alias(key)), key, "left_anti").select("entry_no", key, target)
    return kept.unionByName(fresh)


def edited_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three dictionaries with the proposed edits applied, written as new tables."""
    edits = read_table(spark, data_dir, "dictionary_edits")
    return {name: write_table(apply_edits(read_table(spark, data_dir, name), edits.where(F.col("dictionary") == name), *columns),
                              spark, f"edited-{name}") for name, columns in DICTIONARY_COLUMNS.items()}


def preview_dictionary_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the proposed edits would change cleaned listings: brand and model before and after, with row counts."""
    stored = load_dictionaries(spark, data_dir)
    brands, models, fill = (latest_entries(table, *DICTIONARY_COLUMNS[name])
                            for name, table in edited_dictionaries(spark, data_dir).items())
    edited = CleaningDictionaries(brands, models, fill, stored.rules, dictionary_sizes(brands, models, fill))
    pairs = read_table(spark, data_dir, "car_train").groupBy("brand", "model").agg(F.count(F.lit(1)).alias("k"))
    labels = lambda when: [F.col("brand_final").alias(f"brand_{when}"), F.col("model_cleaned").alias(f"model_{when}")]
    before = clean_trace(pairs, stored).select("brand", "model", "k", *labels("before"))
    both = clean_trace(before, edited).select("k", "brand_before", "model_before", *labels("after"))
    same = F.col("brand_before").eqNullSafe(F.col("brand_after")) & F.col("model_before").eqNullSafe(F.col("model_after"))
    return (both.where(~same).groupBy("brand_before", "model_before", "brand_after", "model_after").agg(F.sum("k").alias("n")))
