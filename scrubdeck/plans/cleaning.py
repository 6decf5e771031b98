"""Brand and model cleaning of listings, and the reports built on it.

The cleaning chain, for every listing row:

1. brand: normalise the raw spelling (:func:`normalize_brand_label`) and look
   it up in the brand alias dictionary (exact match; a miss gives null);
2. model: reduce the raw spelling to a key (:func:`normalize_model_key`),
   rewrite it with the ordered rule list, look it up in the model alias
   dictionary, and run the rule list once more over the model name found;
3. fill: where the cleaned brand is null, take the brand the model-to-brand
   dictionary gives for the cleaned model; a present brand is never replaced.

Row-level output runs the chain on every row, as native expressions and broadcast
joins in one scan; reports that only count run it on distinct (brand, model)
pairs.  Neither shuffles the listings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normalize import normalize_brand_label, normalize_model_key
from ..functions.rules import RewriteRule, apply_rules, collect_rules
from ..operators.distribution import with_row
from ..operators.lookup import MAX_BROADCAST_ROWS, lookup
from ..sources.dictionaries import (brand_dictionary, fill_dictionary,
                                    model_alias_dictionary)
from ..sources.tables import read_table
from ..workspace import fresh_folder, shared_root


@dataclass
class CleaningDictionaries:
    """Resolved dictionaries and the rule list that drive the cleaning chain.

    ``sizes`` holds, per dictionary ('brands', 'models', 'fill'), its key count
    and distinct target count; it decides once whether each is broadcast.
    Without it, each lookup checks the size itself.
    """
    brands: DataFrame        # alias, brand, n_entries
    models: DataFrame        # alias, model, n_entries
    fill: DataFrame          # model, brand, n_entries
    rules: list[RewriteRule]
    sizes: dict[str, tuple[int, int]] | None = None

    def broadcast(self, name: str) -> bool | None:
        if self.sizes is None:
            return None
        return self.sizes[name][0] <= MAX_BROADCAST_ROWS


def dictionary_sizes(brands: DataFrame, models: DataFrame, fill: DataFrame) -> dict[str, tuple[int, int]]:
    """(keys, distinct targets) of each resolved dictionary, in one small job."""
    parts = [d.select(F.lit(name).alias("d"), F.col(target).alias("t"))
             for name, d, target in (("brands", brands, "brand"), ("models", models, "model"),
                                     ("fill", fill, "brand"))]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = tagged.groupBy("d").agg(F.count(F.lit(1)).alias("k"), F.count_distinct("t").alias("t")).collect()
    found = {r["d"]: (int(r["k"]), int(r["t"])) for r in rows}
    return {name: found.get(name, (0, 0)) for name in ("brands", "models", "fill")}


def load_dictionaries(spark: SparkSession, data_dir: str) -> CleaningDictionaries:
    brands = brand_dictionary(spark, data_dir)
    models = model_alias_dictionary(spark, data_dir)
    fill = fill_dictionary(spark, data_dir)
    return CleaningDictionaries(
        brands=brands, models=models, fill=fill,
        rules=collect_rules(read_table(spark, data_dir, "model_rules")),
        sizes=dictionary_sizes(brands, models, fill),
    )


def with_canonical_brand(df: DataFrame, dicts: CleaningDictionaries, raw: str = "brand",
                         normalized: str = "brand_normalized",
                         out: str = "brand_cleaned") -> DataFrame:
    """Add the normalised label and its canonical brand (null on a miss or '')."""
    df = df.withColumn(normalized, normalize_brand_label(raw))
    return lookup(df, F.nullif(F.col(normalized), F.lit("")), dicts.brands,
                  "alias", "brand", out, broadcast=dicts.broadcast("brands"))


def with_canonical_model(df: DataFrame, dicts: CleaningDictionaries, raw: str = "model",
                         key: str = "model_key", rewritten: str = "model_rewritten",
                         out: str = "model_cleaned") -> DataFrame:
    """Add the model key, its rewritten form and the final canonical model."""
    df = (df.withColumn(key, normalize_model_key(raw))
          .withColumn(rewritten, apply_rules(key, dicts.rules)))
    looked_up = "__model_found"
    df = lookup(df, rewritten, dicts.models, "alias", "model", looked_up,
                broadcast=dicts.broadcast("models"))
    return df.withColumn(out, apply_rules(looked_up, dicts.rules)).drop(looked_up)


def with_brand_fill(df: DataFrame, dicts: CleaningDictionaries, brand: str = "brand_cleaned",
                    model: str = "model_cleaned", fill: str = "brand_from_model",
                    out: str = "brand_final") -> DataFrame:
    """Add the fill dictionary's brand for ``model`` and the filled brand."""
    df = lookup(df, model, dicts.fill, "model", "brand", fill, broadcast=dicts.broadcast("fill"))
    return df.withColumn(out, F.coalesce(F.col(brand), F.col(fill)))


def cleaned_pair_bound(dicts: CleaningDictionaries) -> int:
    """Upper bound on distinct non-null cleaned (brand, model) pairs of any listing table.

    A cleaned brand is a target of the brand or fill dictionary and a cleaned
    model is a rewritten target of the model dictionary, so the pairs are at
    most the product of those target counts - whatever the size of the listings.
    """
    sizes = dicts.sizes or dictionary_sizes(dicts.brands, dicts.models, dicts.fill)
    return (sizes["brands"][1] + sizes["fill"][1]) * sizes["models"][1]


def clean_trace(listings: DataFrame, dicts: CleaningDictionaries) -> DataFrame:
    """Listings plus every intermediate of the cleaning chain.

    Added columns: brand_normalized, brand_cleaned, model_key, model_rewritten,
    model_cleaned, brand_from_model, brand_final.  Unused ones are pruned by
    the optimizer, so reports pay only for what they read.
    """
    df = with_canonical_brand(listings, dicts)
    df = with_canonical_model(df, dicts)
    return with_brand_fill(df, dicts)


def clean_frame(listings: DataFrame, dicts: CleaningDictionaries, drop_target: bool = True) -> DataFrame:
    """The cleaned feature table: listing columns, brand and model replaced.

    The price target is dropped unless ``drop_target`` is false (for fitting
    models, where the label must stay on its row).  One scan with three broadcast
    joins; nothing runs before the result is asked for.
    """
    cols = [c for c in listings.columns if c != "price" or not drop_target]
    trace = clean_trace(listings, dicts)
    renamed = {"brand": F.col("brand_final").alias("brand"),
               "model": F.col("model_cleaned").alias("model")}
    return trace.select(*[renamed.get(c, F.col(c)) for c in cols])


def clean_by_spelling(listings: DataFrame, dicts: CleaningDictionaries, drop_target: bool = True) -> DataFrame:
    """The rows of :func:`clean_frame`, for stored tables that are read more than once or are large.

    Each distinct brand and model is cleaned once, and the listings look their spellings up.  The cleaned spellings are
    fixed in the shared folder first; streams can't be read ahead like that.
    """
    shared_root(listings.sparkSession)
    brands = with_canonical_brand(listings.select("brand").distinct(), dicts).select("brand", "brand_cleaned").checkpoint()
    models = with_canonical_model(listings.select("model").distinct(), dicts).withColumn("brand_cleaned", F.lit(None).cast("string"))
    entry = F.struct("model_cleaned", "brand_from_model").alias("entry")
    models = with_brand_fill(models, dicts).select("model", entry).checkpoint()
    found = lookup(lookup(listings, "brand", brands, "brand", "brand_cleaned", "__brand"), "model", models, "model", "entry", "__model")
    renamed = {"brand": F.coalesce("__brand", "__model.brand_from_model").alias("brand"), "model": F.col("__model.model_cleaned").alias("model")}
    return found.select(*[renamed.get(c, F.col(c)) for c in listings.columns if c != "price" or not drop_target])


def write_table(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it read back."""
    path = fresh_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _cleaned(spark: SparkSession, data_dir: str, table: str = "car_train") -> DataFrame:
    return clean_frame(read_table(spark, data_dir, table), load_dictionaries(spark, data_dir))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the training listings into the feature table and write it."""
    return write_table(_cleaned(spark, data_dir, "car_train"), spark, "clean_listings")


def clean_test_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the test listings with the same chain and write them."""
    return write_table(_cleaned(spark, data_dir, "car_test"), spark, "clean_test_listings")


def cleaned_listings(spark: SparkSession, data_dir: str, table: str = "car_train") -> DataFrame:
    """The cleaned feature table as a lazy frame (no write), for downstream jobs."""
    return _cleaned(spark, data_dir, table)


def normalize_brand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw brand spelling with its normalised lookup form."""
    raw = read_table(spark, data_dir, "car_train").select(F.col("brand").alias("raw_brand")).distinct()
    return raw.withColumn("normalized", normalize_brand_label("raw_brand"))


def normalize_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw model spelling with its lookup key."""
    raw = read_table(spark, data_dir, "car_train").select(F.col("model").alias("raw_model")).distinct()
    return raw.withColumn("model_key", normalize_model_key("raw_model"))


def apply_model_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null model key with its rewritten form."""
    rules = collect_rules(read_table(spark, data_dir, "model_rules"))
    keys = (read_table(spark, data_dir, "car_train")
            .select(normalize_model_key("model").alias("model_key"))
            .where(F.col("model_key").isNotNull()).distinct())
    return keys.withColumn("rewritten", apply_rules("model_key", rules))


def canonical_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw brand spelling, its normalised form and canonical brand."""
    dicts = load_dictionaries(spark, data_dir)
    raw = read_table(spark, data_dir, "car_train").select(F.col("brand").alias("raw_brand")).distinct()
    out = with_canonical_brand(raw, dicts, raw="raw_brand", normalized="normalized", out="brand")
    return out.select("raw_brand", "normalized", "brand")


def canonical_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw model spelling, its key, rewritten key and canonical model."""
    dicts = load_dictionaries(spark, data_dir)
    raw = read_table(spark, data_dir, "car_train").select(F.col("model").alias("raw_model")).distinct()
    out = with_canonical_model(raw, dicts, raw="raw_model", key="model_key",
                               rewritten="rewritten", out="model")
    return out.select("raw_model", "model_key", "rewritten", "model")


def counted_trace(spark: SparkSession, data_dir: str, table: str = "car_train") -> DataFrame:
    """The cleaning chain over distinct raw (brand, model) pairs, with their row counts.

    Counting first lets every executor collapse its rows to the few distinct
    spelling pairs before anything moves (partial aggregation), so a hot
    spelling costs one hash-map slot, and the regexes and lookups then run on
    pairs instead of rows.  Column ``n_rows`` carries the multiplicity.
    """
    pairs = (read_table(spark, data_dir, table).groupBy("brand", "model")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    return clean_trace(pairs, load_dictionaries(spark, data_dir))


def _rows(cond=None):
    return F.sum(F.col("n_rows") if cond is None else F.when(cond, F.col("n_rows")).otherwise(0))


def fill_brand_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (cleaned brand, cleaned model) pair: rows and the brand after the fill."""
    trace = counted_trace(spark, data_dir)
    return (trace.groupBy(F.col("brand_cleaned").alias("brand_before"),
                          F.col("model_cleaned").alias("model"))
            .agg(F.first("brand_final").alias("brand_after"),
                 _rows().alias("n_rows")))


def brand_summary(trace: DataFrame) -> DataFrame:
    """Per final brand: listings and those whose brand came from the model."""
    filled = F.col("brand_cleaned").isNull() & F.col("brand_final").isNotNull()
    return (trace.groupBy(F.col("brand_final").alias("brand"))
            .agg(_rows().alias("listings"), _rows(filled).alias("from_model")))


def clean_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per final brand and how many got their brand from the model."""
    return brand_summary(counted_trace(spark, data_dir))


def brand_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing brands before and after the fill, missing models, and leftovers."""
    trace = counted_trace(spark, data_dir)
    brand_null = F.col("brand_final").isNull()
    model_null = F.col("model_cleaned").isNull()
    return trace.agg(
        _rows().alias("n_rows"),
        _rows(F.col("brand_cleaned").isNull()).alias("brand_null_before"),
        _rows(brand_null).alias("brand_null_after"),
        _rows(model_null).alias("model_null"),
        _rows(brand_null & model_null).alias("both_null"),
        # distinct final models among brandless rows, null counted as one value
        (F.count_distinct(F.when(brand_null, F.col("model_cleaned")))
         + F.max(F.when(brand_null & model_null, 1).otherwise(0))).alias("unresolved_models"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ["n_rows", "brand_null_before", "brand_null_after", "model_null",
                "both_null", "unresolved_models"]])


def fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing brands before and after the fill from the model."""
    trace = counted_trace(spark, data_dir)
    out = trace.agg(_rows(F.col("brand_cleaned").isNull()).alias("null_before"),
                    _rows(F.col("brand_final").isNull()).alias("null_after"))
    out = out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ["null_before", "null_after"]])
    return out.withColumn("filled", F.col("null_before") - F.col("null_after"))


def unresolved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned models of rows still without a brand, and whether the fill dictionary lists them."""
    dicts = load_dictionaries(spark, data_dir)
    pairs = (read_table(spark, data_dir, "car_train").groupBy("brand", "model")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    trace = clean_trace(pairs, dicts)
    left = (trace.where(F.col("brand_final").isNull())
            .groupBy(F.col("model_cleaned").alias("model"))
            .agg(_rows().alias("n_rows")))
    listed = dicts.fill.select("model", F.lit(True).alias("in_fill_dictionary"))
    out = lookup(left, "model", listed, "model", "in_fill_dictionary", "in_fill_dictionary",
                 broadcast=dicts.broadcast("fill"))
    return out.select("model", "n_rows",
                      F.coalesce(F.col("in_fill_dictionary"), F.lit(False)).alias("in_fill_dictionary"))


def unmapped_model_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model spellings that clean to no model, with their row counts."""
    dicts = load_dictionaries(spark, data_dir)
    counts = (read_table(spark, data_dir, "car_train").where(F.col("model").isNotNull())
              .groupBy(F.col("model").alias("raw_model")).agg(F.count(F.lit(1)).alias("n_rows")))
    out = with_canonical_model(counts, dicts, raw="raw_model", key="model_key",
                               rewritten="rewritten", out="model")
    return out.where(F.col("model").isNull()).select("raw_model", "model_key", "rewritten", "n_rows")


def rows_missing_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).where(F.col("brand").isNull())


def rows_missing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).where(F.col("model").isNull())


def brand_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (cleaned brand, cleaned model) pair, nulls as their own values."""
    trace = counted_trace(spark, data_dir)
    return (trace.groupBy(F.col("brand_final").alias("brand"), F.col("model_cleaned").alias("model"))
            .agg(_rows().alias("n")))


def brand_model_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cleaned brand differs from the fill dictionary's brand for their model."""
    trace = counted_trace(spark, data_dir)
    conflict = (F.col("brand_cleaned").isNotNull() & F.col("brand_from_model").isNotNull()
                & (F.col("brand_cleaned") != F.col("brand_from_model")))
    return (trace.where(conflict)
            .groupBy(F.col("brand_cleaned").alias("brand"), F.col("model_cleaned").alias("model"),
                     F.col("brand_from_model").alias("expected"))
            .agg(_rows().alias("n")))


def distinct_clean_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct brands after brand cleaning (before the fill), null included."""
    dicts = load_dictionaries(spark, data_dir)
    counts = (read_table(spark, data_dir, "car_train").groupBy("brand")
              .agg(F.count(F.lit(1)).alias("n_raw")))
    out = with_canonical_brand(counts, dicts, raw="brand", out="brand_cleaned")
    return out.groupBy(F.col("brand_cleaned").alias("brand")).agg(F.sum("n_raw").alias("n_rows"))


def distinct_model_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned models (null counted once) against the alias dictionary's size."""
    dicts = load_dictionaries(spark, data_dir)
    raw = read_table(spark, data_dir, "car_train").select("model").distinct()
    models = with_canonical_model(raw, dicts).select("model_cleaned").distinct()
    n_models = models.agg(F.count(F.lit(1)).alias("distinct_models"))
    aliases = read_table(spark, data_dir, "model_aliases")
    sizes = aliases.agg(
        F.count_distinct("alias").alias("alias_keys"),
        F.count_distinct("model").alias("alias_targets"),
        F.count_distinct(F.when(~F.col("alias").rlike(r"^[a-z0-9+]+$"), F.col("alias")))
        .alias("unreachable_keys"))
    return with_row(n_models, sizes)


def unseen_test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned test models that no cleaned training row has, with their test counts."""
    dicts = load_dictionaries(spark, data_dir)
    test_raw = (read_table(spark, data_dir, "car_test").groupBy("model")
                .agg(F.count(F.lit(1)).alias("n_raw")))
    test = (with_canonical_model(test_raw, dicts).where(F.col("model_cleaned").isNotNull())
            .groupBy(F.col("model_cleaned").alias("model")).agg(F.sum("n_raw").alias("n_test")))
    train = (with_canonical_model(read_table(spark, data_dir, "car_train").select("model").distinct(), dicts)
             .select(F.col("model_cleaned").alias("model")).where(F.col("model").isNotNull()).distinct())
    return test.join(train, "model", "left_anti")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names): an
# independent statement of what each job returns, used by the tests.
# ---------------------------------------------------------------------------

# The brand fold class of normalize_brand_label, in RE2 syntax.
BRAND_FOLD_SQL_RE = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                     r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{2c}-\x{5f}]+")


def brand_label_sql(expr: str) -> str:
    return f"trim(regexp_replace(lower({expr}), '{BRAND_FOLD_SQL_RE}', ' ', 'g'))"


def model_key_sql(expr: str) -> str:
    return f"nullif(regexp_replace(lower({expr}), '[^a-z0-9+]', '', 'g'), '')"


def cleaning_trace_sql(table: str) -> str:
    """WITH clause ending in ``trace``: the table plus every cleaning intermediate."""
    return f"""
WITH RECURSIVE
brand_dict AS (SELECT alias, arg_max(brand, entry_no) AS brand FROM brand_aliases
               WHERE alias IS NOT NULL GROUP BY alias),
model_dict AS (SELECT alias, arg_max(model, entry_no) AS model FROM model_aliases
               WHERE alias IS NOT NULL GROUP BY alias),
fill_dict AS (SELECT model, arg_max(brand, entry_no) AS brand FROM model_brands
              WHERE model IS NOT NULL GROUP BY model),
rule_list AS (SELECT row_number() OVER (ORDER BY rule_no) AS k, pattern,
                     regexp_replace(coalesce(replacement, ''), '\\\\g<([0-9]+)>', '\\\\\\1', 'g') AS repl
              FROM model_rules WHERE pattern IS NOT NULL),
rule_count AS (SELECT count(*) AS n FROM rule_list),
keyed AS (SELECT *, {brand_label_sql('brand')} AS brand_normalized,
                 {model_key_sql('model')} AS model_key
          FROM {table}),
rewrite_input AS (SELECT DISTINCT model_key AS s FROM keyed WHERE model_key IS NOT NULL
                  UNION SELECT DISTINCT model FROM model_dict WHERE model IS NOT NULL),
rewrite_steps(s, k, v) AS (
  SELECT s, 0, s FROM rewrite_input
  UNION ALL
  SELECT w.s, w.k + 1, regexp_replace(w.v, r.pattern, r.repl, 'g')
  FROM rewrite_steps w JOIN rule_list r ON r.k = w.k + 1),
rewritten AS (SELECT s, v FROM rewrite_steps WHERE k = (SELECT n FROM rule_count)),
trace AS (
  SELECT t.*, bd.brand AS brand_cleaned, rw.v AS model_rewritten, rw2.v AS model_cleaned,
         fd.brand AS brand_from_model, coalesce(bd.brand, fd.brand) AS brand_final
  FROM keyed t
  LEFT JOIN brand_dict bd ON bd.alias = nullif(t.brand_normalized, '')
  LEFT JOIN rewritten rw ON rw.s = t.model_key
  LEFT JOIN model_dict md ON md.alias = rw.v
  LEFT JOIN rewritten rw2 ON rw2.s = md.model
  LEFT JOIN fill_dict fd ON fd.model = rw2.v)
"""


_FEATURES_SQL = ("car_id, brand_final AS brand, model_cleaned AS model, year, transmission, mileage, "
                 "fuel_type, tax, mpg, engine_size, paint_quality, previous_owners, has_damage")

CLEAN_LISTINGS_SQL = cleaning_trace_sql("car_train") + f"SELECT {_FEATURES_SQL} FROM trace"

CLEAN_TEST_LISTINGS_SQL = cleaning_trace_sql("car_test") + f"SELECT {_FEATURES_SQL} FROM trace"

NORMALIZE_BRAND_LABEL_SQL = (f"SELECT raw_brand, {brand_label_sql('raw_brand')} AS normalized "
                             "FROM (SELECT DISTINCT brand AS raw_brand FROM car_train)")

NORMALIZE_MODEL_KEY_SQL = (f"SELECT raw_model, {model_key_sql('raw_model')} AS model_key "
                           "FROM (SELECT DISTINCT model AS raw_model FROM car_train)")

APPLY_MODEL_RULES_SQL = cleaning_trace_sql("car_train") + """
SELECT DISTINCT model_key, model_rewritten AS rewritten FROM trace WHERE model_key IS NOT NULL"""

CANONICAL_BRAND_SQL = cleaning_trace_sql("car_train") + """
SELECT DISTINCT brand AS raw_brand, brand_normalized AS normalized, brand_cleaned AS brand FROM trace"""

CANONICAL_MODEL_SQL = cleaning_trace_sql("car_train") + """
SELECT DISTINCT model AS raw_model, model_key, model_rewritten AS rewritten, model_cleaned AS model
FROM trace"""

FILL_BRAND_FROM_MODEL_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_cleaned AS brand_before, model_cleaned AS model, any_value(brand_final) AS brand_after,
       count(*) AS n_rows
FROM trace GROUP BY ALL"""

CLEAN_BRAND_SUMMARY_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_final AS brand, count(*) AS listings,
       count(*) FILTER (WHERE brand_cleaned IS NULL AND brand_final IS NOT NULL) AS from_model
FROM trace GROUP BY brand_final"""

BRAND_FILL_AUDIT_SQL = cleaning_trace_sql("car_train") + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE brand_cleaned IS NULL) AS brand_null_before,
       count(*) FILTER (WHERE brand_final IS NULL) AS brand_null_after,
       count(*) FILTER (WHERE model_cleaned IS NULL) AS model_null,
       count(*) FILTER (WHERE brand_final IS NULL AND model_cleaned IS NULL) AS both_null,
       (SELECT count(*) FROM (SELECT DISTINCT model_cleaned FROM trace WHERE brand_final IS NULL))
         AS unresolved_models
FROM trace"""

FILL_REPORT_SQL = cleaning_trace_sql("car_train") + """
SELECT count(*) FILTER (WHERE brand_cleaned IS NULL) AS null_before,
       count(*) FILTER (WHERE brand_final IS NULL) AS null_after,
       count(*) FILTER (WHERE brand_cleaned IS NULL) - count(*) FILTER (WHERE brand_final IS NULL) AS filled
FROM trace"""

UNRESOLVED_MODELS_SQL = cleaning_trace_sql("car_train") + """
SELECT model_cleaned AS model, count(*) AS n_rows,
       coalesce(model_cleaned IN (SELECT model FROM model_brands), false) AS in_fill_dictionary
FROM trace WHERE brand_final IS NULL GROUP BY model_cleaned"""

UNMAPPED_MODEL_SPELLINGS_SQL = cleaning_trace_sql("car_train") + """
SELECT model AS raw_model, any_value(model_key) AS model_key, any_value(model_rewritten) AS rewritten,
       count(*) AS n_rows
FROM trace WHERE model IS NOT NULL AND model_cleaned IS NULL GROUP BY model"""

ROWS_MISSING_BRAND_SQL = f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) WHERE brand IS NULL"

ROWS_MISSING_MODEL_SQL = f"SELECT * FROM ({CLEAN_LISTINGS_SQL}) WHERE model IS NULL"

BRAND_MODEL_COUNTS_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_final AS brand, model_cleaned AS model, count(*) AS n FROM trace GROUP BY ALL"""

BRAND_MODEL_CONFLICTS_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_cleaned AS brand, model_cleaned AS model, brand_from_model AS expected, count(*) AS n
FROM trace WHERE brand_cleaned <> brand_from_model GROUP BY ALL"""

DISTINCT_CLEAN_BRANDS_SQL = cleaning_trace_sql("car_train") + """
SELECT brand_cleaned AS brand, count(*) AS n_rows FROM trace GROUP BY brand_cleaned"""

DISTINCT_MODEL_COUNT_SQL = cleaning_trace_sql("car_train") + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT model_cleaned FROM trace)) AS distinct_models,
       (SELECT count(DISTINCT alias) FROM model_aliases) AS alias_keys,
       (SELECT count(DISTINCT model) FROM model_aliases) AS alias_targets,
       (SELECT count(DISTINCT alias) FROM model_aliases
         WHERE NOT regexp_full_match(alias, '[a-z0-9+]+')) AS unreachable_keys"""

UNSEEN_TEST_MODELS_SQL = f"""
SELECT model, count(*) AS n_test FROM ({CLEAN_TEST_LISTINGS_SQL})
WHERE model IS NOT NULL AND model NOT IN (SELECT model FROM ({CLEAN_LISTINGS_SQL}) WHERE model IS NOT NULL)
GROUP BY model"""
