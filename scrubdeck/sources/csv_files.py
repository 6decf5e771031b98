"""Read whole CSV files of listings, each by its own header.

A record ends at a line break outside quotes, so quoted text may hold line breaks.  Within one file the
quote state runs from the first character to the last; a file is therefore one row of text, cut into
records by one native expression.  Its records are then dealt over the cluster, as one
file may hold most of them.

The header tells where each column stands: names match by their letters a to z alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv_lines import field_ok, split_fields, typed_value, unquote
from .tables import LISTING_COLUMNS

# A record after a line feed: quoted runs, in which line feeds count as text, and anything else up to
# the next one.  Nothing is ever tried twice, so a record may have any length.
RECORD_PATTERN = r'\n((?:[^"\n]++|"[^"]*+(?:"|\z))*+)'


def split_records(text: Column) -> Column:
    """Array of the records of a CSV file, the header first, without their line ends.

    A byte order mark is no part of the header, and a line break at the end adds no record.
    """
    body = F.regexp_replace(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n\z", "")
    # the carriage return before each line end goes; the last record, which has no line end, gets one to lose
    records = F.regexp_extract_all(F.concat(F.lit("\n"), body, F.lit("\r")), F.lit(RECORD_PATTERN), 1)
    return F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", ""))


def _letters(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[^A-Za-z]", ""))


def parse_exports(files: DataFrame, text: str, keep: list[str], columns=LISTING_COLUMNS) -> DataFrame:
    """One row per record of each file: ``keep``, ``record_no`` (from 1), ``record``, ``reason`` and ``columns``.

    ``reason`` is null for a good record, 'field_count' where a record has not as many fields as its header and
    'bad_number' where a numeric listing column holds neither a number nor a missing-value token.  Unknown columns
    are ignored, of repeated ones the first counts, and those a file lacks are null.  A null text has no records.
    """
    cut = files.select(*keep, split_records(F.col(text)).alias("records"))
    names = F.transform(split_fields(F.get("records", F.lit(0))), lambda f: _letters(unquote(f)))
    headed = cut.withColumn("names", names).select(
        *keep, F.size("names").alias("width"),
        F.array(*[F.array_position("names", name.replace("_", "")).cast("int") for name, _ in columns]).alias("places"),
        F.posexplode("records").alias("record_no", "record")).where("record_no > 0")
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fields = headed.repartition(parts).withColumn("fields", F.transform(split_fields(F.col("record")), unquote))
    values = F.transform("places", lambda p: F.when(p > 0, F.get("fields", p - 1)))
    numeric = [i for i, (_, t) in enumerate(columns) if not isinstance(t, T.StringType)]
    bad = F.exists(F.array(*[F.col("values")[i] for i in numeric]), lambda v: v.isNotNull() & ~field_ok(v))
    reason = F.when(F.size("fields") != F.col("width"), "field_count").when(bad, "bad_number")
    judged = fields.withColumn("values", values).withColumn("reason", reason)
    return judged.select(*keep, "record_no", "record", "reason", *[
        F.when(F.col("reason").isNull(), typed_value(F.col("values")[i], t)).alias(name) for i, (name, t) in enumerate(columns)])


def read_csv_files(spark: SparkSession, path: str, columns=LISTING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """CSV files at ``path`` as (good rows, rejected records with their file, number and reason)."""
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("file_name"))
    parsed = parse_exports(files, "value", ["file_name"], columns)
    return (parsed.where("reason IS NULL").select(*[name for name, _ in columns]),
            parsed.where("reason IS NOT NULL").select("file_name", "record_no", F.col("record").alias("line"), "reason"))
