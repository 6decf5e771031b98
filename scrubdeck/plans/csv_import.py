"""Import of exported listings, from CSV lines or whole files: typed rows plus a quarantine of bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_files import parse_exports
from ..sources.csv_lines import parse_lines, rejected_lines, typed_columns, typed_rows
from ..sources.tables import LISTING_COLUMNS, read_table
from ..workspace import fresh_folder

LINE_KEYS = ["line_id", "file_name", "line_no", "line"]


def parse_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV lines; write good rows and quarantined lines; return the good rows."""
    parsed = parse_lines(read_table(spark, data_dir, "listing_csv_lines"))
    good, _ = write_parsed(parsed, fresh_folder(spark, "parse_listing_csv"))
    return good


def write_parsed(parsed: DataFrame, folder: str, mode: str = "errorifexists"
                 ) -> tuple[DataFrame, DataFrame]:
    """Write every parsed line once, split by outcome; return (good rows, quarantine).

    One scan of the lines feeds both outputs: the table at ``folder`` is
    partitioned by ``outcome`` ('good', 'rejected', 'header'); good rows and the
    quarantine are its partitions, read back with partition pruning.
    """
    outcome = (F.when(F.col("reason").isNull(), F.lit("good"))
               .when(F.col("reason") == "header", F.lit("header")).otherwise(F.lit("rejected")))
    staged = parsed.select(outcome.alias("outcome"), *LINE_KEYS, "reason", *typed_columns())
    staged.write.mode(mode).partitionBy("outcome").parquet(folder)
    table = parsed.sparkSession.read.schema(staged.schema).parquet(folder)
    good = table.where(F.col("outcome") == "good").select(*typed_rows(parsed).columns)
    bad = table.where(F.col("outcome") == "rejected").select(*LINE_KEYS, "reason")
    return good, bad


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV lines that are neither a header nor parseable, with the reason."""
    return rejected_lines(parse_lines(read_table(spark, data_dir, "listing_csv_lines")), LINE_KEYS)


def import_exports(files: DataFrame, folder: str, text: str = "text", key: str = "file_id") -> tuple[DataFrame, DataFrame]:
    """Import the files in ``text`` below ``folder``; returns the tables (good rows, quarantine) as written.

    Records are parsed once and written by outcome; each of the two tables reads its own part.
    """
    parsed = parse_exports(files, text, [key])
    staged = parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "good").otherwise("rejected"))
    staged.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    written = files.sparkSession.read.schema(staged.schema).parquet(folder)
    return (written.where("outcome = 'good'").select(key, *[name for name, _ in LISTING_COLUMNS]),
            written.where("outcome = 'rejected'").select(key, "record_no", "record", "reason"))


def import_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the export files of several exporters, finding each column by the file's own header."""
    good, _ = import_exports(read_table(spark, data_dir, "listing_exports"), fresh_folder(spark, "import_listing_exports"))
    return good


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect)
# ---------------------------------------------------------------------------

def _parsed_lines_sql() -> str:
    from ..sources.csv_lines import DECIMAL_PATTERN, HEADER, HEADER_FIELDS, MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    numeric = [i for i, n in enumerate(HEADER_FIELDS)
               if n not in ("brand", "model", "transmission", "fuel_type")]
    checks = " OR ".join(f"NOT (f[{i + 1}] IN ({tokens}) OR regexp_full_match(f[{i + 1}], "
                         f"'{DECIMAL_PATTERN[1:-2]}'))" for i in numeric)
    field = ("list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') "
             "AND ends_with(x, '\"') THEN replace(x[2:-2], '\"\"', '\"') ELSE x END)")
    return f"""
WITH split AS (
  SELECT line_id, file_name, line_no, line,
         regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1) AS raw
  FROM listing_csv_lines),
fielded AS (SELECT *, {field} AS f, len(raw) AS n_fields FROM split),
classified AS (
  SELECT *, CASE WHEN line = '{HEADER}' THEN 'header'
                 WHEN line IS NULL OR n_fields <> {len(HEADER_FIELDS)} THEN 'field_count'
                 WHEN {checks} THEN 'bad_number' END AS reason
  FROM fielded)
"""


def _typed_sql() -> str:
    from ..sources.csv_lines import HEADER_FIELDS, MISSING_TOKENS
    from ..sources.tables import LISTING_COLUMNS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    cols = []
    for i, (name, dtype) in enumerate(LISTING_COLUMNS):
        v = f"CASE WHEN f[{i + 1}] IN ({tokens}) THEN NULL ELSE f[{i + 1}] END"
        target = {"bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR"}[dtype.simpleString()]
        if target == "BIGINT":
            v = f"CAST(CAST({v} AS DOUBLE) AS BIGINT)"
        elif target == "DOUBLE":
            v = f"CAST({v} AS DOUBLE)"
        cols.append(f"{v} AS {name}")
    return ", ".join(cols)


PARSE_LISTING_CSV_SQL = _parsed_lines_sql() + f"SELECT {_typed_sql()} FROM classified WHERE reason IS NULL"

REJECTED_CSV_LINES_SQL = _parsed_lines_sql() + """
SELECT line_id, file_name, line_no, line, reason FROM classified
WHERE reason IS NOT NULL AND reason <> 'header'"""
