"""Parse exported listing CSV text, one line per row, into typed listings.

Lines arrive as rows of text (from a table of lines, or ``spark.read.text``).
Each line is split with one regular expression - a field is either a quoted
run (``""`` inside stands for ``"``) or text up to the next comma - so parsing
is a native, per-row expression: no Python, no shuffle, any line order.

A line is *good* when it has exactly the header's number of fields and every
numeric field is a missing-value token or a plain decimal number; bad lines
are kept aside with the reason.  Header lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import LISTING_COLUMNS

HEADER_FIELDS = [name for name, _ in LISTING_COLUMNS]
HEADER = ",".join(HEADER_FIELDS)

# Texts that mean "missing": the empty field and pandas' default NA tokens.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "nan", "NaN", "null", "NULL", "None", "#N/A",
                  "<NA>", "-NaN", "-nan", "#NA", "#N/A N/A", "1.#IND", "-1.#IND",
                  "1.#QNAN", "-1.#QNAN"]

# A field after a comma: quoted runs, in which commas count as text, and anything else up to
# the next comma.  The line gets a leading comma so every field, the first included, is found
# the same way.  The possessive quantifiers never go back, so a field may have any length.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'

DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Array of raw field texts of a CSV line (quotes not yet removed)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Drop a field's outer quotes and read ``""`` as ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _missing(text: Column) -> Column:
    return text.isin(MISSING_TOKENS)


def field_ok(text: Column) -> Column:
    return _missing(text) | text.rlike(DECIMAL_PATTERN)


def parse_lines(lines: DataFrame, line_col: str = "line",
                columns=LISTING_COLUMNS) -> DataFrame:
    """Add ``fields`` (unquoted texts), ``n_fields`` and ``reason`` (null for a good line).

    ``reason`` is 'header' for header lines, 'field_count' for a wrong number of
    fields and 'bad_number' when a numeric field is neither missing nor a number.  A null line
    has no fields.
    The verdict is one fold over the fields (count them, and flag a bad numeric
    field by its position), so a filter on ``reason`` that the optimizer moves
    towards the scan still parses each line once.
    """
    header = ",".join(name for name, _ in columns)
    numeric = F.array(*[F.lit(not isinstance(t, T.StringType)) for _, t in columns])
    df = lines.withColumn("fields", F.transform(split_fields(F.col(line_col)), unquote))
    start = F.struct(F.lit(0).alias("n"), F.lit(False).alias("bad"))

    def step(acc, text):
        is_numeric = F.coalesce(F.get(numeric, acc["n"]), F.lit(False))
        return F.struct((acc["n"] + 1).alias("n"),
                        (acc["bad"] | (is_numeric & ~field_ok(text))).alias("bad"))

    def verdict(acc):
        return (F.when(acc["n"] != len(columns), F.lit("field_count"))
                .when(acc["bad"], F.lit("bad_number")))

    reason = F.when(F.col(line_col).isNull(), F.lit("field_count")).when(F.col(line_col) == header, F.lit("header")).otherwise(
        F.aggregate(F.col("fields"), start, step, verdict))
    return df.withColumn("n_fields", F.size("fields")).withColumn("reason", reason)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    value = F.when(~_missing(text), text)
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.LongType):
        whole = F.regexp_extract(value, r"^([+-]?[0-9]+)(\.0+)?$", 1)
        return F.when(whole != "", whole.try_cast("bigint")).otherwise(
            value.try_cast("double").try_cast("bigint"))
    return value.try_cast(dtype)


def typed_columns(columns=LISTING_COLUMNS) -> list[Column]:
    """Typed listing columns from the ``fields`` array; null on lines that are not good."""
    good = F.col("reason").isNull()
    return [F.when(good, typed_value(F.col("fields")[i], t)).alias(name)
            for i, (name, t) in enumerate(columns)]


def typed_rows(parsed: DataFrame, columns=LISTING_COLUMNS) -> DataFrame:
    """Good parsed lines as typed listing rows, in header order."""
    return parsed.where(F.col("reason").isNull()).select(*typed_columns(columns))


def rejected_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Bad (non-header) parsed lines with ``keep`` columns and the reason."""
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != "header")).select(*keep, "reason")
