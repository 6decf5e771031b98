"""Table profiles: shapes, column info, null counts and numeric summaries.

Every profile is one aggregation pass over the table - all per-column
aggregates in a single ``agg`` with partial aggregation on the executors - and
the one-row result is turned into one row per column with ``inline``.  Nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)

QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _rows_per_column(wide: DataFrame, entries) -> DataFrame:
    """Turn a one-row frame into one row per entry struct (a list of Columns)."""
    return wide.select(F.inline(F.array(*entries)))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_columns) for one table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null) per column, in schema order."""
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(i + 1).cast("int").alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                        F.col(f"c{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return _rows_per_column(wide, entries)


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null) per column; only SQL nulls count."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}")
                    for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
               for i, c in enumerate(df.columns)]
    return _rows_per_column(wide, entries)


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, n_null, n_rows) per column."""
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}")
                    for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"),
                        F.col("n_rows").alias("n_rows"))
               for i, c in enumerate(df.columns)]
    return _rows_per_column(wide, entries)


# Most distinct values of a column that may meet in one task; above it exact quartiles
# are computed with distributed ranks instead.
MAX_PERCENTILE_DISTINCT = 1_000_000


def _card(df: DataFrame, columns: list[str]) -> dict[str, int]:
    row = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`").cast("double"), 0.05).alias(f"d{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"d{i}"] for i, c in enumerate(columns)}


def _moments(df: DataFrame, columns: list[str], more) -> DataFrame:
    """One row per column: the aggregates that ``more`` gives for it (name: Column), in one pass."""
    found = [more(F.col(f"`{c}`").cast("double")) for c in columns]
    wide = df.agg(*[a.alias(f"{name}{i}") for i, aggs in enumerate(found) for name, a in aggs.items()])
    return _rows_per_column(wide, [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}{i}").alias(name) for name in found[i]])
                                   for i, c in enumerate(columns)])


def _quartile_parts(df: DataFrame, columns: list[str], exact: bool, accuracy: int,
                    max_counters: int, moments: bool) -> DataFrame:
    from .quantiles import counted_quantiles, exact_quantiles

    def others(x):
        return {"mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)} if moments else {}

    if not exact:
        found = _moments(df, columns, lambda x: {
            "n": F.count(x), "q": F.percentile_approx(x, [*QUARTILES], accuracy), **others(x)})
        return found.select("column_name", "n", *[F.col("q")[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))],
                            *others(F.lit(0)))
    card = _card(df, columns) if columns else {}
    found = df.sparkSession.createDataFrame([], "column_name string, n bigint, q0 double, q1 double, q2 double")
    for quantiles, chosen in ((counted_quantiles, [c for c in columns if card[c] <= max_counters]),
                              (exact_quantiles, [c for c in columns if card[c] > max_counters])):
        if chosen:
            long = df.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value")) for c in chosen])))
            found = found.union(quantiles(long, "column_name", "value", QUARTILES))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    return out.join(_moments(df, columns, others), "column_name") if moments else out


def column_quartiles(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000,
                     max_counters: int = MAX_PERCENTILE_DISTINCT) -> DataFrame:
    """(column_name, n, q25, q50, q75) per column, over non-null values as doubles.

    Exact quartiles interpolate linearly at position ``p*(n-1)``.  A first
    HyperLogLog pass sizes each column: up to ``max_counters`` distinct values
    its value counts meet in one task; an id-like column takes
    :func:`scrubdeck.operators.quantiles.exact_quantiles`, which never holds a
    column's distinct values in one task.  ``exact=False`` uses
    ``percentile_approx`` (rank error at most n / ``accuracy``).
    """
    return _quartile_parts(df, columns, exact, accuracy, max_counters, moments=False)


def describe(df: DataFrame, columns: list[str] | None = None, exact: bool = True,
             accuracy: int = 10000, max_counters: int = MAX_PERCENTILE_DISTINCT) -> DataFrame:
    """n, mean, sample std, min, quartiles and max per numeric column.

    Quartiles as in :func:`column_quartiles`.
    """
    columns = columns or numeric_columns(df)
    out = _quartile_parts(df, columns, exact, accuracy, max_counters, moments=True)
    return out.select("column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def stored_order(df: DataFrame, position: str = "position") -> DataFrame:
    """Attach the stored position key (file path, row index within the file).

    Parquet exposes each row's file and index through the hidden ``_metadata``
    column, so stored order needs no shuffle and no row-number window.
    """
    return (df.withColumn("__file", F.col("_metadata.file_path"))
            .withColumn("__row", F.col("_metadata.row_index")))


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in stored order (files by name, rows by index), numbered from 1.

    Files are opened by name until ``n`` rows are found, and no others are read.
    """
    path, first, found = F.col("_metadata.file_path"), [], 0
    for file in sorted(df.inputFiles()):
        names = [file, file.replace(":///", ":/", 1)]  # the same path in two spellings
        first += names
        found += df.where(path.isin(names)).limit(n - found).count()
        if found >= n:
            df = df.where(path.isin(first))
            break
    ordered = stored_order(df).orderBy("__file", "__row").limit(n)
    cols = df.columns
    # the window runs over the n rows left after the limit
    numbered = ordered.withColumn("position",
                                  F.row_number().over(Window.orderBy("__file", "__row")))
    return numbered.select(F.col("position").cast("int"), *cols)
