"""Structured Streaming versions of the listing jobs.

Sources are file streams over a table's Parquet files, so new files appended
to the table are picked up by the next micro-batch.  The dictionaries are
static frames joined into each batch (stream-static broadcast joins).  Every
job keeps a checkpoint below the session's shared folder:

* row-wise jobs (cleaning) append to a Parquet file sink, whose commit log
  makes the output exactly-once across restarts;
* counting jobs keep their counts in checkpointed aggregation state and write
  the changed counts of each batch to ``<sink>/batch_id=<n>`` with overwrite,
  so a replayed batch rewrites its own folder instead of adding rows; the
  current result is the latest count of each key;
* the CSV job writes good rows and the quarantine of each batch the same way.

``run_*`` functions start a query on given folders and return it;
``*_result`` functions read what a query wrote.  The registered jobs run a
stream to completion over everything present (``availableNow``) and return
the result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.cleaning import brand_summary, clean_frame, clean_trace, load_dictionaries
from ..plans.csv_import import write_parsed
from ..sources.csv_lines import parse_lines
from ..sources.tables import SCHEMAS, table_path
from ..workspace import fresh_folder


def _is_single_file(spark: SparkSession, path: str, name: str) -> bool:
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` (a folder of parts, or one file)."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_single_file(spark, path, name):
        return reader.parquet(path)
    # a table stored as one file: watch its folder for that file name
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of table ``name``'s schema arriving in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ---------------------------------------------------------------------------
# Row-wise cleaning
# ---------------------------------------------------------------------------

def run_clean_listings(source: DataFrame, data_dir: str, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Clean arriving listings and append them to a Parquet sink (exactly once)."""
    dicts = load_dictionaries(source.sparkSession, data_dir)
    cleaned = clean_frame(source, dicts)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start(sink)


# ---------------------------------------------------------------------------
# Running counts
# ---------------------------------------------------------------------------

def _versioned_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def _run_counts(counts: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update").foreachBatch(_versioned_writer(sink))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def latest_counts(spark: SparkSession, sink: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current result of a counting stream: the latest written values per key."""
    written = spark.read.parquet(sink)
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return written.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def run_raw_model_counts(source: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running rows per raw (non-null) model spelling."""
    counts = (source.where(F.col("model").isNotNull()).groupBy("model")
              .agg(F.count(F.lit(1)).alias("n")))
    return _run_counts(counts, sink, checkpoint, available_now)


def raw_model_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_counts(spark, sink, ["model"], ["n"])


def run_brand_summary(source: DataFrame, data_dir: str, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running listings and from-model fills per final brand."""
    dicts = load_dictionaries(source.sparkSession, data_dir)
    trace = clean_trace(source.withColumn("n_rows", F.lit(1).cast("bigint")), dicts)
    return _run_counts(brand_summary(trace), sink, checkpoint, available_now)


def brand_summary_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_counts(spark, sink, ["brand"], ["listings", "from_model"])


def run_null_counts(source: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Running null count of every column (one state row for the whole stream)."""
    wide = source.groupBy(F.lit(0).alias("__all")).agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in source.columns])
    return _run_counts(wide, sink, checkpoint, available_now)


def null_counts_result(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    # one row at most; a stream without rows has none, and nothing missing
    latest = latest_counts(spark, sink, ["__all"], columns).agg(*(F.coalesce(F.max(f"`{c}`"), F.lit(0)).alias(c) for c in columns))
    return _batch_null_counts_from_wide(latest, columns)


def _batch_null_counts_from_wide(wide: DataFrame, columns: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("n_null"))
               for c in columns]
    return wide.select(F.inline(F.array(*entries)))


# ---------------------------------------------------------------------------
# CSV lines
# ---------------------------------------------------------------------------

def run_parse_csv_lines(source: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse arriving CSV lines; each batch writes its good rows and quarantine once."""
    parsed = parse_lines(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parsed(batch, f"{sink}/batch_id={batch_id}", mode="overwrite")

    writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def parsed_csv_result(spark: SparkSession, sink: str) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantine) written by :func:`run_parse_csv_lines`."""
    from ..plans.csv_import import LINE_KEYS
    from ..sources.csv_lines import HEADER_FIELDS
    table = spark.read.parquet(sink)
    good = table.where(F.col("outcome") == "good").select(*HEADER_FIELDS)
    bad = table.where(F.col("outcome") == "rejected").select(*LINE_KEYS, "reason")
    return good, bad


# ---------------------------------------------------------------------------
# Registered jobs: run to completion over what is there now
# ---------------------------------------------------------------------------

def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = fresh_folder(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_clean_listings")
    run_clean_listings(stream_table(spark, data_dir, "car_train"), data_dir, sink,
                       checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_raw_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_raw_model_counts")
    run_raw_model_counts(stream_table(spark, data_dir, "car_train"), sink, checkpoint).awaitTermination()
    return raw_model_counts_result(spark, sink)


def stream_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_brand_summary")
    run_brand_summary(stream_table(spark, data_dir, "car_train"), data_dir, sink,
                      checkpoint).awaitTermination()
    return brand_summary_result(spark, sink)


def stream_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_null_counts")
    source = stream_table(spark, data_dir, "car_train")
    run_null_counts(source, sink, checkpoint).awaitTermination()
    return null_counts_result(spark, sink, source.columns)


def stream_parse_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "stream_parse_csv_lines")
    run_parse_csv_lines(stream_table(spark, data_dir, "listing_csv_lines"), sink,
                        checkpoint).awaitTermination()
    return parsed_csv_result(spark, sink)[0]
