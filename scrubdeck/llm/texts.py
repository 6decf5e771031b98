"""Helpers shared by the text operators: column batches in Python tasks, and table access.

Python code runs inside Spark tasks on Arrow batches.  A batch is handed on in
slices of bounded size, so a run of very long texts cannot fill a worker's memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
#: Bytes that a task hands to Python at once (one row at least).
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Words are runs of anything but the space and the control characters tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_arrow(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` in bounded memory: small batches go in, and what a task has freed goes back to the system.

    Python workers live on from task to task and from job to job, so what they keep adds up.
    """
    conf = df.sparkSession.conf
    now = conf.get(_BATCH_SETTING).rstrip("b")
    if not now.isdigit() or int(now) > BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))

    @wraps(run)
    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return df.mapInArrow(tidy, schema)


def _slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of about ``size`` bytes each (one row at least)."""
    rows = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def map_batches(df: DataFrame, func: Callable[[dict[str, list]], dict[str, list]],
                schema: str, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``func`` (columns in, columns out, as lists) to every slice of ``df``, of about ``size`` bytes."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, size):
                out = func(part.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type, from_pandas=True) for f in arrow], schema=arrow)

    return in_arrow(df, run, schema)


def keep_rows(df: DataFrame, text: str, wanted: Callable[[list], list]) -> DataFrame:
    """The rows of ``df`` whose ``text`` gets a true value from ``wanted`` (texts in, truths out)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield part.filter(pa.array(wanted(part.column(text).to_pylist()), pa.bool_()))

    return in_arrow(df, run, df.schema)


def map_column(df: DataFrame, text: str, func: Callable[[list], list]) -> DataFrame:
    """``df`` with the string column ``text`` replaced by ``func`` of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                at = part.schema.get_field_index(text)
                new = pa.array(func(part.column(at).to_pylist()), part.schema.field(at).type)
                yield part.set_column(at, part.schema.field(at), new)

    return in_arrow(df, run, df.schema)


def n_words(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def fold(key: Column, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the checksum of its key as text (null: as empty text)."""
    return (F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")
