"""Dictionary lookups as many-to-one left joins.

A lookup keeps every input row and adds the target of an exact, case-sensitive
key match (null on a miss or a null key).  The dictionary must hold each key
once - :func:`scrubdeck.sources.dictionaries.latest_entries` guarantees it - so
the join can never multiply rows.

Dictionaries are normally tiny, and then the join is a broadcast hash join: the
listings are never shuffled, and a hot key (one spelling holding a third of all
rows) costs nothing extra.  The broadcast is only hinted after the dictionary's
row count is checked against ``max_broadcast_rows`` (a bounded ``limit`` count,
so the check itself never scans more than that many rows); above it the join is
left to the planner, and adaptive execution picks sort-merge with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries up to this many keys are broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows+1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size is checked to be small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup(df: DataFrame, key, dictionary: DataFrame, dict_key: str, dict_target: str,
           out: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
           broadcast: bool | None = None) -> DataFrame:
    """Left-join ``dictionary`` on ``key`` (a column name or expression) into ``out``.

    ``dictionary`` must have unique ``dict_key`` values.  ``out`` replaces any
    existing column of that name.  ``broadcast`` passes a size decision already
    made for this dictionary; when None the size is checked here.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    probe = "__lookup_key"
    side = (dictionary.select(F.col(dict_key).alias(probe), F.col(dict_target).alias(out))
            .where(F.col(probe).isNotNull()))
    if broadcast is None:
        side = sized_broadcast(side, max_broadcast_rows)
    elif broadcast:
        side = F.broadcast(side)
    base = df.drop(out) if out in df.columns else df
    joined = base.withColumn(probe, key_col).join(side, on=probe, how="left")
    return joined.drop(probe)


