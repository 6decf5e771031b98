"""Which sets of columns determine another column, up to a few exceptions.

A rule is useful if its combinations repeat: each one predicts all rows with its most frequent label but
the first.  One counted set of columns settles many others.  Adding columns to a set and its label can only lower the
number of repeated rows, which bounds how many any larger set predicts.  Taking columns away can only lower the
number of rows with the most frequent label of their combination, which bounds any smaller set.  So the search counts
sets of middling size first, chosen so that few of them settle all.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import fresh_folder

#: The columns of a set, and the label that they determine.
Rule = tuple[frozenset[str], str]

#: About so many rows are counted together in one task.
BUCKET_ROWS = 25_000

#: Columns with at least this entropy together have enough values to deal rows to buckets evenly.
DEALING_SPREAD = 4.0

#: Rows for each combination, as a logarithm: at least so many, and smaller sets are likely settled; at most so many, and larger ones are.
SETTLES_SMALLER, SETTLES_LARGER = -0.5, 1.6

#: So many sets are weighed against each other when the next ones to count are chosen.
MAX_WEIGHED = 4096


def _chosen(rows: DataFrame, columns: list[str], sets: list[frozenset[str]]) -> DataFrame:
    """``rows`` once for each of the ``sets`` in which it has no gap, with the number ``set`` and ``bits`` for its columns."""
    bits = lambda s: sum(1 << i for i, c in enumerate(columns) if c in s)
    gaps = sum((F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))
    listed = F.array(*[F.struct(F.lit(i).alias("set"), F.lit(bits(s)).alias("bits")) for i, s in enumerate(sets)])
    return rows.withColumn("gaps", gaps).select(
        "*", F.inline(F.filter(listed, lambda s: s["bits"].bitwiseAND(F.col("gaps")) == 0)))


def _has(i: int) -> Column:
    return F.col("bits").bitwiseAND(F.lit(1 << i)) != 0


def _given(columns: list[str], labels: list[str]) -> list[Column]:
    """The columns, null where the row's ``label`` names them."""
    return [(F.when(F.col("label") != c, F.col(c)) if c in labels else F.col(c)).alias(c) for c in columns]


def _members(bits: int) -> Iterator[int]:
    """The numbers of the columns in a set given as ``bits``."""
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _parts(bits: int) -> int:
    """All subsets of a set: the bit numbered s stands for the set with bits s."""
    return reduce(lambda found, i: found | found << (1 << i), _members(bits), 1)


def _larger(bits: int, every: int) -> int:
    """All sets of columns that hold a set, in the form of :func:`_parts`."""
    return _parts(every & ~bits) << bits


def _column_values(codes: DataFrame, n_columns: int) -> list[tuple[int, int, float]]:
    """For each column the rows with a value, all rows, and the entropy of its values, gaps included."""
    each = codes.select("n", F.posexplode(F.array(*[F.col(f"c{i}") for i in range(n_columns)])).alias("column", "value"))
    n = F.col("n").cast("double")
    found = each.groupBy("column", "value").agg(F.sum("n").alias("n")).groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("known"),
        F.sum("n").alias("rows"), F.sum(n * F.log(n)).alias("nlogn")).collect()
    return [(r["known"], r["rows"], math.log(r["rows"]) - r["nlogn"] / r["rows"]) for r in sorted(found, key=lambda r: r["column"])]


def _next_sets(undecided: dict[int, int], good: dict[int, list[int]], spread: tuple[float, ...], n_rows: int) -> dict[int, list[int]]:
    """Sets of columns that likely settle all ``undecided`` ones (for each label, as :func:`_parts` has them), with the labels to score in each.

    Columns are taken to be independent, but for the ``good`` rules known so far.
    """
    left, every, chosen = dict(undecided), (1 << len(spread)) - 1, {}
    weighed = sorted({s | 1 << label for label, sets in left.items() for s in _members(sets)})
    weighed = weighed[::-(-len(weighed) // MAX_WEIGHED) or 1]

    def settled(s: int) -> dict[int, int]:
        rows = math.log(n_rows) - sum(spread[i] for i in _members(s) if not any(g & s == g for g in good.get(i, ())))
        found = {}
        for label in left:
            given = s & ~(1 << label)
            larger = _larger(given, every) if rows <= SETTLES_LARGER else 0
            smaller = _parts(given) if given != s and rows >= SETTLES_SMALLER else 0
            found[label] = left[label] & (larger | smaller)
        return found

    queue = [(-math.inf, s) for s in weighed]  # what a set settles only shrinks, so old gains are upper bounds
    while queue and any(left.values()):
        _, s = heapq.heappop(queue)
        found = settled(s)
        gain = sum(sets.bit_count() for sets in found.values())
        if queue and gain < -queue[0][0]:
            heapq.heappush(queue, (-gain, s))
        elif gain:
            chosen[s] = [label for label in left if s >> label & 1 and found[label]] or [next(label for label in left if s >> label & 1)]
            left = {label: sets & ~found[label] for label, sets in left.items()}
        else:
            break
    return chosen


def _count_bucket(rows: pd.DataFrame, sets: dict[int, list[int]]) -> pd.DataFrame:
    """What ``rows`` add to the figures of each of the ``sets``; see :func:`_scores`."""
    n, gaps, out = rows["n"].to_numpy(), rows["gaps"].to_numpy(), []
    codes = {i: rows[f"c{i}"].to_numpy() for i in _members(reduce(int.__or__, sets))}
    starts = lambda keys: np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    for s, labels in sets.items():
        keys = reduce(np.bitwise_xor, [codes[i] for i in _members(s)])
        order = np.argsort(keys)
        first = starts(keys[order])
        one, count = order[first], np.add.reduceat(n[order], first)
        whole = gaps[one] & s == 0
        repeats = int((count[whole] - 1).sum())
        for label in labels:
            known = np.flatnonzero(gaps[one] >> label & 1 == 0)
            given = keys[one[known]] ^ codes[label][one[known]]
            order = np.argsort(given)
            first = starts(given[order]) if len(given) else order
            most = np.maximum.reduceat(count[known][order], first) if len(given) else order
            full = whole[known][order][first]
            out.append((s, label, int((most[full] - 1).sum()), repeats, int(most.sum())))
    return pd.DataFrame(out, columns=["set", "label", "predicted", "repeats", "most"])


def _scores(codes: DataFrame, sets: dict[int, list[int]], labels: list[int], spread: tuple[float, ...], n_rows: int) -> list[tuple[int, int, int, int, int]]:
    """For each set and each label asked for: the rows that the rest predicts, the repeated rows of the set, and the most that any part of the rest predicts.

    Sets that share their columns of most values are counted together: their rows meet in buckets by those values, so that the
    rows are sent once for each such choice and not once for each set.  Only the columns that its sets name go with it.
    """
    shared: dict[tuple[int, ...], dict[int, list[int]]] = {}
    for s, asked in sets.items():
        dealt: list[int] = []
        for i in sorted((i for i in _members(s) if i not in labels), key=lambda i: -spread[i]):
            if sum(spread[c] for c in dealt) < DEALING_SPREAD:
                dealt.append(i)
        shared.setdefault(tuple(dealt), {})[s] = asked
    groups, keys = list(shared.values()), ["part", "bucket", "gaps", *[f"c{i}" for i in range(len(spread))]]
    parts = []
    for part, (dealt, own) in enumerate(shared.items()):
        named = reduce(int.__or__, own)
        value = [(F.coalesce(f"c{i}", F.lit(0)) if named >> i & 1 else F.lit(0).cast("long")).alias(f"c{i}") for i in range(len(spread))]
        gaps = reduce(Column.bitwiseOR, [F.when(F.col(f"c{i}").isNull(), 1 << i).otherwise(0) for i in _members(named)])
        bucket = F.pmod(F.xxhash64(*[f"c{i}" for i in dealt]), F.lit(n_rows // BUCKET_ROWS + 1)) if dealt else F.lit(0).cast("long")
        rows = codes.select(F.lit(part).alias("part"), bucket.alias("bucket"), gaps.alias("gaps"), *value, "n")
        if not dealt or sum(spread[i] for i in _members(named)) < math.log(n_rows) - SETTLES_LARGER:  # few combinations
            rows = rows.groupBy(*keys).agg(F.sum("n").alias("n"))
        parts.append(rows)

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _count_bucket(rows, groups[int(key[0])])

    counted = reduce(DataFrame.unionAll, parts).groupBy("part", "bucket").applyInPandas(
        count, "set long, label int, predicted long, repeats long, most long")
    return [tuple(r) for r in counted.groupBy("set", "label").agg(F.sum("predicted"), F.sum("repeats"), F.sum("most")).collect()]


def find_rules(rows: DataFrame, columns: list[str], labels: list[str], percent: int = 80) -> list[Rule]:
    """The smallest sets of ``columns`` that predict at least ``percent`` of the rows with a label.

    ``rows`` has the columns and ``n``, how often the row occurs.  A rule predicts n_rows - n_groups - n_wrong rows:
    those without a gap, less one for each combination and less those with another label than most of
    their combination.  A set is left out if part of it will do.  A label that is always null has no rule.
    The search tells combinations apart by 64-bit hashes.  It keeps one bit for each set of columns and label in the driver.
    """
    codes = rows.select("n", *[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(i), c)).alias(f"c{i}") for i, c in enumerate(columns)])
    values = _column_values(codes, len(columns))
    if not values:
        return []
    known, (n_rows, *_), spread = zip(*values)
    every = (1 << len(columns)) - 1
    enough = lambda n, label: 100 * n >= percent * known[label]
    numbers = [columns.index(label) for label in labels]
    undecided = {i: _parts(every & ~(1 << i)) for i in numbers if known[i]}
    good: dict[int, list[int]] = {i: [] for i in undecided}
    pairs = {1 << i | 1 << c for i in undecided for c in range(len(columns))}  # cheap, and the most frequent rules
    sets = {s: [i for i in undecided if s >> i & 1] for s in pairs}
    while sets:
        for s, label, predicted, repeats, most in _scores(codes, sets, numbers, spread, n_rows):
            for other in undecided:
                if not enough(repeats, other):
                    undecided[other] &= ~_larger(s & ~(1 << other), every)
            given = s & ~(1 << label)
            if enough(predicted, label):
                good[label].append(given)
                undecided[label] &= ~_larger(given, every)
            elif not enough(most, label):
                undecided[label] &= ~_parts(given)
            undecided[label] &= ~(1 << given)
        sets = _next_sets(undecided, good, spread, n_rows)
    smallest = [(s, i) for i, sets in good.items() for s in sets if not any(t != s and t & s == t for t in sets)]
    return [(frozenset(columns[c] for c in _members(s)), columns[i]) for s, i in smallest]


def rule_lookups(rows: DataFrame, columns: list[str], labels: list[str], rules: list[Rule]) -> DataFrame:
    """What each rule says: one row for each combination of its columns' values.

    label, determined_by (column names joined by commas), ``columns`` (null outside the set), value (the most frequent label;
    the smallest of those that tie), n (rows of the combination) and n_value (those with that label).
    """
    sets = sorted({given | {label} for given, label in rules}, key=sorted)
    names = [(sets.index(given | {label}), label, ",".join(c for c in columns if c in given)) for given, label in rules]
    asked = rows.sparkSession.createDataFrame(names, "set int, label string, determined_by string")
    counted = (_chosen(rows, columns, sets).groupBy("set", *[F.when(_has(i), F.col(c)).alias(c) for i, c in enumerate(columns)])
               .agg(F.sum("n").alias("n"))) if sets else rows.withColumn("set", F.lit(0))
    value = F.coalesce(*[F.when(F.col("label") == c, F.col(c)) for c in labels]).alias("value")
    return (counted.join(F.broadcast(asked), "set")
            .select("label", "determined_by", "n", value, *_given(columns, labels))
            .groupBy("label", "determined_by", *columns)
            .agg(F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("most"), F.sum("n").alias("n"))
            .select("label", "determined_by", *columns, F.col("most.value").alias("value"), "n", (-F.col("most.less")).alias("n_value")))


def counted_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """The different rows of ``columns`` and how often each occurs (``n``), written to the shared folder."""
    path = fresh_folder(df.sparkSession, "counted_rows")
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    counted.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(counted.schema).parquet(path)
