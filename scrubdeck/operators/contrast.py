"""Which combinations of values go together with a property of the rows.

The excess of a set of conditions is how many more of its rows have the property than the same number of average rows
would.  No larger set can have a greater excess than it has rows with the property, times the share of rows without it.  So
the search goes from single values to larger sets and drops a set for good once that bound falls below the best sets found, or
below what a part of it reaches.  All sets of one size are counted in one pass over the rows, as bits: a task needs one bit
for each row of a block and each value, and the driver holds no more than the sets that are still open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Found = tuple[dict[str, object], int, int, float]
#: A column's number and one of its values.
Item = tuple[int, object]

#: Rows that a task counts at once, and the most bits that it keeps for them.
BLOCK, MOST_BITS = 1 << 18, 1 << 29
#: So many of the most frequent values are counted first, to see how frequent others must be.
FIRST = 1000


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _bits(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags)
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def _counted(df: DataFrame, columns: list[str], has: str, items: list[Item], sets: list[tuple[int, ...]]) -> list[tuple[int, int]]:
    """For each of the ``sets`` (places in ``items``, all sets of one size) its rows, and those where ``has`` is true."""
    own = {c: [k for k, (at, _) in enumerate(items) if at == c] for c in sorted({at for at, _ in items})}
    longer: dict[tuple[int, ...], list[int]] = {}
    for i, s in enumerate(sets):
        longer.setdefault(s[:-1], []).append(i)
    ends = {start: np.array([sets[i][-1] for i in places]) for start, places in longer.items()}
    single = list(longer) == [()]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, n_has = np.zeros((2, len(sets)), np.int64)
        for rows in _blocks(batches, BLOCK if single else min(BLOCK, MOST_BITS // len(items))):
            having, by_item = rows.column(has).to_numpy(), np.zeros((2, len(items)), np.int64)
            bits = None if single else np.zeros((len(items), -(-len(rows) // 64)), np.uint64)
            for c, places in own.items():
                column = rows.column(columns[c])
                values = pa.array([items[k][1] for k in places], column.type)
                found = pc.index_in(column, value_set=values).fill_null(len(places)).to_numpy()
                if single:
                    for by, chosen in zip(by_item, (found, found[having])):
                        by[places] = np.bincount(chosen, minlength=len(places) + 1)[:-1]
                else:
                    for j, k in enumerate(places):
                        bits[k] = _bits(found == j)
            if single:
                n += by_item[0][ends[()]]
                n_has += by_item[1][ends[()]]
                continue
            having = _bits(having)
            for start, places in longer.items():
                common = np.bitwise_and.reduce(bits[list(start)])
                for part in range(0, len(places), 64):
                    both = bits[ends[start][part:part + 64]] & common
                    n[places[part:part + 64]] += _ones(both)
                    n_has[places[part:part + 64]] += _ones(both & having)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(n), pa.array(n_has)], ["i", "n", "n_has"])

    found = (df.select(*[columns[c] for c in own], has).mapInArrow(count, "i bigint, n bigint, n_has bigint")
             .groupBy("i").agg(F.sum("n").alias("n"), F.sum("n_has").alias("n_has")).collect())
    counts = {r["i"]: (r["n"], r["n_has"]) for r in found}
    return [counts[i] for i in range(len(sets))]


def _larger(open_: dict[tuple[int, ...], float], items: list[Item]) -> list[tuple[int, ...]]:
    """Sets of one more value, on different columns, of which every part is open."""
    ends: dict[tuple[int, ...], list[int]] = {}
    for s in sorted(open_):
        ends.setdefault(s[:-1], []).append(s[-1])
    return [s for start, last in ends.items() for pair in combinations(last, 2) if items[pair[0]][0] != items[pair[1]][0]
            for s in [(*start, *pair)] if all(s[:i] + s[i + 1:] in open_ for i in range(len(start)))]


def telling_sets(df: DataFrame, columns: list[str], has: str, most: int = 20, gain: float = 1.1) -> list[Found]:
    """The ``most`` sets of values with the greatest excess of rows where ``has`` is true, and all that tie with the last.

    Each is (values by column, rows, rows with the property, excess).  A set counts only if its excess is ``gain`` times
    that of any part of it.  Null is a value like others.  ``df`` is read once for each size of sets, so it should be stored.
    """
    total = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(has).alias("has")).first()
    if not total["has"] or total["has"] == total["n"]:
        return []
    share, slack = total["has"] / total["n"], 1 - 1e-9
    excess = lambda n, n_has: n_has - n * total["has"] / total["n"]

    # each value of each column by its rows with the property
    names = [f"c{i}" for i in range(len(columns))]
    values = (df.where(has).select(*[F.col(c).alias(name) for c, name in zip(columns, names)])
              .groupingSets([[F.col(name)] for name in names], *names)
              .agg(F.count(F.lit(1)).alias("n_has"), *[F.grouping(name).alias(f"not_{name}") for name in names]))
    item = lambda r: next((i, r[name]) for i, name in enumerate(names) if not r[f"not_{name}"])
    common = values.orderBy(F.desc("n_has")).limit(FIRST).collect()
    items = [item(r) for r in common]
    counts = _counted(df, columns, has, items, [(i,) for i in range(len(items))])
    twentieth = lambda excesses: (sorted((e for e in excesses if e > 1e-9), reverse=True)[most - 1:most] or [0.0])[0] * slack
    least = twentieth(excess(*c) for c in counts)
    if len(common) == FIRST and common[-1]["n_has"] * (1 - share) >= least:
        items = [item(r) for r in values.where(F.col("n_has") * (1 - share) >= least).collect()]
        counts = _counted(df, columns, has, items, [(i,) for i in range(len(items))])

    sets, found = [(i,) for i in range(len(items))], []
    parts: dict[tuple[int, ...], float] = {(): 0.0}  # open sets of one size: the greatest excess of a set or any part of it
    while sets:
        open_ = {}
        for s, (n, n_has) in zip(sets, counts):
            within, e = max(parts[s[:i] + s[i + 1:]] for i in range(len(s))), excess(n, n_has)
            if e > 1e-9 and e >= gain * within * slack:
                found.append((s, n, n_has, e))
            open_[s] = max(within, e), n_has
        least = twentieth(f[3] for f in found)
        found = [f for f in found if f[3] >= least]
        parts = {s: e for s, (e, n_has) in open_.items() if n_has * (1 - share) >= max(least, gain * e * slack)}
        sets = _larger(parts, items)
        if sets:
            used = sorted({i for s in sets for i in s})
            place = {i: k for k, i in enumerate(used)}
            counts = _counted(df, columns, has, [items[i] for i in used], [tuple(place[i] for i in s) for s in sets])
    return [({columns[items[i][0]]: items[i][1] for i in sorted(s, key=lambda i: items[i][0])}, n, n_has, e)
            for s, n, n_has, e in sorted(found, key=lambda f: -f[3])]
