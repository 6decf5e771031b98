"""How unusual a row's numbers are together, by isolation trees.

Each tree splits a small sample at random columns and values until its rows stand alone.  Rows that few splits set
apart are unusual.  A row that lies outside the range of a node's sample by more than that range's width is set apart there, so
values beyond anything sampled count for more than the largest sampled one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, SAMPLE = 150, 256


def _usual_depth(n: int) -> float:
    """Mean number of random splits that set one of ``n`` different rows apart."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One tree as rows (column, split, low, high, child below, child above, child for gaps, depth); a leaf has column -1."""
    nodes: list[list[float]] = []

    def node(rows: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append([-1, 0, 0, 0, at, at, at, depth + _usual_depth(len(rows))])
        if len(rows) < 2 or depth >= np.log2(SAMPLE):
            return at
        present = [c for c in range(rows.shape[1]) if not np.isnan(rows[:, c]).all()]
        ranges = {c: (np.nanmin(rows[:, c]), np.nanmax(rows[:, c])) for c in present}
        varied = [c for c in present if ranges[c][0] < ranges[c][1]]
        if not varied:
            return at
        c = int(rng.choice(varied))
        low, high = ranges[c]
        split = high - rng.random() * (high - low)  # above the lowest, at most the highest
        below = rows[:, c] < split
        to_below = below.sum() >= np.sum(rows[:, c] >= split)
        below |= np.isnan(rows[:, c]) & to_below
        left, right = node(rows[below], depth + 1), node(rows[~below], depth + 1)
        nodes[at] = [c, split, 2 * low - high, 2 * high - low, left, right, left if to_below else right, depth]
        return at

    node(sample, 0)
    return np.array(nodes)


def _steps(tree: np.ndarray) -> tuple[np.ndarray, ...]:
    """The tree for walking: column, limits and split of each node, where it leads (too low, below, above, too high, gap), and depths.

    Nodes that set a row apart lead to themselves, so all rows can take the same number of steps.
    """
    n, leaf = len(tree), tree[:, 0] < 0
    apart = np.arange(n) + n  # each node's copy, in which a row outside its range stays
    inner = np.column_stack([apart, tree[:, 4], tree[:, 5], apart, tree[:, 6]]).astype(np.intp)
    inner[leaf] = np.arange(n)[leaf, None]
    both = lambda c: np.concatenate([tree[:, c], tree[:, c]])
    return (np.maximum(both(0), 0).astype(np.intp), both(2), both(1), both(3),
            np.concatenate([inner, np.repeat(apart[:, None], 5, axis=1)]).ravel(), both(7))


def _walked(steps: list[tuple[np.ndarray, ...]], rows: np.ndarray, gaps: bool) -> np.ndarray:
    total, every, flat = np.zeros(len(rows)), np.arange(len(rows)), np.ascontiguousarray(rows.T).ravel()
    for column, low, split, high, leads, depth in steps:
        at = np.zeros(len(rows), np.intp)
        for _ in range(int(np.log2(SAMPLE)) + 1):
            value = flat.take(column.take(at) * len(rows) + every)
            way = (value >= low.take(at)).view(np.int8) + (value >= split.take(at)).view(np.int8) + (value > high.take(at)).view(np.int8)
            if gaps:
                way[np.isnan(value)] = 4
            at = leads.take(5 * at + way)
        total += depth.take(at)
    return total / len(steps)


def depths(trees: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Mean depth at which the trees set each row apart."""
    steps, gaps, found = [_steps(t) for t in trees], np.isnan(rows).any(axis=1), np.zeros(len(rows))
    for some in (False, True):
        found[gaps == some] = _walked(steps, rows[gaps == some], some)
    return found


def _sample(df: DataFrame, columns: list[str], most: int) -> np.ndarray:
    """At most ``most`` different rows, those with the lowest hashes: the same ones however rows are ordered or repeated."""
    mark = F.pmod(F.xxhash64(F.lit("isolation"), *columns), F.lit(1 << 40))
    different = df.agg(F.approx_count_distinct(mark, 0.05).alias("n")).first()["n"]
    limit = int(min(1.0, 2 * most / max(different, 1)) * (1 << 40))
    return (df.select(*columns, mark.alias("mark")).where(F.col("mark") < limit).distinct()
            .orderBy("mark", *columns).limit(most).toPandas()[columns].to_numpy(float))


def oddness(df: DataFrame, columns: list[str], seed: int = 42) -> Column:
    """A score between 0 and 1 of how unusual ``columns`` (doubles) are in a row of ``df``; missing values count as usual.

    The trees learn from at most TREES * SAMPLE different rows; every row is scored.
    """
    rng = np.random.default_rng(seed)
    known = rng.permutation(_sample(df.select(*[(F.col(c) + F.lit(0.0)).alias(c) for c in columns]), columns, TREES * SAMPLE))
    # a small table lends its rows to several trees
    parts = [known[rng.choice(len(known), min(SAMPLE, len(known)), replace=False)] if len(known) < TREES * SAMPLE
             else known[i * SAMPLE:(i + 1) * SAMPLE] for i in range(TREES)]
    trees, usual = [grow(p, rng) for p in parts], max(_usual_depth(min(SAMPLE, len(known))), 1.0)

    @F.pandas_udf("double")
    def score(*values: pd.Series) -> pd.Series:
        return pd.Series(2.0 ** (-depths(trees, np.column_stack([v.to_numpy(float) for v in values])) / usual))

    return score(*[F.col(c) for c in columns])
