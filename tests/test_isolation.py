"""Isolation scores: wrong entries put into real listings rank above nearly all others."""

import numpy as np
from pyspark.sql import functions as F

from scrubdeck.operators.isolation import depths, grow, oddness
from scrubdeck.sources.tables import NUMERIC_FEATURES, read_table

COLUMNS = [*NUMERIC_FEATURES, "price"]


def test_changed_rows_stand_out(spark, small_dir):
    listings = read_table(spark, small_dir, "car_train").select(*COLUMNS).toPandas()
    shares = []
    for seed in range(3):
        rng, rows = np.random.default_rng(seed), listings.to_numpy(float).copy()
        low, high = np.nanmin(rows, 0), np.nanmax(rows, 0)
        changed = rng.choice(len(rows), max(3, len(rows) // 1000), replace=False)
        for r in changed:
            columns = rng.choice([i for i, c in enumerate(COLUMNS) if c != "has_damage"], 4, replace=False)
            rows[r, columns] = 2 * high[columns] - low[columns]
        df = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in r] for r in rows], ", ".join(f"{c} double" for c in COLUMNS))
        scores = np.array([r[0] for r in df.select(oddness(df, COLUMNS)).collect()])
        shares.append(np.mean(scores[changed] > np.quantile(scores, 0.99)))
    assert np.mean(shares) >= 0.9


def test_equal_rows_and_gaps(spark):
    rows = [(1.0, 2.0), (1.0, 2.0), (None, None), (-0.0, 5.0), (0.0, 5.0), (3.0, None), (9.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    found = [r[0] for r in df.select(oddness(df, ["a", "b"])).collect()]
    assert all(0 < s <= 1 for s in found) and found[0] == found[1] and found[3] == found[4]
    turned = df.orderBy(F.desc("a"), "b").repartition(3)
    assert sorted(r[0] for r in turned.select(oddness(turned, ["a", "b"])).collect()) == sorted(found)
    assert df.limit(0).select(oddness(df.limit(0), ["a", "b"])).count() == 0


def test_depths_equal_walking_each_row():
    rng = np.random.default_rng(4)
    rows = np.round(rng.normal(size=(600, 3)) * 9)
    rows[rng.random(rows.shape) < 0.1] = np.nan
    trees = [grow(rows[i * 100:(i + 1) * 100], rng) for i in range(5)]

    def depth(tree, row):
        at = 0
        while tree[at, 0] >= 0:
            column, split, low, high, below, above, gap, _ = tree[at]
            value = row[int(column)]
            if value < low or value > high:
                break
            at = int(gap if np.isnan(value) else below if value < split else above)
        return tree[at, 7]

    asked = rows * rng.choice([1, 1, 4], size=(600, 1))
    assert np.allclose(depths(trees, asked), [np.mean([depth(t, r) for t in trees]) for r in asked])
