"""The nearest points of a group against looking at all of them."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from scrubdeck.operators import nearest as module
from scrubdeck.operators.nearest import counted_median, nearest


@pytest.mark.parametrize("seed,k,span", [(1, 10, 40), (2, 3, 12), (3, 1, 1000)])
def test_nearest_equals_brute_force(spark, monkeypatch, seed, k, span):
    monkeypatch.setattr(module, "BLOCK", 20)  # many blocks for few rows
    rng = random.Random(seed)
    groups = ["hot"] * 6 + ["a", "b", None]  # one group holds most rows
    points = [(rng.choice(groups), rng.choice([None] + [float(rng.randrange(span))] * 20), float(rng.randrange(9))) for _ in range(600)]
    queries = [(rng.choice(groups + ["none"]), rng.choice([None, -5.0] + [rng.randrange(2 * span) / 2] * 20)) for _ in range(150)]
    found = nearest(spark.createDataFrame(points, "g string, x double, v double"), spark.createDataFrame(queries, "g string, x double"),
                    "g", "x", "v", k).withColumn("median", counted_median(F.col("found"), F.col("n"))).collect()
    got = {(r.g, r.x): (r.n, r.reach, r.median, sorted(v for v, c in r.found for _ in range(c))) for r in found}
    expected = {}
    for g, x in set(queries):
        near = sorted((abs(p - x), v) for h, p, v in points if h == g and p is not None) if g and x is not None else []
        if near:
            reach = near[min(k, len(near)) - 1][0]
            values = sorted(v for d, v in near if d <= reach)
            expected[g, x] = (len(values), reach, median(values), values)
    assert got == expected and len(found) == len(got)
