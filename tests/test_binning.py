"""Bands of values against trying all cuts."""

from itertools import combinations

import numpy as np
import pytest

from scrubdeck.operators import binning
from scrubdeck.operators.binning import explaining_bands
from scrubdeck.plans.prices import price_breakpoints
from scrubdeck.sources.tables import NUMERIC_FEATURES, read_table


def explained(groups):
    every = np.concatenate(groups)
    return 1 - sum(((g - g.mean()) ** 2).sum() for g in groups) / ((every - every.mean()) ** 2).sum()


def test_bands_are_the_best(spark):
    rng = np.random.default_rng(2)
    rows = [("few", float(v), float(rng.normal(10 * (v > 3) + 5 * (v > 8), 3))) for v in rng.integers(0, 12, 300)]
    rows += [("few", None, 7.0), ("few", None, 9.0), ("flat", 1.0, 4.0), ("flat", 2.0, 4.0), ("none", None, 1.0), ("one", 3.0, 5.0)]
    found = explaining_bands(spark.createDataFrame(rows, "f string, v double, p double"), "f", "v", "p", 3).collect()
    few = sorted((r for r in found if r.f == "few"), key=lambda r: r.band)
    prices = {v: np.array([p for f, x, p in rows if f == "few" and x == v]) for v in range(12)}
    best = max(explained([np.concatenate([prices[v] for v in range(a, b)]) for a, b in zip((0, *cut), (*cut, 12))])
               for cut in combinations(range(1, 12), 2))
    assert [r.band for r in few] == [0, 1, 2, 3] and few[1].explained == pytest.approx(best) and len({r.explained for r in few}) == 1
    assert (few[0].low, few[0].n, few[0].mean) == (None, 2, pytest.approx(8)) and sum(r.n for r in few) == 302
    for r in few[1:]:
        inside = [p for f, x, p in rows if f == "few" and x is not None and r.low <= x <= r.high]
        assert r.n == len(inside) and r.mean == pytest.approx(np.mean(inside))
    assert {r.explained for r in found if r.f != "few"} == {None}


def test_cells_lose_little(spark, small_dir, monkeypatch):
    fine = {(r.feature): r.explained for r in price_breakpoints(spark, small_dir).collect()}
    rows = read_table(spark, small_dir, "car_train").count()
    found = price_breakpoints(spark, small_dir).groupBy("feature").sum("n").collect()
    assert {r[0]: r[1] for r in found} == dict.fromkeys(NUMERIC_FEATURES, rows)
    monkeypatch.setattr(binning, "CELLS", 200)
    for r in price_breakpoints(spark, small_dir).collect():
        assert r.explained == pytest.approx(fine[r.feature], abs=0.01)
