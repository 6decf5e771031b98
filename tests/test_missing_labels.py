"""Sets of values that go with missing labels, against counting every set."""

import random
from itertools import combinations

import pytest

from scrubdeck.operators import contrast
from scrubdeck.operators.contrast import telling_sets
from scrubdeck.plans.missing_labels import why_labels_are_missing
from scrubdeck.workspace import shared_root


def every_set(rows, columns, most):
    share, sets = sum(r[-1] for r in rows) / len(rows), {}
    for r in rows:
        for size in range(len(columns) + 1):
            for at in combinations(range(len(columns)), size):
                n, k = sets.get(key := tuple((i, r[i]) for i in at), (0, 0))
                sets[key] = n + 1, k + r[-1]
    excess = {s: k - share * n for s, (n, k) in sets.items()}
    good = [s for s, e in excess.items() if e > 1e-9 and all(
        e >= 1.1 * excess[p] - 1e-9 for size in range(len(s)) for p in combinations(s, size))]
    last = sorted((excess[s] for s in good), reverse=True)[:most][-1]
    return {(tuple((columns[i], v) for i, v in s), *sets[s]) for s in good if excess[s] >= last - 1e-9}


@pytest.mark.parametrize("seed, most", [(1, 3), (2, 20)])
def test_sets_equal_full_enumeration(spark, seed, most):
    shared_root(spark)
    rng = random.Random(seed)
    rows = [(rng.choice(["x", "y", None]), rng.choice(["", "=", "z"]), rng.choice("pqrs"), rng.choice("uv")) for _ in range(300)]
    rows = [(*r, rng.random() < (0.9 if r[0] is None and r[2] == "p" else 0.5 if r[1] == "" else 0.05)) for r in rows]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, gone boolean")
    found = {(tuple(values.items()), n, k) for values, n, k, _ in telling_sets(df, ["a", "b", "c", "d"], "gone", most)}
    assert found == every_set(rows, ["a", "b", "c", "d"], most)
    assert telling_sets(df.where("NOT gone"), ["a"], "gone") == telling_sets(df.limit(0), ["a"], "gone") == []


def test_a_missing_model_explains_itself(spark, small_dir):
    found = why_labels_are_missing(spark, small_dir).collect()
    assert any(r.label == "model" and r.given == "model" and r.model is None and r.n == r.n_missing for r in found)


def test_only_sets_that_can_be_among_the_best_are_counted(spark, monkeypatch):
    rng, counted, count = random.Random(3), [], contrast._counted
    monkeypatch.setattr(contrast, "_counted", lambda *args: counted.append(len(args[-1])) or count(*args))
    rows = [tuple(rng.choice("pqrs") for _ in range(9)) for _ in range(4000)]
    columns = [f"c{i}" for i in range(9)]
    df = spark.createDataFrame([(*r, r[0] == "p" or r[1] == "q" or rng.random() < 0.02) for r in rows], ", ".join(f"{c} string" for c in columns) + ", gone boolean")
    assert {str(f[0]) for f in telling_sets(df, columns, "gone", 2)} == {"{'c0': 'p'}", "{'c1': 'q'}"}
    assert sum(counted) < 500  # of 2 million possible sets
