"""Suggested dictionary entries against comparing every key with every alias."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubdeck.operators.similar_text import near_texts
from scrubdeck.plans.cleaning import canonical_brands, canonical_models
from scrubdeck.plans.suggestions import suggest_aliases

from conftest import duck


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text("abé+", max_size=5), max_size=25), st.lists(st.text("abé+", max_size=5), max_size=25))
def test_pairs_equal_brute_force(spark, left, right):
    found = near_texts(spark.createDataFrame([(t,) for t in left + [None]], "t string"), "t",
                       spark.createDataFrame([(t,) for t in right + [None]], "a string"), "a").collect()
    assert sorted(map(tuple, found)) == sorted((a, b, edits(a, b)) for a in set(left) for b in set(right) if edits(a, b) <= 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    counts = {c: dict(con.execute(f"SELECT {c}, count(*) FROM car_train GROUP BY 1").fetchall()) for c in ("brand", "model")}
    latest = {t: dict(con.execute(f"SELECT {k}, arg_max({v}, entry_no) FROM {t} GROUP BY 1").fetchall())
              for t, k, v in (("brand_aliases", "alias", "brand"), ("model_aliases", "alias", "model"), ("model_brands", "model", "model"))}
    own = [("".join(c for c in m.lower() if c in "abcdefghijklmnopqrstuvwxyz0123456789+"), m) for m in latest["model_brands"]]
    entries = {"brand_aliases": list(latest["brand_aliases"].items()), "model_aliases": [*latest["model_aliases"].items(), *own]}
    keys = {}
    for r in canonical_brands(spark, data_dir).collect():
        if r.normalized and r.brand is None:
            keys["brand_aliases", r.normalized] = keys.get(("brand_aliases", r.normalized), 0) + counts["brand"][r.raw_brand]
    for r in canonical_models(spark, data_dir).collect():
        if r.rewritten is not None and r.model is None:
            keys["model_aliases", r.rewritten] = keys.get(("model_aliases", r.rewritten), 0) + counts["model"][r.raw_model]
    expected = set()
    for (name, key), n in keys.items():
        near = [(edits(key, a), t) for a, t in entries[name] if abs(len(a) - len(key)) <= 2]
        near = [(d, t) for d, t in near if d <= 2 and d < len(key)]
        best = min(near, default=(None,))[0]
        expected |= {(name, key, n, t, d) for d, t in near if d == best} or {(name, key, n, None, None)}
    found = [tuple(r) for r in suggest_aliases(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
