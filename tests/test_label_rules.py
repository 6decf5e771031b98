"""Learnt label rules against trying every set of columns."""

from itertools import combinations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubdeck.operators.dependencies import _next_sets, _parts, counted_rows, find_rules, rule_lookups
from scrubdeck.plans.label_rules import learn_label_rules

COLUMNS, LABELS = ["a", "b", "c", "d", "e"], ["a", "b"]


def every_rule(rows):
    frame, found = pd.DataFrame(rows, columns=COLUMNS, dtype=object), []
    for label in LABELS:
        known = frame[label].notna().sum()
        for size in range(len(COLUMNS)):
            for columns in combinations([c for c in COLUMNS if c != label], size):
                full = frame.dropna(subset=[label, *columns])
                groups = [g[label].value_counts() for _, g in full.groupby(list(columns))] if columns else [full[label].value_counts()]
                wrong = sum(g.sum() - g.max() for g in groups) if len(full) else 0
                n_groups = len(groups) if len(full) else 0
                smaller = any(name == label and set(s.split(",")) - {""} < set(columns) for name, s, *_ in found)
                if known and not smaller and 100 * (len(full) - n_groups - wrong) >= 80 * known:
                    found.append((label, ",".join(columns), len(full), n_groups, wrong))
    return found


letter = st.sampled_from(["x", "y", "z", None])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(letter, letter, letter, letter), max_size=4), st.integers(1, 12))
def test_rules_equal_brute_force(spark, kinds, copies):
    # b follows from c and d together but for a few rows
    rows = [(a, f"{c}{d}" if i else a, c, d, e) for a, c, d, e in kinds for i in range(copies)]
    df = counted_rows(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)), COLUMNS)
    lookups = rule_lookups(df, COLUMNS, LABELS, find_rules(df, COLUMNS, LABELS))
    found = lookups.groupBy("label", "determined_by").agg(F.sum("n"), F.count("*"), F.sum(F.col("n") - F.col("n_value"))).collect()
    assert sorted(map(tuple, found)) == sorted(every_rule(rows))


def test_lookup_names_the_most_frequent_label(spark):
    rows = [("p", "m1")] * 5 + [("q", "m1")] + [("r", "m2")] * 6 + [("s", "m3"), ("p", "m3")] + [(None, "m1")]
    df = counted_rows(spark.createDataFrame(rows, "brand string, model string"), ["brand", "model"])
    found = rule_lookups(df, ["brand", "model"], ["brand"], [(frozenset(["model"]), "brand")]).collect()
    assert {(r.model, r.value, r.n, r.n_value) for r in found} == {("m1", "p", 6, 5), ("m2", "r", 6, 6), ("m3", "p", 2, 1)}


def test_model_tells_the_brand(spark, small_dir):
    found = {(r.label, r.determined_by): r for r in learn_label_rules(spark, small_dir).collect()}
    rule = found["brand", "model"]
    assert rule.n_wrong < 0.02 * rule.n_rows and rule.n_groups < 150


def test_few_sets_settle_all_others():
    # 3 million rows of twelve columns, four of them labels; entropies from a flag to a mileage
    spread = (2.2, 4.1, 2.4, 1.4, 11.2, 1.4, 3.1, 6.5, 2.6, 4.3, 1.6, 0.3)
    undecided = {i: _parts(4095 & ~(1 << i)) for i in (0, 1, 3, 5)}
    assert len(_next_sets(undecided, {}, spread, 3_000_000)) < 150
