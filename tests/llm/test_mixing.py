"""Rates of the mix against solving each source's equation directly."""

import math
import random

import pytest

from scrubdeck.llm import mixing


def solved(sizes, target):
    """The tilt at which the documents' rates add up to ``target`` words, by bisection."""
    low, high = -50.0, 50.0
    for _ in range(200):
        tilt = (low + high) / 2
        taken = sum(s * min(2, math.exp(min(700, tilt * s))) for s in sizes)
        low, high = (tilt, high) if taken < target else (low, tilt)
    return tilt


def test_rates_are_those_of_the_dual(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.choice([0, 1, 5, 30, 400]))[:None], rng.choice("aaabc"), "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source string")
    found = mixing.copies(docs, mixing.plan_mix(docs, mixing.source_targets)).collect()
    for source in "abc":
        own = [r for r in found if r.source == source]
        sizes, target = [r.mix_size for r in own], own[0].mix_target
        capped = target > 2 * sum(sizes) * (1 - 1e-9)
        tilt = solved(sizes, target)
        for r in own:
            expected = 1 if r.mix_size == 0 else 2 if capped else min(2, math.exp(min(700, tilt * r.mix_size)))
            assert r.mix_rate == pytest.approx(expected, rel=1e-4, abs=1e-9)
            assert math.floor(r.mix_rate + 1e-9) <= r.mix_copies + 1e-9 and r.mix_copies <= math.ceil(r.mix_rate) and r.mix_copies <= 2
        assert capped or len({round(r.mix_rate, 6) for r in own if r.mix_size}) > 1
        assert abs(sum(r.mix_copies * r.mix_size for r in own) - target) <= 400


def test_two_margins_at_once(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(1, 50), rng.choice("ab"), rng.choice("xy")) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")

    def targets(sums):
        total = sum(sums["source"].values())
        return {"source": {"a": 0.6 * total, "b": 0.4 * total}, "lang": {"x": 0.45 * total, "y": 0.55 * total}}

    found = mixing.copies(docs, mixing.plan_mix(docs, targets, ("source", "lang"))).collect()
    total = sum(r.mix_size for r in found)
    for column, value, share in (("source", "a", 0.6), ("lang", "x", 0.45)):
        assert sum(r.mix_size * r.mix_copies for r in found if r[column] == value) == pytest.approx(share * total, rel=0.01)
