"""Cars listed more than once, found again among invented cars that are known."""

import random
from collections import Counter
from itertools import combinations

from scrubdeck.operators.linkage import Trait, blocks, linked_pairs
from scrubdeck.plans.cleaning import load_dictionaries
from scrubdeck.plans.relistings import same_cars
from scrubdeck.sources.tables import read_table

SCHEMA = ("listing_id bigint, portal string, brand string, model string, year double, price double, transmission string, mileage double, "
          "fuel_type string, tax double, mpg double, engine_size double, paint_quality double, previous_owners double, has_damage double")


def offered_again(car, rng):
    """The same car as another seller describes it."""
    portal, brand, model, year, price, gear, miles, fuel, tax, mpg, engine, paint, owners, damage = car
    miles += rng.choice([0, rng.randint(0, 4000)])
    new = [rng.choice("pqr"), rng.choice([brand, brand.upper()]), rng.choice([model, model.upper(), f" {model}"]), year,
           round(price * rng.uniform(0.85, 1.1)), rng.choice([gear, gear.upper(), gear[:-1]]), float(rng.choice([miles, round(miles, -3)])), fuel,
           tax, rng.choice([mpg, float(round(mpg))]), engine, paint + rng.randint(-3, 3), owners, damage]
    return [None if i not in (0, 4) and rng.random() < 0.03 else float(v) if i == 4 else v for i, v in enumerate(new)]


def test_known_cars_are_found(spark, small_dir):
    rng = random.Random(5)
    models = [(r.brand, r.model) for r in read_table(spark, small_dir, "model_brands").collect()]
    rows = []
    for car in range(2500):
        brand, model = models[0] if rng.random() < 0.3 else rng.choice(models)
        first = ["p", brand, model, float(rng.randint(2008, 2020)), float(rng.randint(2000, 30000)), rng.choice(["Manual", "Automatic", "Semi-Auto"]),
                 float(rng.randint(100, 90000)), rng.choice(["Petrol", "Diesel", "Hybrid"]), 5.0 * rng.randint(0, 60), rng.randint(350, 900) / 10,
                 rng.choice([1.0, 1.2, 1.5, 1.6, 2.0, 3.0]), float(rng.randint(30, 95)), float(rng.randint(0, 4)), float(rng.random() < 0.05)]
        rows.append((car, first))
        rows += [(car, offered_again(first, rng)) for _ in range(rng.choice([0, 0, 0, 0, 1, 2]))]
    rng.shuffle(rows)
    listings = spark.createDataFrame([(i, *row) for i, (_, row) in enumerate(rows)], SCHEMA)
    found = {r.listing_id: r for r in same_cars(listings, load_dictionaries(spark, small_dir)).collect()}
    assert sorted(found) == list(range(len(rows)))
    sizes = Counter(r.first_listing_id for r in found.values())
    assert all(r.n_listings == sizes[r.first_listing_id] and r.first_listing_id <= i for i, r in found.items())

    def pairs(group_of):
        groups = {}
        for i in range(len(rows)):
            groups.setdefault(group_of(i), []).append(i)
        return {p for g in groups.values() for p in combinations(g, 2)}

    true, told = pairs(lambda i: rows[i][0]), pairs(lambda i: found[i].first_listing_id)
    assert len(true & told) >= 0.95 * len(true) and len(true & told) >= 0.95 * len(told)


def test_copies_and_empty_listings(spark, small_dir):
    dicts = load_dictionaries(spark, small_dir)
    full = ["no such brand", "?", 2015.0, 9000.0, "Manual", 100.0, "Petrol", 0.0, 50.0, 1.0, 50.0, 1.0, 0.0]
    nothing = [None, None, None, 9000.0, *[None] * 9]
    rows = [(i, "pq"[i % 2], *full) for i in range(3, 300)] + [(i, "p", *nothing) for i in (1, 2, 400)]
    found = {tuple(r) for r in same_cars(spark.createDataFrame(rows, SCHEMA), dicts).collect()}
    assert found == {(i, 3, 297) for i in range(3, 300)} | {(i, i, 1) for i in (1, 2, 400)}
    assert same_cars(spark.createDataFrame([], SCHEMA), dicts).count() == 0


def test_blocks_follow_the_evidence_and_are_not_sent_to_every_task(spark, small_dir):
    rows = [(i, i % 7, i % 5, i % 3) for i in range(200)]
    records = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, a, b, c in rows], "id bigint, a double, b double, c double")
    sizes = [blocks(records, {"a": 3.0, "b": 2.0, "c": 1.0}, spare).count() for spare in (-1.0, 0.5, 2.5, 6.0)]
    assert sizes == [0, 200, 400, 600]  # none, {a b c}, {a b} and {a c}, single columns
    links = linked_pairs(records, "id", [Trait("a"), Trait("b"), Trait("c")], ["a", "b", "c"])
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().toString()
