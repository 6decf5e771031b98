"""Laws of the prepared listing tables."""

import os

import pytest

from scrubdeck.plans import repairs
from scrubdeck.plans.cleaning import clean_by_spelling, clean_frame, cleaned_listings, load_dictionaries
from scrubdeck.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} tables")


def test_nearly_new_cars_are_those_of_both_conditions_newest_first(spark, data_dir):
    found = repairs.nearly_new_cars(spark, data_dir).orderBy("rank").collect()
    expected = cleaned_listings(spark, data_dir).collect()
    expected = [r for r in expected if r.mileage is not None and r.mileage < 1000 and r.previous_owners == 0]
    rows = [tuple(r[c] for c in expected[0].__fields__) for r in found]
    assert expected and sorted(rows, key=repr) == sorted(map(tuple, expected), key=repr)
    assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    years = [r.year for r in found]
    assert years == sorted(years, key=lambda y: (y is None, -(y or 0)))


def test_spellings_cleaned_once_give_the_same_rows(spark, small_dir):
    listings, dicts = read_table(spark, small_dir, "car_train"), load_dictionaries(spark, small_dir)
    once, each = clean_by_spelling(listings, dicts, drop_target=False), clean_frame(listings, dicts, drop_target=False)
    assert once.columns == each.columns and once.exceptAll(each).isEmpty() and each.exceptAll(once).isEmpty()
    assert "regexp_replace" not in once._jdf.queryExecution().optimizedPlan().toString()  # no rewriting of rows
