"""Edits of dictionaries, applied one by one in Python, and the listings they change."""

import os

import pytest

from scrubdeck.plans.cleaning import clean_frame, load_dictionaries
from scrubdeck.plans.dictionary_edits import apply_edits, edited_dictionaries, preview_dictionary_edits
from scrubdeck.sources.tables import read_table


def test_edits_one_by_one(spark):
    entries = [(1, "a", "x"), (2, "a", "y"), (3, "b", "x"), (4, "c", "z")]
    edits = [(2, "set", "a", "w"), (1, "remove", "a", None), (3, "remove", "none", None), (4, "remove", "b", None), (5, "set", "b", None),
             (6, "rename", "c", "q"), (7, "set", "d", "v"), (9, "remove", "e", None), (8, "set", "e", "u")]
    got = apply_edits(spark.createDataFrame(entries, "entry_no int, alias string, brand string"),
                      spark.createDataFrame(edits, "edit_no int, action string, entry string, target string"), "alias", "brand")
    assert sorted((r.alias, r.brand) for r in got.collect()) == [("a", "w"), ("c", "z"), ("d", "v")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_counts_changed_rows(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    edited = edited_dictionaries(spark, data_dir)
    for name in ("car_train", "model_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(os.path.join(data_dir, f"{name}.parquet"))
    for name, entries in edited.items():
        entries.write.parquet(str(tmp_path / f"{name}.parquet"))
    listings = read_table(spark, data_dir, "car_train").select("brand", "model").distinct().collect()
    pairs = spark.createDataFrame([(i, r.brand, r.model) for i, r in enumerate(listings)], "car_id long, brand string, model string")
    now, then = ({r.car_id: (r.brand, r.model) for r in clean_frame(pairs, load_dictionaries(spark, d)).collect()} for d in (data_dir, str(tmp_path)))
    sizes = {(r.brand, r.model): r["count"] for r in read_table(spark, data_dir, "car_train").groupBy("brand", "model").count().collect()}
    expected = {}
    for i, r in enumerate(listings):
        if now[i] != then[i]:
            expected[now[i] + then[i]] = expected.get(now[i] + then[i], 0) + sizes[r.brand, r.model]
    assert expected and {tuple(r)[:4]: r.n for r in preview_dictionary_edits(spark, data_dir).collect()} == expected
