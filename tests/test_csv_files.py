"""Whole CSV files: records over line breaks, columns by header.  All file texts are made up for the test."""

import csv
import io
import os
import random

import pytest

from scrubdeck.plans.csv_import import import_exports, import_listing_exports
from scrubdeck.sources.csv_files import read_csv_files
from scrubdeck.sources.csv_lines import MISSING_TOKENS
from scrubdeck.sources.tables import LISTING_COLUMNS
from scrubdeck.workspace import fresh_folder

TEXTS = {"brand", "model", "transmission", "fuel_type"}


def by_hand(text):
    """Good records by Python's csv module, which knows the same quoting."""
    rows = list(csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")))
    names = ["".join(c for c in n.lower() if "a" <= c <= "z") for n in rows[0]] if rows else []
    good = []
    for row in rows[1:]:
        values, ok = [], len(row) == len(names)
        for name, _ in LISTING_COLUMNS if ok else ():
            key = name.replace("_", "")
            value = row[names.index(key)] if key in names else None
            value = None if value in MISSING_TOKENS else value
            if value is not None and name not in TEXTS:
                try:
                    value = int(float(value)) if name == "car_id" else float(value)
                except ValueError:
                    ok = False
            values.append(value)
        if ok:
            good.append(tuple(values))
    return good


def order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = spark.read.parquet(f"{data_dir}/listing_exports.parquet").collect()
    expected = [(f.file_id, *row) for f in files for row in by_hand(f.text)]
    assert expected and order(map(tuple, import_listing_exports(spark, data_dir).collect())) == order(expected)


def test_column_order_changes_nothing(spark):
    names = [name for name, _ in LISTING_COLUMNS]
    rows = [dict.fromkeys(names, "1") | {"brand": 'a "b",\r\nc', "model": " x\ny", "car_id": str(i)} for i in range(5)]
    found = []
    for seed, end in ((1, "\n"), (2, "\r\n")):
        mixed = random.Random(seed).sample(names, len(names))
        out = io.StringIO()
        writer = csv.DictWriter(out, mixed, lineterminator=end)
        writer.writeheader()
        writer.writerows(rows)
        files = spark.createDataFrame([(1, out.getvalue())], "file_id long, text string")
        found.append(order(map(tuple, import_exports(files, fresh_folder(spark, "exports"))[0].collect())))
    assert found[0] == found[1] and len(found[0]) == 5


def test_bad_records_and_odd_files(spark, tmp_path):
    files = [(1, "﻿Car ID,Price,price,Seller note\r\n1,5,6,\"x\r\ny\"\r\n\r\n2,on request,1,\r\n3,1\r\n4,NA,7,z"),
             (2, "carId,brand"), (3, ""), (4, None), (5, 'car_id,brand\n7,"never closed\n8,b\n')]
    good, bad = import_exports(spark.createDataFrame(files, "file_id long, text string"), fresh_folder(spark, "exports"))
    assert order((r.file_id, r.car_id, r.price) for r in good.collect()) == [(1, 1, 5.0), (1, 4, None), (5, 7, None)]
    assert order((r.file_id, r.record_no, r.reason) for r in bad.collect()) == [
        (1, 2, "field_count"), (1, 3, "bad_number"), (1, 4, "field_count")]
    (tmp_path / "a.csv").write_text(files[0][1], newline="")
    (tmp_path / "b.csv").write_text("brand,car_id\nM,9\n")
    rows, rejected = read_csv_files(spark, str(tmp_path))
    assert order((r.car_id, r.brand) for r in rows.collect()) == [(1, None), (4, None), (9, "M")] and rejected.count() == 3
