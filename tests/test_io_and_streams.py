"""Round trips of the file readers and writers, and restartable streams."""

import json
import os

from scrubdeck.plans.cleaning import CLEAN_BRAND_SUMMARY_SQL, CLEAN_LISTINGS_SQL, clean_frame, load_dictionaries
from scrubdeck.plans.csv_import import PARSE_LISTING_CSV_SQL, REJECTED_CSV_LINES_SQL
from scrubdeck.plans.profiling import RAW_MODEL_COUNTS_SQL
from scrubdeck.sources.dictionaries import latest_entries, read_json_dictionary, read_json_ruleset
from scrubdeck.sources.sinks import read_frequency_json, write_frequency_json
from scrubdeck.sources.tables import read_table
from scrubdeck.streaming import jobs

from conftest import duck, rows_equal


def test_frequency_json_round_trip(spark, small_dir, tmp_path):
    counts = read_table(spark, small_dir, "car_train").where("model IS NOT NULL").groupBy("model").count()
    path = str(tmp_path / "counts")
    write_frequency_json(counts, "model", "count", path)
    part = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(part) == 1
    with open(os.path.join(path, part[0]), encoding="utf-8") as fh:
        pairs = json.loads(fh.read(), object_pairs_hook=list)
    expected = {r["model"]: r["count"] for r in counts.collect()}
    assert dict(pairs) == expected and len(pairs) == len(expected)
    values = [n for _, n in pairs]
    assert values == sorted(values, reverse=True)
    back = read_frequency_json(spark, path, "model", "n").collect()
    assert [r["n"] for r in sorted(back, key=lambda r: r["position"])] == values


def test_frequency_json_of_nothing(spark, tmp_path):
    path = str(tmp_path / "empty")
    write_frequency_json(spark.createDataFrame([], "k string, c long"), "k", "c", path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        assert json.loads(fh.read()) == {}


def test_json_dictionary_keeps_last_duplicate(spark, tmp_path):
    path = tmp_path / "d.json"
    path.write_text('{"a":"1","a":"2","A":"3"}', encoding="utf-8")
    entries = read_json_dictionary(spark, str(path), "alias", "brand")
    got = {r["alias"]: r["brand"] for r in latest_entries(entries, "alias", "brand").collect()}
    assert got == {"a": "2", "A": "3"}


def test_json_ruleset_sections(spark, tmp_path):
    empty = tmp_path / "empty.json"
    empty.write_text("{}", encoding="utf-8")
    aliases, rules = read_json_ruleset(spark, str(empty))
    assert aliases.count() == 0 and rules.count() == 0
    full = tmp_path / "full.json"
    full.write_text('{"aliases": {"x1": "X1"}, "regex_rules": [{"pattern": "^a$", "replace": "b"},'
                    ' {"pattern": "^b$", "replace": "c"}]}', encoding="utf-8")
    aliases, rules = read_json_ruleset(spark, str(full))
    assert [tuple(r) for r in aliases.collect()] == [(1, "x1", "X1")]
    assert [tuple(r) for r in rules.orderBy("rule_no").collect()] == [(1, "^a$", "b"), (2, "^b$", "c")]


def _split_into_files(spark, data_dir, name, folder, parts):
    """Copy table ``name`` into ``parts`` Parquet files of ``folder``, returned in name order."""
    pdf = read_table(spark, data_dir, name).toPandas()
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def _stage(tmp_path, spark, small_dir, name, parts=4):
    staged = tmp_path / "staged"
    staged.mkdir()
    live = tmp_path / "live"
    live.mkdir()
    files = _split_into_files(spark, small_dir, name, str(staged), parts)
    return files, str(live)


def _arrive(files, live):
    for f in files:
        os.replace(f, os.path.join(live, os.path.basename(f)))


def test_clean_stream_restarts_without_loss_or_repeats(spark, small_dir, tmp_path):
    files, live = _stage(tmp_path, spark, small_dir, "car_train")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(files[:2], live)
    jobs.run_clean_listings(jobs.stream_folder(spark, live, "car_train", 1), small_dir, sink, ck).awaitTermination()
    first = spark.read.parquet(sink).count()
    assert 0 < first
    _arrive(files[2:], live)
    jobs.run_clean_listings(jobs.stream_folder(spark, live, "car_train", 1), small_dir, sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    expected = clean_frame(read_table(spark, small_dir, "car_train"), load_dictionaries(spark, small_dir))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert rows_equal(got.select(*expected.columns).collect(), duck(small_dir).execute(CLEAN_LISTINGS_SQL).fetchall())


def test_count_streams_restart(spark, small_dir, tmp_path):
    files, live = _stage(tmp_path, spark, small_dir, "car_train")
    c_sink, c_ck = str(tmp_path / "c_sink"), str(tmp_path / "c_ck")
    b_sink, b_ck = str(tmp_path / "b_sink"), str(tmp_path / "b_ck")
    for batch in (files[:1], files[1:]):
        _arrive(batch, live)
        jobs.run_raw_model_counts(jobs.stream_folder(spark, live, "car_train", 1), c_sink, c_ck).awaitTermination()
        jobs.run_brand_summary(jobs.stream_folder(spark, live, "car_train", 2), small_dir, b_sink,
                               b_ck).awaitTermination()
    con = duck(small_dir)
    assert rows_equal(jobs.raw_model_counts_result(spark, c_sink).collect(),
                      con.execute(RAW_MODEL_COUNTS_SQL).fetchall())
    assert rows_equal(jobs.brand_summary_result(spark, b_sink).collect(),
                      con.execute(CLEAN_BRAND_SUMMARY_SQL).fetchall())


def test_replayed_batch_is_not_counted_twice(spark, small_dir, tmp_path):
    # a batch folder written twice (as after a failure between write and commit)
    # still yields one count per key
    sink = str(tmp_path / "sink")
    counts = spark.createDataFrame([("a", 2), ("b", 1)], "model string, n long")
    write = jobs._versioned_writer(sink)
    write(counts, 0)
    write(counts, 0)
    write(spark.createDataFrame([("a", 5)], "model string, n long"), 1)
    got = {r["model"]: r["n"] for r in jobs.raw_model_counts_result(spark, sink).collect()}
    assert got == {"a": 5, "b": 1}


def test_csv_stream_restarts(spark, small_dir, tmp_path):
    files, live = _stage(tmp_path, spark, small_dir, "listing_csv_lines", parts=3)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    for batch in (files[:1], files[1:]):
        _arrive(batch, live)
        jobs.run_parse_csv_lines(jobs.stream_folder(spark, live, "listing_csv_lines", 1), sink,
                                 ck).awaitTermination()
    good, bad = jobs.parsed_csv_result(spark, sink)
    con = duck(small_dir)
    assert rows_equal(good.collect(), con.execute(PARSE_LISTING_CSV_SQL).fetchall())
    assert rows_equal(bad.collect(), con.execute(REJECTED_CSV_LINES_SQL).fetchall())
