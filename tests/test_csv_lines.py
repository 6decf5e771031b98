"""CSV line parsing: quoting rules, missing tokens, bad lines, and a check against Python's csv."""

import csv

from scrubdeck.sources.csv_lines import HEADER, MISSING_TOKENS, parse_lines, rejected_lines, typed_rows
from scrubdeck.sources.tables import read_table

ROW = "7,Ford,{model},2017.0,100,Manual,5,Petrol,1,2,3,4,0,0"


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f.csv", i + 1, line) for i, line in enumerate(lines)],
                                 "line_id long, file_name string, line_no int, line string")


def test_quotes_and_spaces(spark):
    lines = [HEADER, ROW.format(model='"x ""y"", z"'), ROW.format(model=" Focus ")]
    got = typed_rows(parse_lines(_lines(spark, lines))).collect()
    assert sorted(r["model"] for r in got) == [" Focus ", 'x "y", z']
    assert got[0]["car_id"] == 7 and got[0]["year"] == 2017.0


def test_missing_tokens_become_null(spark):
    lines = [f"8,{t},NA,{t},1,,{t},x,1,1,1,1,1,1" for t in MISSING_TOKENS]
    got = typed_rows(parse_lines(_lines(spark, lines))).collect()
    assert len(got) == len(MISSING_TOKENS)
    assert all(r["brand"] is None and r["year"] is None and r["model"] is None for r in got)


def test_bad_lines_and_reasons(spark):
    lines = ["", "1,2", ROW.format(model="m") + ",extra", ROW.replace("2017.0", "two thousand").format(model="m"),
             ROW.replace("2017.0", " 2017").format(model="m"), HEADER]
    got = {r["line"]: r["reason"] for r in rejected_lines(parse_lines(_lines(spark, lines)), ["line"]).collect()}
    assert got == {"": "field_count", "1,2": "field_count", lines[2]: "field_count",
                   lines[3]: "bad_number", lines[4]: "bad_number"}


def test_matches_python_csv(spark, small_dir):
    lines = read_table(spark, small_dir, "listing_csv_lines").orderBy("line_id").collect()
    got = sorted((tuple(r) for r in typed_rows(parse_lines(_lines(spark, [r["line"] for r in lines]))).collect()),
                 key=repr)
    header = HEADER.split(",")
    expected = []
    for r in lines:
        if r["line"] == HEADER:
            continue
        fields = next(csv.reader([r["line"]])) if r["line"] else [""]
        if len(fields) != len(header):
            continue
        row = [None if f in MISSING_TOKENS else f for f in fields]
        numeric = [i for i, h in enumerate(header) if h not in ("brand", "model", "transmission", "fuel_type")]
        try:
            for i in numeric:
                if row[i] is not None:
                    if row[i].strip() != row[i] or row[i].lower() in ("inf", "nan", "infinity"):
                        raise ValueError
                    row[i] = float(row[i])
        except ValueError:
            continue
        row[0] = None if row[0] is None else int(row[0])
        expected.append(tuple(row))
    assert got == sorted(expected, key=repr)


def test_read_csv_files(spark, tmp_path):
    # made-up export files: a header, one quoted model, one NA token, one ragged line
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, ROW.format(model='" Corsa, 5dr"'),
                                              ROW.format(model="NA"), "7,x"]) + "\n", encoding="utf-8")
    (folder / "b.csv").write_text("\n".join([HEADER, ROW.format(model=" Kuga")]) + "\n", encoding="utf-8")
    from scrubdeck.sources.csv_files import read_csv_files
    good, bad = read_csv_files(spark, str(folder))
    assert sorted(r["model"] or "" for r in good.collect()) == ["", " Corsa, 5dr", " Kuga"]
    rejected = bad.collect()
    assert [(r["line"], r["reason"]) for r in rejected] == [("7,x", "field_count")]
    assert rejected[0]["file_name"].endswith("a.csv")


def test_quotes_anywhere_and_fields_of_any_length(spark):
    from pyspark.sql import functions as F

    from scrubdeck.sources.csv_lines import DECIMAL_PATTERN, split_fields, unquote
    long = "x" * 100_000  # made up, as are all fields below
    cases = {f'1,"{long},{long}",2': ["1", f"{long},{long}", "2"], '"abc"def,g': ['"abc"def', "g"],
             'ab"c,d"e,f': ['ab"c,d"e', "f"], '"a ""b"", c",': ['a "b", c', ""], "": [""]}
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r.line: r.f for r in df.select("line", F.transform(split_fields(F.col("line")), unquote).alias("f")).collect()}
    assert got == cases
    numbers = spark.createDataFrame([("0\r",), ("0\n",), ("-1.5",)], "n string")
    assert [r.ok for r in numbers.select(F.col("n").rlike(DECIMAL_PATTERN).alias("ok")).collect()] == [False, False, True]


def test_a_null_line_is_rejected(spark):
    from scrubdeck.sources.csv_lines import parse_lines, rejected_lines, typed_rows
    parsed = parse_lines(spark.createDataFrame([(1, None), (2, ROW.format(model="A"))], "n int, line string"))
    assert typed_rows(parsed).count() == 1
    assert [tuple(r) for r in rejected_lines(parsed, ["n"]).collect()] == [(1, "field_count")]
