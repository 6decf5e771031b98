"""Hand-derived cleaning cases: normalisers, lookups, rule chain and the brand fill."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scrubdeck.functions.normalize import normalize_brand_label, normalize_model_key
from scrubdeck.functions.rules import RewriteRule, apply_rules, translate_replacement
from scrubdeck.plans.cleaning import CleaningDictionaries, clean_frame, clean_trace
from scrubdeck.sources.dictionaries import latest_entries


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


# Makers and models are made up for these tests.
BRANDS = [(1, "tv", "Tarn Velo"), (2, "orlan", "Orlando Motors"), (3, "quill", "Quill"), (4, "brask", "Brask"),
          (5, "tv", "Televan"), (6, "tv", "Tarn Velo")]
MODELS = [(1, "heron", "Heron"), (2, "no7", "No. 7"), (3, "up+", "Up+"), (4, "duneone", "Dune One"),
          (5, "Sea Fox", "Sea Fox"), (6, "seaf", "Sea Fox"), (7, "z9", "Z9"), (8, "marlow", "Marlow")]
FILL = [(1, "Heron", "Brask"), (2, "Marlow", "Sorrel"), (3, "Z9", "Quill"), (4, "Sea Fox", "Tarn Velo")]
# the order matters: the second rule works on what the first one writes
RULES = [RewriteRule(r"^(?:number|nr)([0-9])$", r"n\1"), RewriteRule(r"^n([0-9])$", r"no\1"),
         RewriteRule(r"^(dune)1$", r"\1one")]


@pytest.fixture(scope="module")
def dicts(spark):
    b = spark.createDataFrame(BRANDS, "entry_no int, alias string, brand string")
    m = spark.createDataFrame(MODELS, "entry_no int, alias string, model string")
    f = spark.createDataFrame(FILL, "entry_no int, model string, brand string")
    return CleaningDictionaries(latest_entries(b, "alias", "brand"), latest_entries(m, "alias", "model"),
                                latest_entries(f, "model", "brand"), RULES)


BRAND_CASES = [
    (" TV ", "tv", "Tarn Velo"), ("orlan", "orlan", "Orlando Motors"), ("uill", "uill", None),
    ("tv8", "tv", "Tarn Velo"), ("Q.U.L", "q u l", None), ("s+t&u", "s+t&u", None),
    ("Brask-Orlan", "brask orlan", None), ("Ñandú", "ñandú", None), ("-.-", "", None),
    (None, None, None), ("\tBra sk\x1c", "bra sk", None), ("BRASK\u3000", "brask", "Brask"),
    ("Quill_", "quill", "Quill"),
]


def test_brand_normalise_and_lookup(spark, dicts):
    df = spark.createDataFrame([(r, None) for r, _, _ in BRAND_CASES], "brand string, model string")
    got = {r["brand"]: (r["brand_normalized"], r["brand_cleaned"])
           for r in clean_trace(df, dicts).collect()}
    for raw, norm, canon in BRAND_CASES:
        assert got[raw] == (norm, canon), raw


MODEL_CASES = [
    (" HERON", "heron", "Heron"), (" Number 7", "number7", "No. 7"), (" Nr. 7", "nr7", "No. 7"), (" Up+", "up+", "Up+"),
    (" Dune-1", "dune1", "Dune One"), (" Sea Fox", "seafox", None), (" Sea F", "seaf", "Sea Fox"),
    (" Pelican", "pelican", None), (" z-9", "z9", "Z9"), (" ?? ", None, None), (None, None, None), ("\tHe ron", "heron", "Heron"),
]


def test_model_key_rules_and_lookup(spark, dicts):
    df = spark.createDataFrame([(None, r) for r, _, _ in MODEL_CASES], "brand string, model string")
    got = {r["model"]: (r["model_key"], r["model_cleaned"]) for r in clean_trace(df, dicts).collect()}
    for raw, key, canon in MODEL_CASES:
        assert got[raw] == (key, canon), raw


def test_fill_never_overwrites(spark, dicts):
    rows = [("brask", " Heron"), ("quill", " Heron"), (None, " Marlow"), (None, None), (None, " Pelican")]
    df = spark.createDataFrame(rows, "brand string, model string")
    out = [(r["brand"], r["model"]) for r in clean_frame(df, dicts).collect()]
    assert sorted(out, key=str) == sorted([("Brask", "Heron"), ("Quill", "Heron"), ("Sorrel", "Marlow"),
                                           (None, None), (None, None)], key=str)


def test_latest_entry_wins_and_counts(spark):
    df = spark.createDataFrame(BRANDS, "entry_no int, alias string, brand string")
    got = {r["alias"]: (r["brand"], r["n_entries"]) for r in latest_entries(df, "alias", "brand").collect()}
    assert got["tv"] == ("Tarn Velo", 3)
    assert got["orlan"] == ("Orlando Motors", 1)


def test_lookup_keeps_row_count_with_hot_key(spark, dicts):
    # one spelling holds most rows; the lookup must neither drop nor multiply them
    rows = [("tv", " Heron")] * 500 + [("orlan", None)] * 10 + [(None, None)] * 5
    df = spark.createDataFrame(rows, "brand string, model string").repartition(7)
    assert clean_frame(df, dicts).count() == len(rows)


def expected_label(spelling):
    """Lower case; white space and everything from the comma to the underscore part the words."""
    if spelling is None:
        return None
    words, word = [], ""
    for c in spelling.strip().lower() + " ":
        if not (c.isspace() or "," <= c <= "_"):
            word += c
        elif word:
            words.append(word)
            word = ""
    return " ".join(words)


def expected_key(spelling):
    """The small letters a to z, digits and plus signs of the lower-case spelling, or nothing."""
    allowed = set("abcdefghijklmnopqrstuvwxyz0123456789+")
    return "".join(c for c in (spelling or "").lower() if c in allowed) or None


ALPHABET = st.sampled_from(list("aAbZz09 +-_.,/@[^&\t\n\x0b\x1c\x1f  　ŠšéÉ#:;?"))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30))
def test_normalisers_match_python(spark, values):
    df = _one_col(spark, values)
    got = df.select("v", normalize_brand_label("v").alias("b"), normalize_model_key("v").alias("k")).collect()
    for r in got:
        assert r["b"] == expected_label(r["v"]), repr(r["v"])
        assert r["k"] == expected_key(r["v"]), repr(r["v"])


def test_normalised_brand_is_idempotent(spark):
    values = [b[0] for b in BRAND_CASES if b[0] is not None]
    df = _one_col(spark, values).select(normalize_brand_label("v").alias("n"))
    twice = df.select("n", normalize_brand_label("n").alias("nn")).collect()
    assert all(r["n"] == r["nn"] for r in twice)


RULE_SETS = [
    [(r"^natio([0-9]+)$", r"n#\1"), (r"^n#([0-9]+)$", r"nation\1")],
    [(r"^f([1-4])0+$", r"f\g<1>0")],
    [(r"(a)(b)?", r"[\2|\1]")],
    [(r"x", r"$\\")],
    [(r"(?P<d>[0-9])", r"<\g<d>>"), (r"\d\Z", r"!")],
]


@pytest.mark.parametrize("rules", RULE_SETS)
def test_rule_chain_matches_python(spark, rules):
    values = ["natio12", "n#3", "f100", "f4000", "f50", "abab", "aab", "xx", "a1b22", "", "ba9"]
    rule_objs = [RewriteRule(p, r) for p, r in rules]
    got = _one_col(spark, values).select("v", apply_rules("v", rule_objs).alias("w")).collect()
    for r in got:
        expected = r["v"]
        for p, rep in rules:
            expected = re.sub(p, rep, expected)
        assert r["w"] == expected, (rules, r["v"])


def test_rule_translation_rejects_what_it_cannot_keep():
    with pytest.raises(ValueError):
        translate_replacement(r"\2", re.compile("(a)"))
    with pytest.raises(ValueError):
        translate_replacement(r"\q", re.compile("a"))
    assert translate_replacement(r"\g<1>0", re.compile("(a)")) == "$1\\0"


def test_null_key_never_matches(spark, dicts):
    df = spark.createDataFrame([(None, None)], "brand string, model string")
    row = clean_trace(df, dicts).first()
    assert row["brand_final"] is None and row["model_cleaned"] is None


def test_rules_keep_null(spark):
    got = _one_col(spark, [None]).select(apply_rules("v", [RewriteRule("a", "b")]).alias("w")).first()
    assert got["w"] is None


def test_empty_alias_never_matches(spark):
    b = spark.createDataFrame([(1, "", "Empty")], "entry_no int, alias string, brand string")
    empty = spark.createDataFrame([], "entry_no int, alias string, model string")
    d = CleaningDictionaries(latest_entries(b, "alias", "brand"), latest_entries(empty, "alias", "model"),
                             latest_entries(spark.createDataFrame([], "entry_no int, model string, brand string"),
                                            "model", "brand"), [])
    df = spark.createDataFrame([("--", None)], "brand string, model string")
    assert clean_trace(df, d).first()["brand_cleaned"] is None
