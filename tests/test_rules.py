"""Rewrite rules give in Spark what ``re.sub`` gives in Python."""

import re

import pytest

from scrubdeck.functions.rules import RewriteRule, apply_rules, translate_pattern

# texts made up for the test: classes, line ends, accents, braces, digits after references
TEXTS = ["abc", "a&b[c]", "xaaay", "a{2}b", "ab ab", "tick tock 10", "é_1-ß", "one\ntwo\r", "a\x0bb\x1cc",
         "KELVIN kelvin", "a]b^c-d", "٣ drei", "", "aab\\n", "word-word word's", "½ cup", "x\u2028y"]

RULES = [("[a-c&&b]", "X"), ("[[a]", "<"), ("a{,2}", "-"), ("a{2,}", "+"), (r"(?P<a_b>[a-z])(?P=a_b)", r"<\g<a_b>>"),
         ("[]a]", "_"), (r"[^\W\d_]+", "W"), (r"[\S]", "s"), (r"[^\s\w]", "p"), (r"\bword\b", "w"), (r"\w+$", "end"),
         (r"o.", "0"), (r"\s", "~"), (r"\v", "v"), (r"(a)(b)", r"\g<2>1\1"), (r"a\{2\}", "2"), ("{x|{2,x", "two"),
         (r"\x61|\u0062", "h"), (r"(?i)É|kelvin", "k"), (r"(?:(?#first)t)(?=i)", "T"), (r"(\w)\1", r"\1"), (r"\d", "#"),
         (r"[\b\]^-]", "c"), (r"\\n", r"\\"), (r"b*", "."), (r"\Aa|c\Z", "!")]


def test_rules_match_python(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    found = texts.select("t", *[apply_rules("t", [RewriteRule(*r)]).alias(f"r{i}") for i, r in enumerate(RULES)])
    for row in found.collect():
        assert list(row)[1:] == [re.sub(p, r, row.t) for p, r in RULES], row.t


@pytest.mark.parametrize("pattern", ["(a)?(?(1)b|c)", "(?x) a b", "(?a)\\w", "(?a:\\w)"])
def test_what_cannot_be_translated_is_refused(pattern):
    with pytest.raises(ValueError):
        translate_pattern(pattern)


def test_long_rule_lists(spark):
    rules = [RewriteRule(rf"^{i}(\D*)$", rf"{i + 1}\1") for i in range(3000)]
    texts = ["0", "2999x", "17a", "none", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "k string").select("k", apply_rules("k", rules).alias("r"))
    for text, rewritten in found.collect():
        expected = text
        for rule in rules if text is not None else ():
            expected = re.sub(rule.pattern, rule.replacement, expected)
        assert rewritten == expected
