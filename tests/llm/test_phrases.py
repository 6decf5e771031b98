"""Collocations against counting by hand."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from scrubdeck.llm import phrases
from scrubdeck.llm.phrases import collocations, document_phrases


def expected(rows, longest=3, least=10, most=2000):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for group, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[group] += len(words)
            for k in range(1, longest + 1):
                counts[group].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for group, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        listed = []
        for p, a in candidates.items():
            around = [b for q, b in candidates.items() if len(q) > len(p) and 100 * b >= 50 * a
                      and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))] if len(candidates) < 2000 or len(p) < longest else []
            if not around:
                score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:most], 1):
            out.append((group, rank, p.decode(), -a, l, r, totals[group], -score))
    return sorted(out)


def test_documents(spark, small_dir):
    rows = [(r.lang or "und", r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    assert sorted(map(tuple, document_phrases(spark, small_dir).collect())) == expected(rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SORTED_RUNS", 50)
    rows = [("a b", "New York. new\tYORK  city, ÉCOLE école"), ("a b", "x\x01 y \x0b x\x01 y z"), ("und", None), ("und", ""), ("", "la la la la la"),
            ("é", "one two three four one two three four"), ("é", " two three\none two"), ("a b", "new york city city city")] * 2
    docs = spark.createDataFrame([(g, t, 0, "p") for g, t in rows], "lang string, body string, n int, phrase string")
    for longest, least in ((3, 2), (4, 3), (2, 1)):
        found = collocations(docs, "body", F.col("lang"), longest, least, 5)
        assert sorted(map(tuple, found.collect())) == expected(rows, longest, least, 5)
    assert collocations(docs.limit(0), "body", F.col("lang")).count() == 0
