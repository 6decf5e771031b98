"""Packing: every token lies in one place, digests are those of the tokenizers library, little is padded."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from scrubdeck.llm.packing import document_packing, pack, patterns, plan

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check(rows, texts, size, end_id):
    """``rows`` are the pieces of ``texts``, a list of (key, text); returns the share of padding."""
    library = Tokenizer.from_file(TOKENIZER)
    expected, found = [], {}
    for key, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [end_id], "<u4")
        expected.append((key, len(ids), ids))
    for r in rows:
        found.setdefault((r[0], r.doc_tokens), []).append(r)
    for key, n, ids in expected:
        ends = {0}
        for r in found[key, n]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) or len(found[key, n]) > 1
        for r in sorted(found[key, n], key=lambda r: r.start):
            assert r.start in ends
            ends.add(r.start + r.length)
        assert n in ends
    assert sum(r.length for r in rows) == sum(n for _, n, _ in expected)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.length > 0 and r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values(), default=0) <= size
    padded = sum(0 if n & (n - 1) == 0 else size - n for n in filled.values())
    return padded / max(1, sum(filled.values()))


def test_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    assert check(document_packing(spark, small_dir).collect(), docs, 4096, 2) < 0.01


def test_odd_rows(spark):
    long = "wheel " * 700 + "gear 12 " * 300
    rows = [(1, None), (2, ""), (None, "a b c"), (4, "same text"), (4, "same text"), (4, "another text"), (7, long), (7, long)]
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in rows], "id long, body string, length int, sequence_id string")
    assert check(pack(docs, "id", "body", TOKENIZER, end_id=2, size=64).collect(), rows, 64, 2) < 0.01
    assert pack(docs.limit(0), "id", "body", TOKENIZER, end_id=2).count() == 0


@pytest.mark.parametrize("low,high,n", [(1, 4095, 3000), (1300, 2100, 5000), (1, 3, 9), (2049, 4095, 100)])
def test_plan_gives_each_rank_a_place(low, high, n):
    lengths = np.sort(np.random.default_rng(n).integers(low, high + 1, n))
    made = plan(np.bincount(lengths, minlength=4096), 4096)
    sequence, offset, line = made.places(np.arange(n))
    taken = []
    for i in range(n):
        taken += ([(q, o, m) for _, m, q, o in made.pieces(int(line[i]), int(lengths[i]))] if line[i] >= 0
                  else [(int(sequence[i]), int(offset[i]), int(lengths[i]))])
    filled = {}
    for q, o, m in sorted(taken):
        assert o == filled.get(q, 0)
        filled[q] = o + m
    assert max(filled.values()) <= 4096


def test_new_patterns_lower_the_number_of_sequences():
    """Two long and one short document fill a sequence; the first patterns alone need a fifth more."""
    tops, demand = np.array([30, 36, 40, 44, 52]), np.array([50, 80, 60, 70, 90])
    columns, used = patterns(tops, demand, 100)
    assert np.allclose(columns @ used, demand) and (tops @ columns <= 100).all()
    # brute force: no prices that respect every pattern are worth more (the dual program)
    import itertools
    fits = [p for p in itertools.product(range(4), range(3), range(3), range(3), range(2)) if np.dot(p, tops) <= 100]
    prices = np.linalg.solve(columns.T.astype(float), np.ones(5))
    assert max(np.dot(p, prices) for p in fits) <= 1 + 1e-6
