"""Whitening against a full eigendecomposition."""

import math

import numpy as np

from scrubdeck.llm.whitening import components, embedding_components, whiten


def expected(vectors, most=16):
    """Exact deviations, and whitened values by numpy, for a list of usable vectors."""
    x = np.array([[math.floor(64 * float(c)) + 1_000_000 for c in v] for v in vectors])
    fit = np.array(sorted(set(map(tuple, x.tolist()))))
    n, total = len(fit), fit.sum(axis=0)
    z = (n * fit - total) / n
    e, directions = np.linalg.eigh(z.T @ z / n)
    e, directions = e[::-1][:most], directions[:, ::-1][:, :most]
    deviation = [sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, total)) for row in x]
    return n, deviation, (n * x - total) / n @ directions / np.sqrt(e), e / np.trace(z.T @ z / n)


def test_embeddings(spark, small_dir):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    n, deviation, whitened, explained = expected(rows.values())
    place = {k: i for i, k in enumerate(rows)}
    found = embedding_components(spark, small_dir).collect()
    assert len(found) == 16 * len(rows)
    got = np.zeros((len(rows), 16))
    for r in found:
        i = place[r.vec_id]
        got[i, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == deviation[i] and r.identity_error < 1e-9
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.abs(got * signs - whitened).max() < 1e-7


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [1.0, -inf]),
            (7, []), (8, [1.0, 2.0, 3.0]), (None, [1.0, 4.0])]
    docs = spark.createDataFrame([(k, v, 0, [0]) for k, v in rows], "id long, v array<double>, n int, x array<int>")
    used = [rows[i] for i in (0, 1, 2, 9)]
    n, deviation, whitened, _ = expected([v for _, v in used], 2)
    found = whiten(docs, "id", "v").collect()
    assert sorted((r.id or 0, int(r.deviation)) for r in found) == sorted((k or 0, d) for (k, _), d in zip(used, deviation))
    assert {r.n for r in found} == {n}
    assert np.allclose(sorted(abs(r.whitened[0]) for r in found), sorted(abs(whitened[:, 0])))
    assert whiten(docs.limit(0), "id", "v").count() == 0
    same = whiten(docs.where("id = 2"), "id", "v").collect()
    assert [len(r.whitened) for r in same] == [0, 0] and [int(r.deviation) for r in same] == [0, 0]


def test_components_of_hard_spectra():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    for sizes in (np.ones(40), np.r_[np.full(20, 3.0), np.ones(20)], 10.0 ** -np.arange(0, 10, 0.25), np.r_[np.arange(5, 0, -1.0), np.zeros(35)]):
        x = np.linalg.qr(rng.standard_normal((300, 40)))[0] * sizes @ turn.T
        found, deviations = components(lambda w: x.T @ (x @ w), 40, 6)
        real = np.linalg.svd(x, compute_uv=False)[:6]
        real = real[real > 1e-9]
        assert np.allclose(deviations, real, rtol=1e-8) and np.allclose(np.linalg.norm(x @ found, axis=0), real, rtol=1e-8)
        assert np.allclose(found.T @ found, np.eye(len(real)), atol=1e-9)
