"""Text quality from trusted good texts and unlabelled web text only.

Good texts are easy to list; no list of bad ones is complete.  The classifier
therefore learns from positives and from the unlabelled mix.  The mix's risk, less
the part that its good texts account for, stands for the risk on bad texts.  That
difference must not fall below zero, or the model has begun to memorise the
positives; such steps are turned back (the non-negative unbiased risk).  The share of
good texts in the mix is estimated from the data.

Features are shares of character classes and of their neighbours, and measures of
repetition: form, not topic, source or language.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import fold, keep_rows, map_batches, table

#: Most texts of each kind (trusted, unlabelled) that the classifier is fitted on.
TRAINING_TEXTS = 10_000
#: A text at or above this score counts as good.
GOOD = 0.3

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",", "!?",
           "|", "#*$%&<>=+^~_\\@{}[]", ":;'\"()-/`"]
_CLASS = np.full(256, len(_GROUPS), np.int64)  # the last class: control characters
for _i, _group in enumerate(_GROUPS):
    _CLASS[[ord(_c) for _c in _group]] = _i
_CLASS[128:] = 0  # letters beyond ASCII, mostly
_N = len(_GROUPS) + 1
WIDTH = _N * _N + 6


def features(text: str | None) -> np.ndarray:
    """Numbers between 0 and about 1 for the whole text; all but the last are 0 for an empty one."""
    out = np.zeros(WIDTH, np.float32)
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if words:
        codes = _CLASS[np.frombuffer(raw, np.uint8)]
        out[:_N * _N] = np.sqrt(np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N) / len(raw))
        lines = [x for x in raw.split(b"\n") if x.strip()]
        n = len(words)
        out[-6:-1] = (sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
                      len(set(words)) / n ** 0.9, min(1.0, len(raw) / n / 20), min(1.0, np.log1p(n) / 10))
    out[-1] = 1.0 / (1 + len(words))
    return out


@dataclass
class QualityModel:
    """A linear model on standardised features; ``prior`` is the estimated share of good texts."""

    middle: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = (np.array([features(t) for t in texts], np.float32).reshape(-1, WIDTH) - self.middle) / self.scale
        return _sigmoid(np.clip(x, -8, 8) @ self.weights[:-1] + self.weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _descend(x: np.ndarray, gradient, steps: int = 400, rate: float = 0.03, decay: float = 1e-3) -> np.ndarray:
    """Weights after Adam steps along ``gradient`` (scores to derivatives by row)."""
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g = x.T @ gradient(x @ w) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(trusted: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mix, from scores that set trusted texts apart from it.

    Above any score the mix holds at least its good texts, so the ratio of the two tails
    bounds their share; the least ratio comes where few bad texts are left.
    """
    cuts = np.quantile(trusted, np.linspace(0.02, 0.7, 35))
    ratios = [(mixed >= c).mean() / (trusted >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.98))


def fit(trusted: np.ndarray, mixed: np.ndarray) -> QualityModel:
    """Fit on features of trusted good texts and of unlabelled ones."""
    both = np.concatenate([trusted, mixed])
    middle, scale = both.mean(0), both.std(0) + 0.02
    x = np.concatenate([np.clip((both - middle) / scale, -8, 8), np.ones((len(both), 1))], axis=1)
    p, u = np.arange(len(both)) < len(trusted), np.arange(len(both)) >= len(trusted)
    n_p, n_u = len(trusted), len(mixed)

    # first guess: trusted against mixed, both sides weighing the same; gives the prior
    apart = _descend(x, lambda s: np.where(p, -_sigmoid(-s) / n_p, _sigmoid(s) / n_u))
    prior = estimate_prior(x[p] @ apart, x[u] @ apart)

    def gradient(s: np.ndarray) -> np.ndarray:
        """Of the logistic risk: good texts by the trusted, bad ones by the mix less its good part."""
        low, high = -_sigmoid(-s), _sigmoid(s)  # derivatives of the loss as good, as bad
        as_bad = np.logaddexp(0, s)
        bad_risk = as_bad[u].mean() - prior * as_bad[p].mean()
        bad = np.where(p, -prior * high / n_p, high / n_u)
        return np.where(p, prior * low / n_p, 0) + bad if bad_risk >= 0 else -bad

    return QualityModel(middle, scale, _descend(x, gradient), prior)


def _sample(docs: DataFrame, keys: DataFrame, key: str, text: str, at_most: int) -> np.ndarray:
    """Features of the texts of ``at_most`` of the keys, those whose checksums come first."""
    chosen = keys.orderBy(F.xxhash64(key), key).limit(at_most)  # so few rows that a broadcast is safe
    rows = docs.select(key, text).join(F.broadcast(chosen), key, "left_semi")
    made = map_batches(rows.select(F.col(text).alias("text")), lambda c: {
        "x": [features(t).tobytes() for t in c["text"]]}, "x binary")
    found = [np.frombuffer(r.x, np.float32) for r in made.collect()]
    return np.array(found, np.float32).reshape(-1, WIDTH)


def fit_on(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
           at_most: int = TRAINING_TEXTS) -> QualityModel | None:
    """Fit on the documents whose keys are in ``trusted`` and on all of ``docs`` as the mix.

    Each side is a sample of at most ``at_most`` keys.  None if either side is empty.
    """
    keys = docs.select(key).where(F.col(key).isNotNull()).distinct()
    good = _sample(docs, keys.join(trusted.select(key).distinct(), key, "left_semi"), key, text, at_most)
    mixed = _sample(docs, keys, key, text, at_most)
    return fit(good, mixed) if len(good) and len(mixed) else None


def score(docs: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: better) of every row.

    Null and empty texts get the score of a text without words.  With no model all
    texts score 1.  Repeated rows stay and score alike.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(columns: dict[str, list]) -> dict[str, list]:
        texts = columns["text"]
        return {"key": columns["key"], "score": model.score(texts).astype(float) if model else [1.0] * len(texts)}

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return map_batches(rows, run, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores GOOD or more; all of them if there is no model."""
    return keep_rows(docs, text, lambda texts: model.score(texts) >= GOOD) if model else docs


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Trust the documents labelled 1; a fifth of all documents, by checksum of the id, is held out."""
    known = docs.where(fold(F.col("doc_id"), 5) != 0)
    return fit_on(known, labels.where("quality = 1"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents")
    model = learn_from_labels(docs, table(spark, data_dir, "labels"))
    return score(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))
