"""Language of a text by character language models.

Each language has an interpolated Kneser-Ney model over runs of four characters.
A text goes to the language with the lowest cross-entropy per character; if even
that is above what known texts of the language show, it is marked as rejected.

Four characters of 16 bits fill one integer, so a language's model is a few sorted integer
arrays with log-probabilities.  They hold every run that the language has shown; runs that it
has not back off to shorter ones.  A batch of texts looks each of its different runs up once.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import fold, map_batches, table

ORDER = 4
DISCOUNT = 0.75
#: Share of a language's known texts that may be rejected.
REJECTED = 0.002
#: Texts that a language needs for a limit.
OWN_LIMIT = 100
UNDETERMINED = "und"

_SPACE = 32
_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])
_MARK = np.array([unicodedata.category(chr(i))[0] == "M" for i in range(1 << 16)])


def _codes(text: str) -> np.ndarray:
    """Lower-case letters, with the marks that follow them, as 16-bit codes, all else as single spaces; starts with a space."""
    codes = np.frombuffer((" " + text.lower()).encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    marked = np.maximum.accumulate(np.where(_MARK[codes], 0, np.arange(len(codes))))  # what a mark belongs to
    codes[~_LETTER[codes[marked]]] = _SPACE
    return codes[np.concatenate([[True], (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)])]


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ORDER characters of the texts, and where each text's runs start."""
    parts = [_codes(t) for t in texts]
    edge = np.full(ORDER - 1, _SPACE, np.uint64)
    joined = np.concatenate([x for p in parts for x in (edge, p)] or [edge])
    packed = np.zeros(len(joined) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        packed = (packed << np.uint64(16)) | joined[k:len(packed) + k]
    # runs that end in the edge before a text belong to no text
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes + ORDER - 1)
    own = np.ones(len(packed), bool)
    for k in range(ORDER - 1):
        own[ends[:-1] + k - ORDER + 1] = False
    return packed[own], np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)


@dataclass
class Level:
    """Runs of one length in one language: sorted, with log-probabilities; and contexts with back-off weights."""

    runs: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


@dataclass
class LanguageModels:
    """For each language its levels, for runs of one character to ORDER."""

    languages: list[str]
    levels: list[list[Level]]
    #: Log-probability of any character where nothing else is known.
    uniform: float = 0.0
    limits: np.ndarray | None = None

    def _log_in(self, language: int, order: int, runs: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run in one language."""
        if order == 0:
            return np.full(len(runs), self.uniform, np.float32)
        level = self.levels[language][order - 1]
        at = np.minimum(np.searchsorted(level.runs, runs), len(level.runs) - 1)
        out = level.logs[at]
        missed = np.flatnonzero(level.runs[at] != runs)
        if len(missed):
            left = runs[missed]
            context = left >> np.uint64(16)
            seen = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            weight = np.where(level.contexts[seen] == context, level.backoff[seen], 0)
            out[missed] = weight + self._log_in(language, order - 1, left & np.uint64((1 << 16 * (order - 1)) - 1))
        return out

    def _log(self, order: int, runs: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each run in each language."""
        return np.stack([self._log_in(k, order, runs) for k in range(len(self.languages))], axis=1)

    def entropies(self, texts: list[str], among: list[int] | None = None) -> np.ndarray:
        """Cross-entropy per character (in nats) of each text in each language, or in those at ``among``."""
        among = list(range(len(self.languages))) if among is None else among
        out = np.zeros((len(texts), len(among)))
        if texts:
            runs, starts = _runs(texts)
            different, at = np.unique(runs, return_inverse=True)
            for column, k in enumerate(among):
                out[:, column] = np.add.reduceat(self._log_in(k, ORDER, different)[at], starts, dtype=np.float64)
            out /= -np.diff([*starts, len(runs)])[:, None]
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, confidence (0 to 1) and whether the text is unlike all languages."""
        out = [(UNDETERMINED, 0.0, True)] * len(texts)
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if lettered and self.languages:
            h = self.entropies([texts[i] for i in lettered])
            best = h.argmin(1)
            # evidence grows with the length; 4 characters say about as much as one on its own
            size = np.array([min(len(texts[i]), 400) for i in lettered])[:, None] / 4
            share = 1 / np.exp(-(h - h.min(1, keepdims=True)) * size).sum(1)
            for k, i in enumerate(lettered):
                over = self.limits is not None and h[k, best[k]] > self.limits[best[k]]
                out[i] = (self.languages[best[k]], float(share[k]), bool(over))
        return out


def build(languages: list[str], of: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from the counts of four-character runs; ``of`` gives each row's language.

    The longest runs use their counts; shorter ones the number of different
    characters seen before them, which is what Kneser and Ney interpolate with.
    """
    alphabet = len(np.unique(runs & np.uint64(0xFFFF))) + 1
    models = LanguageModels(languages, [[] for _ in languages], -float(np.log(alphabet)))
    order_of = np.lexsort((runs, of))
    ends = np.searchsorted(of[order_of], np.arange(len(languages) + 1))
    for k in range(len(languages)):
        own = order_of[ends[k]:ends[k + 1]]
        seen = [(runs[own], counts[own].astype(float))]
        for order in range(ORDER - 1, 0, -1):
            shorter, n = np.unique(seen[0][0] & np.uint64((1 << 16 * order) - 1), return_counts=True)
            seen.insert(0, (shorter, n.astype(float)))
        for order, (keys, n) in enumerate(seen, 1):
            contexts, above = np.unique(keys >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(above, n), np.bincount(above)
            weight = DISCOUNT * kinds / total
            lower = np.exp(models._log_in(k, order - 1, keys & np.uint64((1 << 16 * (order - 1)) - 1)))
            p = weight[above] * lower + np.maximum(n - DISCOUNT, 0) / total[above]
            models.levels[k].append(Level(keys, np.log(p).astype(np.float32), contexts, np.log(weight).astype(np.float32)))
    return models


def count_runs(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each language has each run of four characters (packed into a long), over all rows."""
    def run(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "run": [], "n": []}
        for name in sorted(set(columns["lang"])):
            runs, n = np.unique(_runs([t for t, k in zip(columns["text"], columns["lang"]) if k == name])[0], return_counts=True)
            out["lang"] += [name] * len(n)
            out["run"].append(runs.view(np.int64))
            out["n"].append(n)
        return out | {k: np.concatenate(out[k]) if out[k] else [] for k in ("run", "n")}

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    return (map_batches(rows, run, "lang string, run bigint, n bigint")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))


def rejection_limits(known: DataFrame, models: LanguageModels, text: str = "text", lang: str = "lang") -> np.ndarray:
    """For each language the entropy beyond which a text is unlike it, from all its texts.

    A model fits its own few texts too well to tell what others will show, so a language with
    fewer than OWN_LIMIT has no limit and rejects nothing.
    """
    place = {name: i for i, name in enumerate(models.languages)}

    def run(columns: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "h": []}
        for name in sorted(set(columns["lang"])):
            texts = [t for t, k in zip(columns["text"], columns["lang"]) if k == name and any(map(str.isalpha, t))]
            out["lang"] += [place[name]] * len(texts)
            out["h"] += models.entropies(texts, [place[name]])[:, 0].tolist()
        return out

    found = (map_batches(known.select(F.col(text).alias("text"), F.col(lang).alias("lang")), run, "lang int, h double")
             .groupBy("lang").agg(F.count("*").alias("n"), (F.percentile_approx("h", 1 - REJECTED, 10_000) + F.stddev_pop("h")).alias("most"))
             .collect())
    limits = np.full(len(models.languages), np.inf)
    for r in found:
        if r.n >= OWN_LIMIT:
            limits[r.lang] = r.most
    return limits


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels:
    """Count all rows with a text and a language; build the models and their rejection limits.

    The driver and the tasks hold each language's different runs of four characters, about 20 bytes each.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    languages = sorted(r[0] for r in known.select(lang).distinct().collect())
    if not languages:
        return LanguageModels([], [])
    data = count_runs(known, text, lang).withColumn(
        "lang", F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).toArrow()
    models = build(languages, data["lang"].to_numpy(), data["run"].to_numpy().view(np.uint64), data["n"].to_numpy())
    models.limits = rejection_limits(known, models, text, lang)
    return models


def identify(docs: DataFrame, models: LanguageModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0.  A rejected text
    keeps the likeliest language.  Ties go to the first language by name.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(columns: dict[str, list]) -> dict[str, list]:
        found = models.predict(columns["text"])
        return {"key": columns["key"]} | {n: [f[i] for f in found] for i, n in enumerate(("lang_pred", "score", "rejected"))}

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return map_batches(rows, run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them (by checksum of the id)."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
