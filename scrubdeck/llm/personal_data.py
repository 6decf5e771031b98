"""Personal data in texts: exact patterns, and boosted trees for what they miss.

Four kinds have exact base patterns: email addresses, IP addresses, payment card numbers and
international phone numbers.  People also write them in other ways: ``jo at site dot
org``, ``(020) 555 0199``, card digits parted by dots.  High-recall generators
propose every stretch that might be one; the stretches may overlap.  Boosted trees score
each from its format and its context, and a threshold per kind, set on examples
held back from the fit, selects what to redact.

The trees learn from the corpus itself: base finds, rewritten in other
common formats, are the positive examples; stretches that no base pattern accepts, and
numbers written as dates, amounts, versions or codes, are the negative ones.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import BoostedTrees
from .texts import map_batches, map_column, table

KINDS = ("email", "ip", "card", "phone")
#: Texts with a digit or an at sign, of all texts with one, that the trees learn from.
TRAINING_TEXTS = 4000
#: Least share of right redactions, on examples held back, that a threshold must give.
PRECISION = 0.99

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A run of digits is tried from its start only: if that fails, so does the rest of the run.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"@[A-Za-z0-9]|[0-9]{3}")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def base_spans(text: str) -> list[Span]:
    """Finds of the exact patterns by kind and start, as (kind, start, end)."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGIT.findall(m[0])) if kind != "ip" else ""
            if (_octets(m[0]) if kind == "ip" else 9 <= len(digits) <= 15 if kind == "phone"
                    else 13 <= len(digits) <= 19 and luhn(digits)):
                found.append((kind, *m.span()))
    return found


_AT = r"(?:@|[\[({]\s?at\s?[\])}]|\s@\s|\sat\s)"
_DOT = r"(?:\.|\s?[\[({]\s?dot\s?[\])}]\s?|\sdot\s)"
#: Every sign that ``_AT`` accepts holds one of these; what may stand between it and the name.
_AT_SIGN = re.compile(r"[@aA](?:(?<=@)|[tT](?<=[\s\[({]..)(?=[\s\])}]))")
_GAP = re.compile(r"[\s\[({]")
_NAME = re.compile(r"[\w.%+-]")
_ADDRESS = re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}\s?{_AT}\s?[\w-]{{1,64}}(?:{_DOT}[\w-]{{1,64}}){{1,4}}", re.I)
_NUMBER = re.compile(r"\(?\+?(?<![0-9A-Za-z])[0-9](?:[\x20()./\xa0-]{0,2}[0-9]){6,30}(?![0-9A-Za-z])")
GENERATORS = {
    "ip": [re.compile(r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\s?[.,]\s?|\s?\[\.\]\s?)[0-9]{1,3}(?:(?:\s?[.,]\s?|\s?\[\.\]\s?)[0-9]{1,3}){2}(?![0-9A-Za-z])")],
    "card": [_NUMBER],
    "phone": [_NUMBER, re.compile(r"(?<![0-9A-Za-z])\(?[0-9]{2,4}\)?[\x20./-][0-9]{3,4}[\x20./-]?[0-9]{3,4}(?![0-9A-Za-z])")],
}
#: Words before a stretch that speak for or against its kind.
CUES = {
    "email": re.compile(r"mail|contact|write|reach|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login|adresse", re.I),
    "card": re.compile(r"card|visa|master|credit|karte|carte|tarjeta|paid", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobile|cell|sms|whats|anruf|llam|appel", re.I),
}
_AGAINST = re.compile(r"version|licen|token|key|order|isbn|id\b|no\.|nr|number|total|date|page|\$|€|£|#", re.I)


def _addresses(text: str) -> list[Span]:
    """All matches of ``_ADDRESS``, which is tried only where an at sign in any form follows a name."""
    found, done = [], 0
    for sign in _AT_SIGN.finditer(text):
        start = sign.start()
        for part, longest in ((_GAP, 3), (_NAME, 64)):
            least = max(done, start - longest)
            while start > least and part.match(text, start - 1):
                start -= 1
        if m := _ADDRESS.match(text, start):
            done = m.end()
            found.append(("email", start, done))
    return found


def candidates(text: str) -> list[Span]:
    """Every stretch that might be personal data; stretches may overlap."""
    found = set(_addresses(text))
    if _DIGIT.search(text):
        for kind, patterns in GENERATORS.items():
            for pattern in patterns:
                found.update((kind, *m.span()) for m in pattern.finditer(text))
    return sorted(found)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a stretch; the base patterns' verdict is not among them."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - 30):start]
    digits = "".join(_DIGIT.findall(own))
    groups = [len(g) for g in re.findall(r"[0-9]+", own)]
    return [KINDS.index(kind), len(own), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
            groups[-1] if groups else 0, float(13 <= len(digits) <= 19 and luhn(digits)),
            float("+" in own[:2]), float("(" in own), own.count("."), own.count("-"), own.count("/"), own.count(" "),
            max((int(g[-9:]) for g in re.findall(r"[0-9]+", own)), default=0) if kind == "ip" else 0,
            float("@" in own), len(re.findall(r"\bat\b|\bdot\b", own, re.I)),
            float(bool(re.search(r"[\[({]", own))), float(bool(CUES[kind].search(before))),
            float(bool(_AGAINST.search(before))), float(before[-1:] in "\"'=:/_-" and before != ""),
            float(text[end:end + 1] in "\"'=/_-" and end < len(text)),
            float(len(own) >= 4 and own[:1] == "(")]


def _rewritten(kind: str, own: str, rng: random.Random) -> str:
    """A find written in another common way."""
    digits = "".join(_DIGIT.findall(own))
    if kind == "email":
        name, _, domain = own.partition("@")
        at, dot = rng.choice([(" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] "), ("(at)", "."), (" @ ", ".")])
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return own.replace(".", rng.choice([" . ", "[.]", "."]))
    if kind == "card":
        return rng.choice([".", "-", " ", "/"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return rng.choice(["({}) {}-{}", "({}) {} {}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(local[:3], local[3:6], local[6:])


def _ordinary(rng: random.Random) -> str:
    """A number that is no personal data: a date, an amount, a version, a code."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    return rng.choice([f"20{n(2)}-0{rng.randint(1, 9)}-1{n(1)}", f"1{n(1)}.0{rng.randint(1, 9)}.20{n(2)}", f"{n(3)}.{n(3)}.{n(3)}",
                       f"{n(2)}.{n(1)}.{n(3)}.{n(4)}", n(rng.randint(7, 12)), f"{n(4)}-{n(4)}", f"978-{n(1)}-{n(4)}-{n(4)}-{n(1)}",
                       f"{n(5)} {n(5)}", f"20{n(2)}/1{n(1)}/{n(2)} 1{n(1)}", f"{n(3)} {n(3)} {n(3)} {n(3)} {n(3)} {n(3)} {n(3)}",
                       f"{n(3)}.{n(3)}.9{n(2)}.{n(3)}", f"{n(16)}", f"{n(4)} {n(4)} {n(4)} {n(4)}"])


class _Stretches:
    """Parts of a text that are taken, apart from each other and in order."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s, e) for _, s, e in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Take a part unless it touches a taken one."""
        at = bisect_right(self.starts, start)
        if (at and self.ends[at - 1] > start) or (at < len(self.starts) and self.starts[at] < end):
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


@dataclass
class Detector:
    """Base patterns plus fitted trees; without a fit, the base patterns alone."""

    trees: BoostedTrees | None = None
    limits: tuple[float, ...] = (np.inf,) * len(KINDS)

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text the base finds and the finds that the trees add.

        Of overlapping stretches the likeliest stays; none touches a base find.
        """
        base = [base_spans(t) for t in texts]
        added: list[list[Span]] = [[] for _ in texts]
        proposed = [(i, c) for i, t in enumerate(texts) for c in candidates(t)] if self.trees else []
        if proposed:
            scores = self.trees.predict(np.array([features(texts[i], c) for i, c in proposed], float))
            taken = [_Stretches(found) for found in base]
            for k in np.argsort(-scores, kind="stable"):
                i, (kind, start, end) = proposed[k]
                if scores[k] >= self.limits[KINDS.index(kind)] and taken[i].take(start, end):
                    added[i].append((kind, start, end))
        return list(zip(base, added))


def fit(texts: list[str], seed: int = 7) -> Detector:
    """Learn trees and thresholds from texts; too few finds give the base patterns alone."""
    rng, rows, truth = random.Random(seed), [], []

    def learn(text: str, where: tuple[int, int], kind: str | None) -> None:
        """Candidates that meet ``where`` are examples: right if of ``kind`` and nearly as long."""
        for c in candidates(text):
            if c[1] < where[1] and c[2] > where[0]:
                alike = (min(c[2], where[1]) - max(c[1], where[0])) / (max(c[2], where[1]) - min(c[1], where[0]))
                rows.append(features(text, c))
                truth.append(float(c[0] == kind and alike > 0.8))

    for text in texts:
        found = base_spans(text)
        for kind, start, end in found:
            left, right = text[max(0, start - 60):start], text[end:end + 40]
            for own in (text[start:end], _rewritten(kind, text[start:end], rng), _rewritten(kind, text[start:end], rng)):
                cue = rng.choice(["", "", "mail ", "tel ", "card ", "ip "])
                learn(left + cue + own + right, (len(left + cue), len(left + cue + own)), kind)
            for _ in range(4):
                own = _ordinary(rng)
                learn(left + own + right, (len(left), len(left + own)), None)
        for _, start, end in candidates(text):
            if all(end <= s or start >= e for _, s, e in found):
                left = text[max(0, start - 60):start]
                learn(left + text[start:end + 40], (len(left), len(left) + end - start), None)
    x, y = np.array(rows, float), np.array(truth)
    held = np.arange(len(y)) % 4 == 0
    if y.sum() < 50 or len(y) - y.sum() < 50:
        return Detector()
    trees = BoostedTrees().fit(x[~held], y[~held])
    score, limits = trees.predict(x[held]), []
    for k in range(len(KINDS)):
        own = x[held][:, 0] == k
        order = np.argsort(-score[own])
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= PRECISION)
        limits.append(max(float(score[own][order][good[-1]]), 2.0) if len(good) else np.inf)
    return Detector(trees, tuple(limits))


def surroundings(text: str | None) -> str:
    """The stretches of ``text`` around digits and at signs, one to a line."""
    parts, done = [], 0
    while sign := _SIGN.search(text or "", done):
        parts.append(text[max(done, sign.start() - 60):sign.end() + 120])
        done = sign.end() + 120
    return "\n".join(parts)


def fit_on(docs: DataFrame, text: str = "text", at_most: int = TRAINING_TEXTS) -> Detector:
    """Fit on the ``at_most`` texts with digits or an at sign whose checksums come first.

    Only the surroundings of those characters reach the driver.
    """
    found = map_batches(docs.select(F.col(text).alias("text")), lambda c: {"text": [surroundings(t) for t in c["text"]]},
                        "text string")
    sample = found.where("text <> ''").distinct().orderBy(F.xxhash64("text"), "text").limit(at_most)
    return fit([r.text for r in sample.toLocalIterator()])


def find(docs: DataFrame, detector: Detector, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All personal data of every row: ``key``, ``base`` and ``added``, each an array of (kind, start, end).

    Offsets count code points; ends are exclusive.  Null and empty texts have
    none.  Repeated rows stay; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"

    def run(columns: dict[str, list]) -> dict[str, list]:
        found = detector.spans([t or "" for t in columns["text"]])
        named = [[[{"kind": k, "start": s, "end": e} for k, s, e in part] for part in pair] for pair in found]
        return {"key": columns["key"], "base": [b for b, _ in named], "added": [a for _, a in named]}

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return map_batches(rows, run, f"key {kind}, base {spans}, added {spans}").withColumnRenamed("key", key)


def redact(docs: DataFrame, detector: Detector, text: str = "text") -> DataFrame:
    """``docs`` with every find in ``text`` replaced by its kind in angle brackets; null stays null."""
    def replaced(texts: list[str | None]) -> list[str | None]:
        out = []
        for value, (base, added) in zip(texts, detector.spans([t or "" for t in texts])):
            parts, done = [], 0
            for kind, start, end in sorted(base + added, key=lambda s: (s[1], -s[2])):
                if end > done:  # of overlapping finds the first gives its kind; all are covered
                    parts += [value[done:start], f"<{kind}>"] if start >= done else []
                    done = end
            out.append(value and "".join(parts) + value[done:])
        return out

    return map_column(docs, text, replaced)


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the count of base finds by kind, a digest of them, and all finds as text."""
    docs = table(spark, data_dir, "documents")
    found = find(docs, fit_on(docs))

    def of(kind: str, spans: Column) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    def listed(spans: Column) -> Column:
        """kind:start:end by kind in the order of KINDS, then start, joined by commas."""
        ordered = F.flatten(F.array(*(F.array_sort(of(kind, spans)) for kind in KINDS)))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = (F.size(of(kind, F.col("base"))).cast("bigint").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"))
