"""Quality rules whose thresholds follow each language and source.

A fixed cutoff ("at most a tenth of symbols") suits one source and ruins
another.  Here every (language, source) pair keeps one mergeable quantile
sketch per measure.  A document is unusual if a measure lies far beyond the
middle of its own pair.  Pairs with few documents take the merged sketch of
their language.  Where most of a source is junk, its own middle is junk too, so no
threshold may lie far above those of the language's other sources.  The thresholds
are joined back to the measures, and a document stays if it breaks no base rule and
no threshold.

Base rules: fewer than 20 words, or over 30% of the words inside 8-word passages
that the text repeats.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import shared_root
from .texts import map_batches, table

WINDOW = 8
MIN_WORDS = 20
#: Documents that a (language, source) pair needs for thresholds of its own.
OWN_SKETCH = 200
#: A threshold lies this many interquartile ranges above the upper quartile.
REACH = 3.0
#: A threshold is at most this multiple of the middle one among the language's other sources.
BEYOND_OTHERS = 2.0
#: Measures (share of words or letters; more is worse) and the least interquartile range to
#: assume: a measure that is 0 in most texts has none, yet one odd sign is no fault.
MEASURES = {"symbol_share": 0.05, "upper_share": 0.1, "repeat_share": 0.1, "dup_line_share": 0.15,
            "stutter_share": 0.05}

_SPACES = [9, 10, 11, 12, 13, 32]
_SYMBOLS = [ord(c) for c in "#*$%&|<>"]


def _repeated(words: list[bytes]) -> int:
    """Words inside windows of 8 words that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    rolled.sort()
    if not (rolled[1:] == rolled[:-1]).any():
        return 0
    # equal hashes: compare the windows themselves, by doubling exact ranks of 1, 2, 4 and 8 words
    place = {w: i for i, w in enumerate(set(words))}
    ranks = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
    for step in (1, 2, 4):
        _, ranks = np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """Words, characters in words, symbols, repeated lines, words in repeated passages, capitals, repeated neighbours."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()] if b"\n" in raw else ()
    return (len(words), int(len(raw) - counts[128:192].sum() - counts[_SPACES].sum()),
            int(counts[_SYMBOLS].sum()), len(lines) - len(set(lines)), _repeated(words),
            int(counts[65:91].sum()), sum(map(eq, words, words[1:])))


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang and source of every row with the measures of its whole text (null: no words)."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stutters")

    def run(columns: dict[str, list]) -> dict[str, list]:
        found = list(zip(*map(measure, columns["text"])))
        return {k: columns[k] for k in ("key", "lang", "source")} | dict(zip(names, found))

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"),
                       docs["lang"].cast("string").alias("lang"), docs["source"].cast("string").alias("source"))
    return map_batches(rows, run, f"key {kind}, lang string, source string, "
                       + ", ".join(f"{n} bigint" for n in names)).withColumnRenamed("key", key)


def _shares() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"symbol_share": F.col("n_symbols") / words, "upper_share": F.col("n_upper") / chars,
            "repeat_share": F.col("n_repeat_words") / words, "dup_line_share": F.col("n_dup_lines") * 8 / words,
            "stutter_share": F.col("n_stutters") / words}


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the largest usual value of each measure.

    Each pair's sketches are built where its rows lie and merged; a pair holding a
    third of all rows costs one small sketch per task.
    """
    pairs = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(m) for m, s in _shares().items()))
    langs = pairs.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    joined = pairs.alias("p").join(langs.alias("l"), F.col("p.lang").eqNullSafe(F.col("l.lang")))

    def limit(name: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= OWN_SKETCH, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + REACH * F.greatest(high - low, F.lit(least))).alias(f"max_{name}")

    own = joined.select("p.lang", "p.source", *(limit(m, least) for m, least in MEASURES.items())).checkpoint()

    def all_sorted(prefix: str) -> list[Column]:
        return [F.sort_array(F.collect_list(f"max_{m}")).alias(f"{prefix}_{m}") for m in MEASURES]

    def bounded(name: str) -> Column:
        """The own threshold, bounded by the other sources' or, if there are none, by all languages'."""
        value = F.col(f"max_{name}")
        among = F.when(F.size(f"near_{name}") > 1, F.col(f"near_{name}")).otherwise(F.col(f"any_{name}"))
        middle = F.floor(F.size(among) / 2 - 1).cast("int")  # of the others; one further if the own value lies before it
        others = F.get(among, F.when(value <= F.get(among, middle), middle + 1).otherwise(middle))
        return F.least(value, BEYOND_OTHERS * others).alias(f"max_{name}")

    near = own.groupBy("lang").agg(*all_sorted("near"))
    return (own.alias("o").join(near.alias("n"), F.col("o.lang").eqNullSafe(F.col("n.lang")))
            .crossJoin(F.broadcast(own.agg(*all_sorted("any"))))
            .select("o.lang", "o.source", *(bounded(m) for m in MEASURES)))


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, base rules and verdict for every row of ``docs``.

    Needs the columns lang and source; null is a value of its own there.  A null
    or empty text has no words and fails the base rules.  Repeated rows stay and
    get equal verdicts; an empty table gives an empty result; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    measured = measures(docs, key, text).checkpoint()
    limits = thresholds(measured)
    joined = measured.alias("d").join(limits.alias("t"), F.col("d.lang").eqNullSafe(F.col("t.lang"))
                                      & F.col("d.source").eqNullSafe(F.col("t.source")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for name, share in _shares().items():
        usual = usual & (share <= F.col(f"max_{name}"))
    return joined.select(F.col(f"d.{key}"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", failed.alias("base_failed"), (~failed & usual).alias("kept"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return apply_rules(table(spark, data_dir, "documents"))
