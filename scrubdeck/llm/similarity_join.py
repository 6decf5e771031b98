"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link if at least four fifths of their joint 5-word shingles are
shared.  Comparing all pairs is out of the question, so documents meet through
*prefixes*: with all shingles in one order, rarest first, two linked documents
share at least one shingle among the first fifth of each.  A prefix longer by
one shingle must share two, and so on.  Each document chooses how many from the
estimated number of candidates: where the prefix holds common shingles, a
longer one that asks for more matches is cheaper than verifying all who share one.

Steps: count shingles in a fixed number of counters (for the order and the costs);
merge equal sets; let prefixes meet; verify on whole sets; connect the links.

A large group of near copies would make all its pairs meet.  Therefore each shared
shingle first proposes one hub, the document with the fewest shingles of its own;
members verified against the same hub are connected already and never meet
again.  All remaining pairs are then examined, so no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import shared_root
from .components import components
from .shingles import shingle_sets
from .texts import map_batches, table

#: Counters for the frequency of shingles; the driver and each task hold them all.
COUNTERS = 1 << 18
#: A prefix may ask for at most so many shared shingles.
MOST_MATCHES = 5
#: Cost of verifying a candidate, in units of finding one shared shingle.
VERIFY_COST = 8.0
#: Up to so many keys (16 MB) of candidates are sent to all tasks; beyond, texts and keys are shuffled.
BROADCAST_KEYS = 2_000_000
#: Least length of the sketches that rule pairs out.
PARITY_BITS = 2048


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % COUNTERS


def shingle_counts(docs: DataFrame, text: str) -> np.ndarray:
    """In how many documents the shingles of each counter occur, over all documents; 0 for rare ones."""
    def run(columns: dict[str, list]) -> dict[str, list]:
        counts = np.bincount(_slot(np.concatenate(shingle_sets(columns["text"]))), minlength=COUNTERS)
        slots = np.flatnonzero(counts)
        return {"slot": slots, "n": counts[slots]}

    found = (map_batches(docs.select(F.col(text).alias("text")), run, "slot int, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(COUNTERS, np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    # what chance alone puts into a counter says nothing: such shingles are equally rare
    usual = np.median(out)
    return np.where(out <= usual + 5 * np.sqrt(usual) + 3, 0, out - int(usual))


def prefix(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles (sorted) through which a document meets others, rarest first, and the matches it asks for."""
    n = len(shingles)
    if not n:
        return shingles, 1
    rare = n - (4 * n + 4) // 5 + 1
    longest = min(n, rare + MOST_MATCHES - 1)
    common = counts[_slot(shingles)]
    first = np.argsort(common, kind="stable")[:longest]
    met = np.cumsum(common[first])[rare - 1:]
    asked = np.arange(1, len(met) + 1)
    matches = int(asked[np.argmin(met + VERIFY_COST * met / asked)])
    return shingles[first[:rare + matches - 1]], matches


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each class of shingles, whether the set has an odd number of them.

    There are two to four classes to a shingle, PARITY_BITS at least: always a power of two, so
    that the two halves of a long sketch, laid over each other, are the sketch of half the length.
    """
    classes = max(PARITY_BITS, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differing(a: str, b: str) -> Column:
    """In how many classes two sketches differ; the longer one is folded to the other's length."""
    def folded(one: str, other: str) -> Column:
        half = (F.size(one) / 2).cast("int")
        return F.when(F.size(one) > F.size(other), F.zip_with(
            F.slice(one, F.lit(1), half), F.slice(one, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(one))

    differ = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0)))


def _sketched(docs: DataFrame, key: str, text: str, counts: np.ndarray) -> DataFrame:
    """Per row the size and digest of its shingle set, its prefix and the matches it asks for."""
    def run(columns: dict[str, list]) -> dict[str, list]:
        sets = shingle_sets(columns["text"])
        found = [prefix(s, counts) for s in sets]
        return {"doc": columns["doc"], "n": [len(s) for s in sets],
                "parity": [parities(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "tokens": [p.view(np.int64) for p, _ in found], "asked": [m for _, m in found]}

    return map_batches(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), run,
                       "doc bigint, n bigint, parity array<bigint>, digest binary, tokens array<bigint>, asked int")


def _meetings(sets: DataFrame) -> DataFrame:
    """Shared prefix shingles: token, doc, n, asked, ``own`` and ``alone``.

    ``own`` counts the document's earlier shingles that no other prefix holds, ``alone``
    those before its last shared one.  No partner has them, which bounds the overlap and
    so the size of a partner.  A shingle whose partners are all larger is dropped.
    """
    tokens = sets.select("doc", F.posexplode("tokens").alias("place", "token"))
    shared = (tokens.withColumn("holders", F.count("*").over(Window.partitionBy("token")))
              .where("holders > 1").drop("holders"))
    of_doc = Window.partitionBy("doc")
    kept = (shared.join(sets.select("doc", "n", "asked"), "doc")
            .withColumn("own", F.col("place") - F.row_number().over(of_doc.orderBy("place")) + 1)
            .withColumn("alone", F.max("own").over(of_doc)).drop("place").where("5 * (n - own) >= 4 * n").checkpoint())
    least = (kept.groupBy("token").agg(F.min("n").alias("least"), F.count("*").alias("holders"))
             .where("holders > 1").drop("holders"))
    return kept.join(least, "token").where("4 * (n + least) <= 9 * (n - own)").drop("least")


def _paired(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
    """Pairs (a, b) of holders of the same shingle whose sizes, and what each has alone, allow a link."""
    n_a, n_b = F.col("x.n"), F.col("y.n")
    met = left.alias("x").join(right.alias("y"), (F.col("x.token") == F.col("y.token")) & (5 * n_a >= 4 * n_b)
                               & (5 * n_b >= 4 * n_a) & F.expr(condition)
                               & F.expr("9 * least(x.n - x.own, y.n - y.own) >= 4 * (x.n + y.n)"))
    return (met.groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("x.asked", "y.asked")).alias("asked")))


def _verified(pairs: DataFrame, found: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a, b) that link, compared on the whole sets of their documents.

    Each class of shingles whose parity differs holds a shingle that only one of the two has.
    Counting them rules most pairs out before any set is sent.
    """
    def run(columns: dict[str, list]) -> dict[str, list]:
        return {"doc": columns["doc"], "shingles": [s.view(np.int64) for s in shingle_sets(columns["text"])]}

    side = lambda name: found.select(F.col("doc").alias(name), F.col("n").alias(f"n_{name}"), F.col("parity").alias(f"odd_{name}"))
    pairs = (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
             .where(9 * _differing("odd_a", "odd_b") <= F.col("n_a") + F.col("n_b")).select("a", "b").checkpoint())
    members = pairs.select(F.explode(F.array("a", "b")).alias(key)).distinct().checkpoint()
    if members.count() <= BROADCAST_KEYS:
        members = F.broadcast(members)
    sets = map_batches(docs.join(members, key, "left_semi").select(F.col(key).alias("doc"), F.col(text).alias("text")), run,
                       "doc bigint, shingles array<bigint>").checkpoint()
    one = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(one, "a").join(two, "b")
            .where(100 * both >= 80 * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable through links, the own one
    included.  Keys are whole numbers.  A text with fewer than five words has one shingle,
    all its words; null and empty texts have none and link with nothing, and
    so does a row with a null key.  Repeated rows stay, in one component.
    """
    shared_root(docs.sparkSession)
    found = _sketched(docs, key, text, shingle_counts(docs, text)).checkpoint()
    same = (found.where("n > 0").groupBy("digest")
            .agg(F.min("doc").alias("doc"), F.first("n").alias("n"), F.first("asked").alias("asked"),
                 F.first("tokens").alias("tokens")).where("doc IS NOT NULL"))
    met = _meetings(same).checkpoint()

    # each shingle's hub: of the documents that hold it, the one with the least of its own
    hubs = (met.groupBy("token").agg(F.min(F.struct("alone", "doc", "n", "own", "asked")).alias("hub"))
            .select("token", "hub.*"))
    starred = _paired(met, hubs, "x.doc <> y.doc")
    stars = _verified(starred, found, docs, key, text).checkpoint()
    groups = components(stars).toDF("doc", "grouped")

    labelled = (met.join(groups, "doc", "left").withColumn("grouped", F.coalesce("grouped", "doc")))
    mixed = labelled.groupBy("token").agg(F.min("grouped").alias("low"), F.max("grouped").alias("high"))
    open_ = labelled.join(mixed.where("low < high").select("token"), "token").checkpoint()
    pairs = _paired(open_, open_, "x.doc < y.doc AND x.grouped <> y.grouped").where("shared >= asked")
    linked = components(stars.union(_verified(pairs, found, docs, key, text))).toDF("doc", "component")

    members = (same.select("digest", "doc").join(linked, "doc", "left")
               .select("digest", F.coalesce("component", "doc").alias("component")))
    return (found.join(members, "digest", "left")
            .select(F.col("doc").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("doc").isNotNull() & (F.col("n") > 0), F.col("component"))
                    .otherwise(F.col("doc")).alias("component_id")))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key.

    Rows that share a key are one document, and any one of them stays.  Rows with a null
    key link with nothing, so all of them stay.
    """
    first = (near_duplicates(docs, key, text).groupBy(key)
             .agg(F.count("*").alias("rows"), F.max(F.col(key) == F.col("component_id")).alias("first"))
             .where("first").checkpoint())
    repeated = first.where("rows > 1").select(key)
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    return (docs.join(first.where("rows = 1"), key, "left_semi")
            .union(docs.join(repeated, key, "left_semi").dropDuplicates([key]))
            .union(docs.where(F.col(key).isNull())))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
