"""Document fingerprints from what follows common words.

Articles, prepositions and the like are spread evenly over running text and rare in
menus and lists.  Each such anchor, with the next content words, is a spot; the set of a
text's spots is its fingerprint.  Edits change the spots next to them and no others, so
the Jaccard likeness of two sets tells how much text is shared.  The first words of a text
are anchors too, which gives short texts enough spots.  Where no common word is near, as in
lists and in other languages, words chosen by hash are anchors, so that spots cover every text.

Near pairs are found among sets of like length only: the sizes of two sets bound their
likeness.  All of it is made of DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import shared_root
from .texts import table

#: Common words of English, German, French and Spanish.
ANCHORS = tuple("""
a an and are as at be but by for from in is it of on or that the this to was with
aus das dem den der des die ein eine er es für ist mit nicht sich sie und von zu
au aux avec dans des du elle en est et il la le les ne par pas pour que qui sur un une
al con como del el ella los las lo más no para por se su sus una y
""".split())
#: Content words in a spot, and how many words ahead they are looked for.
CHAIN, AHEAD = 2, 7
FIRST_WORDS = 8
#: Far from common words, one word in so many is an anchor.
CHOSEN = 4


def spots(text: Column) -> Column:
    """Sorted distinct 32-bit hashes of a text's spots; a text without words has one, its own hash."""
    anchor = lambda word: word.isin(*ANCHORS)

    def all_spots(words: Column) -> Column:
        # the choice looks at the next word too, so that few different words still give some anchors
        chosen = lambda i: (F.pmod(F.hash(F.get(words, i - 1), F.get(words, i)), F.lit(CHOSEN)) == 0) & ~F.exists(
            F.slice(words, F.greatest(i - AHEAD, F.lit(1)), F.lit(2 * AHEAD + 1)), anchor)
        starts = F.filter(F.sequence(F.lit(1), F.size(words)),
                          lambda i: (i <= FIRST_WORDS) | anchor(F.get(words, i - 1)) | chosen(i))
        return F.transform(starts, lambda i: F.hash(F.get(words, i - 1), F.slice(
            F.filter(F.slice(words, i + 1, AHEAD), lambda w: ~anchor(w)), 1, CHAIN)))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # a one-element array names the list of words, so that it is made once
    found = F.flatten(F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, all_spots(w)).otherwise(F.array(F.hash(text)))))
    return F.array_sort(F.array_distinct(found))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of spots, 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def written(found: Column) -> Column:
    """A set of spots as text: hexadecimal numbers parted by spaces."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))), " ")


def near_pairs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 80) -> DataFrame:
    """Pairs (a, b) of fingerprints whose likeness is ``least`` percent or more, with ``likeness``.

    Each fingerprint is named by the smallest key that has it, so copies cost one row.  Sets meet
    if they share one of their first spots (enough of them that no pair is missed) and lie in the same or
    neighbouring partition of set lengths; only then are they compared.
    """
    share = least / 100
    signed = (docs.select(F.col(key).alias("doc"), spots(F.coalesce(text, F.lit(""))).alias("spots"))
              .groupBy("spots").agg(F.min("doc").alias("doc")).withColumn("n", F.size("spots")))
    # lengths in one partition differ by less than the factor that a likeness allows
    part = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / share)) + 1e-9).cast("int")
    first = F.slice("spots", F.lit(1), F.col("n") - F.ceil(F.col("n") * least / 100).cast("int") + 1)
    shared_root(docs.sparkSession)
    held = signed.withColumn("part", part).select("doc", "n", "spots", "part", F.explode(first).alias("spot")).checkpoint()
    other = held.select(*(F.col(c).alias(f"{c}_b") for c in held.columns[:3]), "spot",
                        F.explode(F.array(F.col("part") - 1, F.col("part"), F.col("part") + 1)).alias("part"))
    met = held.join(other, ["spot", "part"]).where("doc < doc_b").where(
        (100 * F.least("n", "n_b") >= least * F.greatest("n", "n_b"))).dropDuplicates(["doc", "doc_b"])
    return (met.select(F.col("doc").alias("a"), F.col("doc_b").alias("b"), likeness(F.col("spots"), F.col("spots_b")).alias("likeness"))
            .where(F.col("likeness") >= share))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row of ``docs`` with ``next_<column>`` of the row with the next key; the last gets the first's.

    Rows are dealt out by ranges of keys and ordered within a range.  The first row of a
    range is also put at the end of the one before, where it is the last row's neighbour.
    """
    spark = docs.sparkSession
    ranges = min(1000, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    place = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda c: c <= F.coalesce(key, F.lit(-(1 << 63))))) if cuts else F.lit(0)
    placed = docs.withColumn("__range", place).withColumn("__extra", F.lit(False))
    firsts = sorted((r["__range"], r["first"]) for r in placed.groupBy("__range").agg(F.min(key).alias("first")).collect())
    if not firsts:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    # where the first row of each range goes; the very first goes behind the very last
    before = F.create_map(*(F.lit(x) for (_, k), (r, _) in zip(firsts, [firsts[-1], *firsts]) if k is not None for x in (k, r)))
    extra = docs.where(F.col(key).isin([k for _, k in firsts])).withColumns(
        {"__range": before[F.col(key)], "__extra": F.lit(True)}).dropDuplicates([key])
    order = Window.partitionBy("__range").orderBy("__extra", key)
    return (placed.union(extra).withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("NOT __extra").drop("__range", "__extra"))


def compare_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, and their likenesses.

    The edited copy ends in the start of the next document (by key) instead of its own last quarter.
    Null texts count as empty.  Keys are whole numbers; of rows with the same key any may come first.
    """
    own = docs.select(F.col(key).alias("doc"), F.coalesce(text, F.lit("")).alias("text")).withColumn("spots", spots(F.col("text")))
    n = F.char_length("text")
    cut = F.floor(n / 4).cast("int")
    edited = with_next(own, "doc", ["text", "spots"]).withColumn("n_chars", n.cast("bigint")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut)))
    return edited.withColumn("edited_spots", spots(F.col("edited"))).select(
        F.col("doc").alias(key), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("spots")).alias("fingerprint"), written(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried on edited copies and on neighbours."""
    return compare_edits(table(spark, data_dir, "documents"))
