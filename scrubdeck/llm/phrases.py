"""Phrases whose words keep together: collocations, from sorted streams of counts.

A phrase is worth listing if it occurs more often than its parts lead one to expect.  That takes the
counts of the phrase, of what is left and right of each cut, and of its extensions.
All come from one stream of word runs, held in order:

1. each place in a text gives the run of ``longest`` words that starts there (shorter at the end of a piece).
   A task sorts its runs and adds up equal ones, and each run goes to the partition that holds its range of the order;
2. partitions are sorted.  All runs that begin with the same phrase now lie together, whatever its
   length, so one pass over the stream yields the counts of phrases of every length, and keeps the frequent ones;
3. those, in the order of the phrases and in the order of what follows each cut, are merged in
   step with the stream of counts (Spark's sort-merge join), which gives the left and right counts.  In the same way
   each phrase meets the greatest count among its extensions by one word.

A frequent phrase has frequent parts, so no count that is needed is lost in step 2.  A word that begins a
third of all runs spreads over many partitions, since ranges may end within its runs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import fresh_folder
from .texts import _slices, table

#: Word runs that a task sorts at a time.
SORTED_RUNS = 1_000_000
#: Documents whose runs tell how to divide the order among partitions.  This changes no result.
SAMPLED_DOCS = 4_000
#: A group's best rows are found among the best of so many parts, then of fewer.
PARTS = (1024, 32)


def _runs(texts: pa.Array, groups: pa.Array, longest: int) -> pa.Array:
    """The run that starts at each word, as ``group\\nword word ...``; words beyond the end of a piece are empty."""
    pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n-\r]+")
    words = pc.split_pattern_regex(pieces.flatten(), "[ \t]+")
    owner = np.repeat(pc.list_parent_indices(pieces).to_numpy(), pc.list_value_length(words).to_numpy())
    piece, words = pc.list_parent_indices(words), words.flatten()
    real = pc.not_equal(words, "")
    piece, words, owner = piece.filter(real).to_numpy(), words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    padded = pa.concat_arrays([words, pa.array([""], words.type)])
    columns = [pc.binary_join_element_wise(groups.take(pa.array(owner)), words, "\n")]
    for k in range(1, longest):
        same = np.zeros(len(words), bool)
        same[:-k] = piece[k:] == piece[:-k]
        columns.append(padded.take(pa.array(np.where(same, np.arange(len(words)) + k, len(words)))))
    return pc.binary_join_element_wise(*columns, " ") if longest > 1 else columns[0]


def _sorted_counts(runs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct ``runs`` in order, and how often each occurs."""
    runs = runs.take(pc.sort_indices(runs))
    first = np.append(0, np.flatnonzero(pc.not_equal(runs[1:], runs[:-1]).to_numpy(zero_copy_only=False)) + 1)
    return runs.take(pa.array(first)), np.diff(np.append(first, len(runs)))


def _borders(docs: DataFrame, longest: int, ranges: int) -> list[str]:
    """Runs that divide the order into about equal ``ranges``, from a sample of documents."""
    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                runs = _runs(part.column(0), part.column(1), longest)
                yield pa.RecordBatch.from_arrays([runs[::37]], ["run"])

    share = min(1.0, SAMPLED_DOCS / max(1, docs.count()))
    found = sorted(r[0] for r in docs.sample(share, 11).mapInArrow(some, "run string").collect())
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)}) if found else []


def phrase_counts(docs: DataFrame, text: str, group: Column, longest: int, least: int) -> DataFrame:
    """Counts of all phrases of up to ``longest`` words that occur ``least`` times or more in their group.

    Returns ``group``, ``phrase`` (joined by spaces), ``words`` (its length) and ``n``; a row of
    length 0 holds the number of words of the group.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(text).alias("text"), F.url_encode(group).alias("group"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = _borders(narrow, longest, ranges)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            runs, n = _sorted_counts(pa.concat_arrays(held))
            ends = [bisect_left(range(len(runs)), b, key=lambda i: runs[i].as_py()) for b in borders]
            place = np.searchsorted(ends, np.arange(len(runs)), "right")
            out = pa.RecordBatch.from_arrays([runs, pa.array(n), pa.array(place, pa.int32())], ["run", "n", "place"])
            for at in range(0, len(runs), 50_000):
                yield out.slice(at, 50_000)

        for batch in batches:
            for part in _slices(batch):
                runs = _runs(part.column(0), part.column(1), longest)
                held, size = held + [runs] * (len(runs) > 0), size + len(runs)
                if size > SORTED_RUNS:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.arange(batch.num_rows)
            n, words = batch.column(1).to_numpy(), pc.split_pattern(batch.column(0), " ").flatten()
            columns = [words.take(pa.array(rows * longest + k)) for k in range(longest)]
            total, new = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
            of_group = pc.list_element(pc.split_pattern(columns[0], "\n"), 0)
            total[1:] = pc.not_equal(of_group[1:], of_group[:-1]).to_numpy(zero_copy_only=False)
            total[0] = new[0] = True
            starts = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pc.binary_join_element_wise(of_group.take(pa.array(starts)), "", "\n"), pa.array(np.zeros(len(starts), np.int32)),
                 pa.array(np.add.reduceat(n, starts))], ["phrase", "words", "n"])
            for k, column in enumerate(columns):
                new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(n, starts)
                keep = sums >= least
                keep[[0, -1]] = True  # these may go on in the neighbouring batches
                at = pa.array(starts[keep])
                whole = pc.not_equal(column.take(at), "")
                phrase = pc.binary_join_element_wise(*[c.take(at) for c in columns[:k + 1]], " ") if k else column.take(at)
                phrase = phrase.filter(whole)
                yield pa.RecordBatch.from_arrays(
                    [phrase, pa.array(np.full(len(phrase), k + 1, np.int32)), pa.array(sums[keep]).filter(whole)], ["phrase", "words", "n"])

    stream = (narrow.mapInArrow(sort, "run string, n bigint, place int").repartitionById(ranges, F.col("place"))
              .sortWithinPartitions("run").select("run", "n"))
    counted = (stream.mapInArrow(add_up, "phrase string, words int, n bigint").groupBy("phrase", "words").agg(F.sum("n").alias("n"))
               .where((F.col("n") >= least) | (F.col("words") == 0)))
    cut = F.split("phrase", "\n", 2)
    path = fresh_folder(spark, "phrase-counts")
    counted.select(F.url_decode(cut[0]).alias("group"), cut[1].alias("phrase"), "words", "n").write.parquet(path)
    return spark.read.parquet(path)


def _best(rows: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; no task sorts a large group whole."""
    for parts in PARTS:
        part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
        rows = (rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, part).orderBy(*order)))
                .where(F.col("rank") <= most))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint")
    return rows.withColumn("rank", rank).where(F.col("rank") <= most)


def collocations(docs: DataFrame, text: str, group: Column, longest: int = 3, least: int = 10, most: int = 2000,
                 absorbed: int = 50) -> DataFrame:
    """The ``most`` phrases of each group whose words keep together best.

    A phrase has 2 to ``longest`` words within one piece of text and occurs ``least`` times or more.  Its
    score is a million times n² / (l · r), rounded down, for the cut into a left and a right part where that is
    lowest (the first of equals).  A phrase goes if a longer one around it has ``absorbed`` percent of its count or more.

    Returns ``group``, rank, phrase, a (its count), l, r, n (words of the group) and score.  Null and empty texts have
    no words.  ``group`` must not be null.  Groups without such phrases have no rows.
    """
    counts = phrase_counts(docs, text, group, longest, least)
    found = counts.where("words > 1").select("group", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = found.select("group", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"), "w").select(
        "group", "phrase", "a", "k", F.concat_ws(" ", F.slice("w", F.lit(1), F.col("k"))).alias("left"),
        F.concat_ws(" ", F.slice("w", F.col("k") + 1, F.size("w") - F.col("k"))).alias("right"))
    known = counts.where("words > 0")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("group", F.col("phrase").alias(side), F.col("n").alias(name)).hint("merge"), ["group", side])
    scored = cuts.withColumn("score", F.expr("CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0)) * 1000000BD div "
                                             "(CAST(l AS decimal(15,0)) * CAST(r AS decimal(15,0)))"))
    lowest = (scored.groupBy("group", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("group", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.explode(F.array(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1)))
    longer = (found.where(F.size("w") > 2).select("group", "a", inner.alias("w"))
              .groupBy("group", F.concat_ws(" ", "w").alias("phrase")).agg(F.max("a").alias("longer")))
    free = (lowest.join(longer.hint("merge"), ["group", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True))))
    ranked = _best(free, "group", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    totals = counts.where("words = 0").select("group", "n")
    return ranked.join(totals, "group").select("group", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 2000 phrases of two or three words in each language's documents."""
    docs = table(spark, data_dir, "documents")
    return collocations(docs, "text", F.coalesce("lang", F.lit("und"))).withColumnRenamed("group", "lang")
