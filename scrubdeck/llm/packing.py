"""Pack tokenised documents into training sequences of one size, by cutting-stock column generation.

A sequence is a roll to be cut into documents.  How documents of different lengths combine
is decided on the histogram of lengths alone, which has at most as many entries as a sequence has places:

1. every document is encoded once; whole sequences are cut off its front, and what remains is counted by length;
2. lengths are grouped into at most LENGTH_CLASSES classes, narrow where documents are many, each
   as long as its longest member;
3. a linear program finds how often each *pattern* (a combination of classes that fits a sequence) is used.
   Patterns are not listed in advance: a knapsack over the program's prices proposes those that help;
4. the numbers are rounded down, and patterns that still find all their documents are used once more;
5. documents, ranked by length, take the places of the patterns.  The few that are left
   are laid end to end and cut where a sequence ends.

Since ranks follow lengths, the histogram tells how long the document of any rank is.  Each
document thus finds its sequence and its offset there by itself, without meeting its neighbours.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_row_number
from ..workspace import fresh_folder
from .bpe import encoder
from .texts import BATCH_BYTES, map_batches, table

LENGTH_CLASSES = 512
#: The program ends once it needs at most this share more than the documents' own length.
CLOSE_ENOUGH = 1e-5


def length_classes(counts: np.ndarray, most: int = LENGTH_CLASSES) -> np.ndarray:
    """The longest length of each class, for ``counts[i]`` documents of length i.

    Classes hold equal shares of the sum of square roots of counts, which keeps the total of
    what members lack to their class's length low.
    """
    lengths = np.flatnonzero(counts)
    share = np.cumsum(np.sqrt(counts[lengths]))
    group = np.minimum((share * (most / share[-1])).astype(int), most - 1) if len(lengths) > most else np.arange(len(lengths))
    return lengths[np.append(group[1:] != group[:-1], True)]


def _knapsack(tops: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest total price within each size up to ``size``, and the class added there (-1: none)."""
    value, added = np.zeros(size + 1), np.full(size + 1, -1)
    fitting = np.searchsorted(tops, np.arange(size + 1), "right").tolist()
    for s in range(1, size + 1):
        value[s] = value[s - 1]
        if k := fitting[s]:
            offers = value[s - tops[:k]] + prices[:k]
            best = offers.argmax()
            if offers[best] > value[s] + 1e-12:
                value[s], added[s] = offers[best], best
    return value, added


def _columns(tops: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """For each class the most valuable pattern that holds it, if worth more than a sequence costs."""
    value, added = _knapsack(tops, prices, size)
    found = []
    for c in np.flatnonzero(prices + value[size - tops] > 1 + 1e-7):
        pattern, room = np.zeros(len(tops)), size - tops[c]
        pattern[c] = 1
        while room > 0:
            if added[room] < 0:
                room -= 1
            else:
                pattern[added[room]] += 1
                room -= tops[added[room]]
        found.append(pattern)
    return np.unique(np.array(found).reshape(-1, len(tops)), axis=0).T


def _first_patterns(tops: np.ndarray, demand: np.ndarray, size: int) -> np.ndarray:
    """One pattern for each class: the longest class left, filled up with others as fully as they can.

    Each pattern is used until a class runs out, which then occurs in no later pattern.
    """
    left, alive, found = demand.astype(float), np.ones(len(tops), bool), []
    within = (1 << size + 1) - 1
    for _ in tops:
        classes = np.flatnonzero(alive)[::-1].tolist()
        sums = 1  # bit s: some documents together are s long
        for step in tops[classes].tolist():
            while sums | (wider := (sums | sums << step) & within) != sums:
                sums, step = wider, 2 * step
        pattern, room = np.zeros(len(tops)), size - int(tops[classes[0]])
        pattern[classes[0]] = 1
        room = (sums & (1 << room + 1) - 1).bit_length() - 1
        for c in classes:
            top = int(tops[c])
            while room >= top and sums >> room - top & 1:
                pattern[c] += 1
                room -= top
        held = np.flatnonzero(pattern)
        uses = left[held] / pattern[held]
        left -= uses.min() * pattern
        alive[held[uses.argmin()]] = False
        found.append(pattern)
    return np.array(found).T


def patterns(tops: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, in fractions, to hold ``demand`` documents a class.

    Solves the linear program by the simplex method.  Every step holds all
    documents, so ending early costs some places and no document.
    """
    m = len(tops)
    pool = _first_patterns(tops, demand, size)
    basis, inverse = np.arange(m), np.linalg.inv(pool)
    used, pivots, least = np.maximum(inverse @ demand, 0), 0, float(demand @ tops) / size
    while used.sum() > least * (1 + CLOSE_ENOUGH) and pivots < 20 * m:
        fresh = _columns(tops, inverse.sum(axis=0), size)
        if not fresh.shape[1]:
            break
        pool = np.hstack([pool, fresh])
        while pivots < 20 * m:
            worth = inverse.sum(axis=0) @ pool
            enters = int(worth.argmax())
            if worth[enters] <= 1 + 1e-7:
                break
            change = inverse @ pool[:, enters]
            limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
            leaves = int(limits.argmin())
            basis[leaves] = enters
            pivots += 1
            if pivots % 64:
                row = inverse[leaves] / change[leaves]
                inverse -= np.outer(change, row)
                inverse[leaves] = row
            else:  # afresh, so that rounding errors don't add up
                inverse = np.linalg.inv(pool[:, basis])
            used = np.maximum(inverse @ demand, 0)
        kept = np.unique(np.append(basis, np.argsort(-worth)[:4 * m]))
        basis, pool = np.searchsorted(kept, basis), pool[:, kept]
    return pool[:, basis].astype(np.int64), used


def whole_uses(columns: np.ndarray, used: np.ndarray, demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers of uses that never ask for more documents than there are, and the documents left."""
    left, uses = demand.copy(), np.zeros(len(used), np.int64)
    for part in (np.floor(used + 1e-6).astype(np.int64), np.ones(len(used), np.int64)):
        for p in np.argsort(-(used - uses), kind="stable"):
            held = columns[:, p] > 0
            n = min(int(part[p]), int((left[held] // columns[held, p]).min()))
            uses[p] += n
            left -= n * columns[:, p]
    return uses, left


@dataclass
class Plan:
    """Where the document of each rank goes; ranks start at 0 and follow lengths."""
    size: int
    ranks: np.ndarray      # documents shorter than each length of the histogram, and all of them
    tokens: np.ndarray     # their tokens
    lengths: np.ndarray
    first: np.ndarray      # first rank of each block; a block holds documents of one class
    copies: np.ndarray     # documents that a sequence takes from the block; 0: laid end to end
    base: np.ndarray       # first sequence of the block's pattern, or the first place in the line
    before: np.ndarray     # the blocks that precede it in its sequences, -1 beyond the last
    ends: np.ndarray       # where the sequences of the line end
    n_sequences: int       # sequences before those of the line

    def until(self, rank: np.ndarray) -> np.ndarray:
        """Tokens of all documents of a lower rank."""
        at = np.minimum(np.searchsorted(self.ranks, rank, "right") - 1, len(self.lengths) - 1)
        return self.tokens[at] + (rank - self.ranks[at]) * self.lengths[at]

    def places(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence and offset of each document, and its place in the line (-1: not in the line)."""
        block = np.searchsorted(self.first, rank, "right") - 1
        k = np.maximum(self.copies[block], 1)
        nth = (rank - self.first[block]) // k
        offset = self.until(rank) - self.until(self.first[block] + nth * k)
        for other in self.before[block].T:
            there = np.maximum(other, 0)
            start = self.first[there] + nth * self.copies[there]
            offset += np.where(other >= 0, self.until(start + self.copies[there]) - self.until(start), 0)
        in_line = self.copies[block] == 0
        line = np.where(in_line, self.base[block] + self.until(rank) - self.until(self.first[block]), -1)
        turn = np.searchsorted(self.ends, line, "right")
        begins = np.append(0, self.ends)[turn]
        return (np.where(in_line, self.n_sequences + turn, self.base[block] + nth),
                np.where(in_line, line - begins, offset), line)

    def pieces(self, line: int, length: int) -> list[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of the pieces of a document in the line."""
        cuts = [line, *self.ends[(self.ends > line) & (self.ends < line + length)].tolist(), line + length]
        turns = np.searchsorted(self.ends, cuts[:-1], "right").tolist()
        begins = [0, *self.ends.tolist()]
        return [(a - line, b - a, self.n_sequences + t, a - begins[t]) for a, b, t in zip(cuts, cuts[1:], turns)]


def plan(counts: np.ndarray, size: int) -> Plan:
    """Pack ``counts[i]`` documents of each length i below ``size``."""
    lengths = np.flatnonzero(counts)
    ranks = np.append(0, np.cumsum(counts[lengths]))
    tokens = np.append(0, np.cumsum(counts[lengths] * lengths))
    tops = length_classes(counts) if len(lengths) else lengths
    ends = ranks[np.searchsorted(lengths, tops) + 1] if len(lengths) else ranks[:0]
    demand = np.diff(np.append(0, ends))
    columns, used = patterns(tops, demand, size) if len(tops) else (np.zeros((0, 0), np.int64), np.zeros(0))
    uses, left = whole_uses(columns, used, demand) if len(tops) else (used, demand)
    taken, sequences, blocks = np.append(0, ends[:-1]), 0, []
    for p in np.flatnonzero(uses):
        mates = []
        for c in np.flatnonzero(columns[:, p]):
            blocks.append((taken[c], columns[c, p], sequences, list(mates)))
            mates.append(len(blocks) - 1)
            taken[c] += uses[p] * columns[c, p]
        sequences += int(uses[p])
    out = Plan(size, ranks, tokens, lengths, *[np.zeros(0, np.int64)] * 3, np.zeros((0, 0), np.int64), ranks[:0], sequences)
    line = 0
    for c in np.flatnonzero(left):
        blocks.append((taken[c], 0, line, []))
        line += int(out.until(ends[c:c + 1])[0] - out.until(taken[c:c + 1])[0])
    # a sequence as long as a power of two needs no padding: so ends the line
    whole, rest = divmod(line, size)
    cuts = [size] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    order = sorted(range(len(blocks)), key=lambda b: blocks[b][0])
    new = {b: i for i, b in enumerate(order)}
    most = max([len(b[3]) for b in blocks], default=0)
    out.first, out.copies, out.base = (np.array([blocks[b][i] for b in order], np.int64) for i in range(3))
    out.before = np.array([[new[x] for x in blocks[b][3]] + [-1] * (most - len(blocks[b][3])) for b in order],
                          np.int64).reshape(len(order), most)
    out.ends = np.cumsum(cuts, dtype=np.int64)
    return out


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """One row per piece of a document: ``key``, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Each document is its ids and ``end_id``; a null or empty text is ``end_id`` alone.  Documents
    longer than ``size`` fill sequences of their own and end in a piece that is packed like a short
    document.  Repeated rows are packed each on its own; keys may be null.  ``size`` is a power of two.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    last = int(end_id).to_bytes(4, "little")

    def measure(columns: dict[str, list]) -> dict[str, list]:
        rows = {name: [] for name in ("key", "start", "length", "ids_crc32", "doc_tokens")}
        for k, ids in zip(columns["key"], encoder(tokenizer).encode(columns["text"])):
            ids += last
            for at in range(0, len(ids), 4 * size):
                part = ids[at:at + 4 * size]
                for name, x in zip(rows, (k, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4)):
                    rows[name].append(x)
        return rows

    narrow = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    path = fresh_folder(spark, "pieces")
    map_batches(narrow, measure, f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint",
                BATCH_BYTES).write.parquet(path)  # the more words meet, the more they share
    pieces = spark.read.parquet(path)
    counts = np.zeros(size, np.int64)
    for length, n in pieces.where(F.col("length") < size).groupBy("length").count().collect():
        counts[length] = n
    made = plan(counts, size)
    after = made.n_sequences + len(made.ends)
    full = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() + after).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))

    def place(columns: dict[str, list]) -> dict[str, list]:
        sequence, offset, line = made.places(np.array(columns.pop("rank"), np.int64) - 1)
        cut = np.searchsorted(made.ends, line + columns["length"], "left") > np.searchsorted(made.ends, line, "right")
        return columns | {"sequence_id": sequence, "offset": offset, "line": np.where((line >= 0) & cut, line, -1)}

    order = ["length", "key", "ids_crc32", "doc_tokens"]
    ranked = global_row_number(pieces.where(F.col("length") < size), order, "rank")
    placed = map_batches(ranked, place, f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                        "sequence_id bigint, offset bigint, line bigint")

    def recut(columns: dict[str, list]) -> dict[str, list]:
        rows = {name: [] for name in ("key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")}
        for k, ids, cuts in zip(columns["key"], encoder(tokenizer).encode(columns["text"]), columns["cuts"]):
            ids += last
            for cut in cuts:
                part = ids[4 * cut["start"]:]
                if len(ids) != 4 * cut["doc_tokens"] or zlib.crc32(part) != cut["ids_crc32"]:
                    continue  # another text under the same key
                for at, n, sequence, offset in made.pieces(cut["line"], cut["length"]):
                    for name, x in zip(rows, (k, cut["start"] + at, n, zlib.crc32(part[4 * at:4 * (at + n)]),
                                              len(ids) // 4, sequence, offset)):
                        rows[name].append(x)
        return rows

    # at most one document for each end of a sequence in the line: a few hundred at any scale
    cuts = placed.where("line >= 0").groupBy("key").agg(F.collect_list(F.struct(
        "start", "length", "ids_crc32", "doc_tokens", "line")).alias("cuts"))
    found = (narrow.join(F.broadcast(cuts.withColumnRenamed("key", "cut_key")), F.col("key").eqNullSafe(F.col("cut_key")))
             .select("key", "text", "cuts").dropDuplicates(["key", "text"]))
    again = map_batches(found, recut, f"key {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                      "sequence_id bigint, offset bigint")
    return (full.unionByName(placed.where("line < 0").drop("line")).unionByName(again)
            .withColumnRenamed("key", key))


def document_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, each document ended by token 2.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, data_dir, "documents"), "doc_id", "text", path, end_id=2)
