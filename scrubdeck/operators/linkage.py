"""Find records of the same thing that differ in details, without comparing all pairs.

Each agreement counts as evidence: the less likely two random records are to agree in a column, the more bits it
adds.  A link needs enough bits to outweigh the number of records that one could be mistaken for, so larger tables ask
for more.  Two records are compared if they agree in all but two of the blocking columns, so gaps and errors in any
two of them do no harm; where a link could not spare the evidence of two columns, they must agree in more.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In how many cases of the same thing a known value is wrong all the same.
ERROR = 0.02
#: Bits of evidence by which a link must be likelier than chance.
MARGIN = 6.0


@dataclass
class Trait:
    """A column that tells records apart; values up to ``within`` apart agree (texts: one letter, if ``typed``).

    Records with different values of a ``needed`` trait are never linked.  A trait without ``evidence`` is only such a condition.
    """

    name: str
    within: float = 0.0
    typed: bool = False
    needed: bool = False
    evidence: bool = True

    def agrees(self) -> Column:
        a, b = F.col(f"x.{self.name}"), F.col(f"y.{self.name}")
        if self.typed:
            return F.levenshtein(a, b, 1) >= 0
        return F.abs(a - b) <= self.within if self.within else a == b

    def class_(self) -> Column:
        """Two random values share a class about as often as they agree."""
        return (F.floor(F.col(self.name) / (2 * self.within)) if self.within else F.col(self.name)).cast("string")


def chances(records: DataFrame, traits: list[Trait]) -> dict[str, float]:
    """How likely two random records agree in each trait."""
    values = F.inline(F.array(*[F.struct(F.lit(t.name).alias("trait"), t.class_().alias("value")) for t in traits]))
    share = records.select(values).where("value IS NOT NULL").groupBy("trait", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = share.groupBy("trait").agg((F.sum(F.col("n") ** 2) / F.sum("n") ** 2).alias("chance")).collect()
    return {r["trait"]: r["chance"] for r in found}


def blocks(records: DataFrame, keys: dict[str, float], spare: float) -> DataFrame:
    """``records`` once for each ``block``: the values of all but at most two of the columns ``keys``.

    ``keys`` has the bits that a link loses if the column does not agree.  A link can spare so many bits only, so the
    larger the table, the fewer columns may be left out, and the blocks stay small.
    """
    out = [set(some) for n in range(3) for some in combinations(keys, n) if sum(keys[c] for c in some) <= spare]
    chosen = [[F.col(c) for c in keys if c not in some] for some in out if not any(some < more for more in out)]
    # a null in any part makes the whole block null
    named = [F.when(reduce(Column.__and__, [part.isNotNull() for part in parts]), F.xxhash64(F.lit(i), *parts)) for i, parts in enumerate(chosen)]
    return records.withColumn("block", F.explode(F.array_compact(F.array(*named).cast("array<bigint>"))))


def linked_pairs(records: DataFrame, key: str, traits: list[Trait], keys: list[str]) -> DataFrame:
    """Pairs (a, b) of records that are probably the same thing; ``a`` is the smaller ``key``.

    ``keys`` are the blocking columns.  Missing values say nothing.
    """
    chance = chances(records, [t for t in traits if t.evidence])
    needed = log2(max(records.count(), 2)) + MARGIN
    bits = lambda t: F.when(t.agrees(), log2((1 - ERROR) / chance[t.name])).when(
        ~t.agrees(), log2(ERROR / max(1 - chance[t.name], ERROR))).otherwise(0.0)
    evidence = reduce(add, [bits(t) for t in traits if t.name in chance], F.lit(0.0))
    possible = [F.coalesce(t.agrees(), F.lit(True)) for t in traits if t.needed]
    gained = {t.name: max(log2((1 - ERROR) / chance[t.name]), 0.0) for t in traits if t.name in chance}
    exact = {t.name for t in traits if not t.within and not t.typed}
    placed = blocks(records, {c: gained.get(c, 0.0) if c in exact else 0.0 for c in keys}, sum(gained.values()) - needed + 1e-6)
    condition = reduce(Column.__and__, possible, (F.col("x.block") == F.col("y.block")) & (F.col(f"x.{key}") < F.col(f"y.{key}")))
    # merged, as the size that Spark expects from small files says little about rows repeated for their blocks
    return (placed.alias("x").join(placed.alias("y").hint("merge"), condition & (evidence >= needed))
            .select(F.col(f"x.{key}").alias("a"), F.col(f"y.{key}").alias("b")).distinct())
