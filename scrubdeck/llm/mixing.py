"""Mix sources to target amounts of words by entropy balancing.

Given how many words the mix should take from each group (a source, or sources
and languages at once), find the rates nearest to taking every document once that
meet the targets.  Nearest in relative entropy means: a document's rate is the exponential of
its number of words times its groups' multipliers.  No rate exceeds MOST_COPIES.  Where a group
should give more, its long documents thus gain copies first, and where it should give less,
they go first: that changes the fewest documents.

The multipliers solve a smooth convex problem.  Newton's method needs sums over the documents only. Since
documents of one size share a rate, Spark gathers them anew from counts per size in each iteration.

Rates then become whole copies: every document is taken as often as its rate rounded down, and some
once more.  Each has its turn, which comes the earlier the more of its rate is left, and
all turns up to a cutoff that fills the target are taken.  The cutoff is found digit by digit from
sums per digit, so no sort and no running total over the documents is needed.

Groups are settings-sized: a row for each fits the driver.  Documents never go there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import shared_root
from .texts import n_words, table

#: The cutoff has so many digits of so many bits each.
DIGITS, BITS = 3, 12
MOST_COPIES = 2
#: Before the names of margins in the small tables, so that they clash with no column of the documents.
OF = "mix_margin_of_"
Key = tuple[str | None, ...]


def capped_targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
                   most: float = MOST_COPIES) -> dict[str | None, float]:
    """Share ``total`` by weight; no target exceeds ``most`` times its size, and others take the excess."""
    targets: dict[str | None, float] = {}
    while len(targets) < len(sizes):
        rest = {k: weights[k] for k in sizes if k not in targets}
        share = (total - sum(targets.values())) / sum(rest.values())
        full = [k for k, w in rest.items() if share * w > most * sizes[k]]
        targets |= {k: float(most * sizes[k]) for k in full} if full else {k: share * w for k, w in rest.items()}
    return targets


def _same(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    same = F.lit(True)
    for name in names:
        same = same & left[name].eqNullSafe(right[OF + name])
    return same


def _small(spark: SparkSession, names: Sequence[str], rows: list[tuple], extra: str) -> DataFrame:
    """A table with one row for each cell (combination of the margins' values)."""
    return spark.createDataFrame(rows, ", ".join(f"`{OF}{n}` string" for n in names) + ", " + extra)


def tilted_rate(size: Column, tilt: Column) -> Column:
    """How often a document is taken: the exponential of its size times the tilt, MOST_COPIES at most; 1 without words."""
    return F.when(size == 0, F.lit(1.0)).otherwise(F.least(F.lit(float(MOST_COPIES)), F.exp(tilt * size)))


def tilts(sizes: DataFrame, margins: dict[str, dict[str | None, float]], tolerance: float = 1e-7,
          steps: int = 60) -> dict[tuple[str, str | None], float]:
    """Newton's method on the dual: one multiplier for each value of each margin.

    ``sizes`` has the margins' columns, ``size`` and ``n`` (documents of that size).  The targets of all margins must add
    up to the same total.  With one margin, a step that leaves the known bounds of a multiplier is halved into them.
    """
    names = list(margins)
    found = {tuple(r[m] for m in names): r for r in sizes.groupBy(*names).agg(
        F.sum(F.col("n") * F.col("size")).alias("words"), F.sum("n").alias("docs")).collect()}
    words = {(m, v): sum(r.words for r in found.values() if r[m] == v) for m in names for v in margins[m]}
    scale = max(1.0, sum(r.words for r in found.values()) / max(1, sum(r.docs for r in found.values())))
    out = {g: np.inf if margins[g[0]][g[1]] > 0 else -np.inf for g in words}  # where the target is out of reach, or nothing
    groups = [g for g in words if 0 < margins[g[0]][g[1]] < MOST_COPIES * words[g] * (1 - 1e-9)]
    at = {g: i for i, g in enumerate(groups)}
    target = np.array([margins[m][v] for m, v in groups], float)
    solution, low, high = np.zeros(len(groups)), np.full(len(groups), -np.inf), np.full(len(groups), np.inf)
    for _ in range(steps if groups else 0):
        out |= {g: float(solution[i] / scale) for g, i in at.items()}
        now = _small(sizes.sparkSession, names, [(*c, _tilt(out, names, c)) for c in found], "tilt double")
        rate = tilted_rate(F.col("size"), F.col("tilt"))
        taken = F.col("n") * F.col("size") * rate
        sums = sizes.join(F.broadcast(now), _same(sizes, now, names)).groupBy(*names).agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < MOST_COPIES, taken * F.col("size") / scale)).alias("change")).collect()
        excess, curve = -target.copy(), np.zeros((len(groups),) * 2)
        for row in sums:
            own = [at[m, row[m]] for m in names if (m, row[m]) in at]
            excess[own] += row.taken
            curve[np.ix_(own, own)] += row.change or 0.0
        if np.abs(excess / target).max() <= tolerance:
            break
        step = np.clip(np.linalg.lstsq(curve, -excess, rcond=1e-12)[0], -4, 4)
        if len(names) == 1:
            low, high = np.where(excess < 0, solution, low), np.where(excess > 0, solution, high)
            step = np.where(step == 0, -np.sign(excess), step)  # flat here
            middle = np.where(np.isfinite(low + high), (low + high) / 2, solution + step)
            solution = np.where((solution + step > low) & (solution + step < high), solution + step, middle)
        else:
            solution = solution + step
    return out


def _tilt(found: dict[tuple[str, str | None], float], names: Sequence[str], cell: Key) -> float:
    own = [found[m, v] for m, v in zip(names, cell)]
    return -np.inf if -np.inf in own else float(sum(own))


def plan_mix(docs: DataFrame, targets: Callable[[dict[str, dict[str | None, int]]], dict[str, dict[str | None, float]]],
             margins: Sequence[str] = ("source",), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tilt and cutoff for every cell of the margins.

    ``targets`` gets the number of words by margin and value and returns the
    words to take, in the same form.  The result has, for each cell, its margins, ``total`` words, ``target``, ``tilt``
    and ``cutoff``: documents whose turn lies below it get one copy more than their rate rounded down.
    """
    spark = docs.sparkSession
    shared_root(spark)
    names = list(margins)
    sized = docs.select(*(F.col(m).cast("string").alias(m) for m in names), _chance(F.col(key)).alias("chance"),
                        n_words(F.col(text)).alias("size")).checkpoint()
    sizes = sized.groupBy(*names, "size").agg(F.count("*").alias("n")).checkpoint()
    cells = {tuple(r[m] for m in names): r.total for r in
             sizes.groupBy(*names).agg(F.sum(F.col("n") * F.col("size")).alias("total")).collect()}
    sums: dict[str, dict[str | None, int]] = {m: {} for m in names}
    for cell, total in cells.items():
        for m, v in zip(names, cell):
            sums[m][v] = sums[m].get(v, 0) + total
    wanted = targets(sums)
    found = tilts(sizes, wanted)
    tilt = _small(spark, names, [(*c, _tilt(found, names, c)) for c in cells], "tilt double")
    rate = tilted_rate(F.col("size"), F.col("tilt"))
    rated = sized.join(F.broadcast(tilt), _same(sized, tilt, names)).select(
        *names, "size", rate.alias("rate"), _turn(F.col("chance"), rate).alias("at")).checkpoint()
    taken = {tuple(r[m] for m in names): r for r in rated.groupBy(*names).agg(
        F.sum(F.col("size") * F.col("rate")).alias("all"), F.sum(F.col("size") * F.floor("rate")).alias("whole")).collect()}
    state = []  # cell, total, target, tilt, words still to fill, cutoff so far
    for cell, total in sorted(cells.items(), key=lambda c: tuple((v is None, v or "") for v in c[0])):
        words = taken[cell]
        target = wanted[names[0]][cell[0]] if len(names) == 1 else words["all"]
        state.append([cell, total, target, _tilt(found, names, cell), words["all"] - words["whole"], 0])
    for digit in range(DIGITS):
        shift = BITS * (DIGITS - 1 - digit)
        so_far = _small(spark, names, [(*s[0], s[5]) for s in state], "cutoff bigint")
        below = (rated.join(F.broadcast(so_far), _same(rated, so_far, names))
                 .where(F.expr(f"at >> {shift + BITS} = cutoff"))
                 .groupBy(*names, F.expr(f"(at >> {shift}) & {(1 << BITS) - 1}").alias("digit"))
                 .agg(F.sum("size").alias("size")))
        lists = {tuple(r[m] for m in names): r.sizes for r in below.groupBy(*names).agg(
            F.sort_array(F.collect_list(F.struct("digit", "size"))).alias("sizes")).collect()}
        for s in state:
            chosen = (1 << BITS) - 1
            for place, size in lists.get(s[0], ()):
                last = digit == DIGITS - 1
                if s[4] < (size / 2 if last else size):
                    chosen = place
                    break
                s[4] -= size
                chosen = place + 1
            if chosen == 1 << BITS and digit < DIGITS - 1:  # all of it: the next digit starts past the last bucket
                chosen, s[4] = (1 << BITS) - 1, float("inf")
            s[5] = (s[5] << BITS) + chosen
    return _small(spark, names, [(*s[0], int(s[1]), float(s[2]), s[3], s[5]) for s in state],
                  "total bigint, target double, tilt double, cutoff bigint")


def _chance(key: Column) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 40)) / float(1 << 40)


def _turn(chance: Column, rate: Column) -> Column:
    """When a document gets its next copy: the earlier, the greater the part of its rate beyond whole copies.  Null: never."""
    part = rate - F.floor(rate)
    latest = (1 << BITS * DIGITS) - 2
    return F.when(part > 0, F.least(F.lit(latest), F.floor(chance / part * (1 << BITS * DIGITS - 2))))


def copies(docs: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``mix_copies`` (0 to 2), ``mix_size`` and ``mix_rate``, and the total and target of their cell."""
    names = [c[len(OF):] for c in plan.columns if c.startswith(OF)]
    plan = plan.withColumnsRenamed({c: f"mix_{c}" for c in ("total", "target", "tilt", "cutoff")})
    sized = docs.withColumn("mix_size", n_words(F.col(text)))
    joined = (sized.join(F.broadcast(plan), _same(sized, plan, names))
              .withColumn("mix_rate", tilted_rate(F.col("mix_size"), F.col("mix_tilt"))))
    extra = F.coalesce(_turn(_chance(F.col(key)), F.col("mix_rate")) < F.col("mix_cutoff"), F.lit(False)).cast("int")
    return (joined.withColumn("mix_copies", (F.floor("mix_rate") + extra).cast("int"))
            .drop(*(OF + n for n in names), "mix_tilt", "mix_cutoff"))


def source_targets(sums: dict[str, dict[str | None, int]]) -> dict[str, dict[str | None, float]]:
    """One and a half times all words, shared 3 : 1 : 2 : 3 : ... over the sources by name, null last."""
    sizes = sums["source"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    return {"source": capped_targets(sizes, dict(zip(names, cycle((3, 1, 2)))), 1.5 * sum(sizes.values()))
            if any(sizes.values()) else dict.fromkeys(names, 0.0)}


def mix(docs: DataFrame, targets=source_targets) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; same columns.

    A null source is a source of its own.  Texts without words are taken once.
    An empty table stays empty.  Reruns take the same rows.
    """
    taken = copies(docs, plan_mix(docs, targets))
    return (taken.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies"))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's words and target."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    taken = copies(docs, plan_mix(docs, source_targets))
    return taken.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_total").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
                        F.col("mix_rate").alias("rate"))
