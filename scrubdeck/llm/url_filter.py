"""Block and allow lists for web addresses, held in cascades of Bloom filters.

A Bloom filter finds every listed key and, wrongly, a few others.  If all keys that will ever
be asked for are known, as those of a corpus are, the errors can be listed too: a
second filter holds the unlisted keys that the first lets through, a third the
listed keys that the second lets through, and so on until no error is left.  Membership
is then exact, costs a few hashes for each address, and needs no join.

All of it is made of DataFrame operations.  Filters grow with the lists, not with
the pages: a listed key takes about twelve bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import shared_root
from .texts import table

BITS_PER_KEY = 12
HASHES = 4
#: host and path of each rule, and its verdict; a rule holds for subdomains and longer paths.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Hosts with one of these words as a whole part of their name, between dots and hyphens, are blocked where no rule decides.
SPAM_WORDS = ("spam", "pills", "bets", "casino", "porn", "viagra", "poker", "loans", "replica", "torrent")


def _place(key: Column, level: int, turn: int, size: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level * HASHES + turn), key), F.lit(size))


@dataclass
class Level:
    """One Bloom filter: ``size`` bits, eight to a byte."""

    number: int
    size: int
    bits: bytes

    def holds(self, key: Column) -> Column:
        def bit(turn: int) -> Column:
            at = _place(key, self.number, turn, self.size)
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (at % 8).cast("int")) == 1
        return reduce(Column.__and__, map(bit, range(HASHES)))


def _filter(keys: DataFrame, number: int) -> Level:
    """A filter that holds ``keys``; its bytes are put together from one row per byte in use."""
    size = max(64, BITS_PER_KEY * keys.count())
    places = keys.select(F.explode(F.array(*(_place(F.col("key"), number, t, size) for t in range(HASHES)))).alias("at"))
    used = places.groupBy(F.floor(F.col("at") / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(at % 8 as int))")).alias("bits"))
    bits = bytearray(size // 8 + 1)
    for row in used.toLocalIterator():
        bits[row["byte"]] = row["bits"]
    return Level(number, size, bytes(bits))


def build_cascade(universe: DataFrame, listed: Column) -> list[Level]:
    """Filters that tell the keys for which ``listed`` is true from all others in ``universe`` (key)."""
    shared_root(universe.sparkSession)
    keys = universe.where("key IS NOT NULL").distinct().withColumn("listed", F.coalesce(listed, F.lit(False)))
    held, others = keys.where("listed").select("key").checkpoint(), keys.where("NOT listed").select("key").checkpoint()
    levels: list[Level] = []
    while held.limit(1).count():
        levels.append(_filter(held, len(levels)))
        held, others = others.where(levels[-1].holds(F.col("key"))).checkpoint(), held
    return levels


def contains(levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed; exact for all keys of the universe that the cascade was built on."""
    found = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        found = F.when(level.holds(key), found).otherwise(F.lit(level.number % 2 == 1))
    return found


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with host and path of ``url``; both are empty for null and for anything without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise(F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({
        "host": F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), letters, letters.lower()), F.lit("")),
        "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def rule_keys(rules: dict[str, str]) -> Column:
    """All keys under which a rule could list the address: each parent domain with each path start in use."""
    lengths = sorted({len(r) - r.index("/") for r in rules})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.char_length("path") >= n, F.substring("path", 1, n)) for n in lengths)), lambda s: s.isNotNull())
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def judge(pages: DataFrame, rules: dict[str, str] = RULES, words: tuple[str, ...] = SPAM_WORDS,
          key: str = "page_id", url: str = "url", blocked: DataFrame | None = None) -> DataFrame:
    """``key``, host, path, ``rule`` (the longest that fits, or null) and ``verdict`` (allow or block).

    Where no rule fits, hosts named after one of the ``words`` are blocked, and so are those that the
    table ``blocked`` lists in its first column, of any length.  Null and broken addresses
    are allowed.  Repeated rows stay; other columns are ignored.
    """
    asked = with_address(pages.select(F.col(key), F.col(url)), url).withColumn("keys", rule_keys(rules))
    universe = asked.select(F.explode("keys").alias("key")).distinct()
    shared_root(pages.sparkSession)
    universe = universe.checkpoint()
    by_verdict = {v: build_cascade(universe, F.col("key").isin([r for r in rules if rules[r] == v])) for v in ("allow", "block")}
    hosts = asked.select(F.col("host").alias("key")).distinct()
    bad = F.col("key").rlike(rf"(^|[.-])({'|'.join(words)})($|[.-])") if words else F.lit(False)
    if blocked is not None:
        named = blocked.select(F.col(blocked.columns[0]).alias("key"), F.lit(True).alias("named")).distinct()
        hosts, bad = hosts.join(named, "key", "left"), bad | F.col("named").isNotNull()
    spam = build_cascade(hosts, bad)

    def longest(verdict: str) -> Column:
        fits = F.filter("keys", lambda k: contains(by_verdict[verdict], k))
        return F.array_max(F.transform(fits, lambda k: F.struct(F.char_length(k).alias("length"), k.alias("rule"), F.lit(verdict).alias("verdict"))))

    best = asked.withColumn("best", F.greatest(longest("allow"), longest("block")))
    return best.select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce(
        "best.verdict", F.when(contains(spam, F.col("host")), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge(table(spark, data_dir, "pages"))
