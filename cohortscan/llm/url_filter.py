"""Exact URL filtering with path rules and a cascade of Bloom filters.

Rules decide first: the longest one whose host and path fit. Pages that no rule
covers are judged by membership of their host in a block list. The list is held
as a cascade: level 1 encodes the listed keys, level 2 the keys of the corpus
that level 1 reports wrongly, level 3 the listed keys that level 2 reports
wrongly, and so on until no key is wrong. Over the keys it was built for, the
cascade answers without error, and pages are judged where they are read: no
join, and no shuffle of the pages.

Everything here is DataFrame expressions; nothing runs in Python on executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.session import stored

BITS_PER_KEY = 10
PROBES = 7
#: Keys of one shard of the list; a longer list is cut into shards, each with its own cascade of bounded size (10 MB).
SHARD_KEYS = 8_000_000


@dataclass(frozen=True)
class Rule:
    """``action`` ("allow" or "block") for a host, its subdomains and the paths that start with ``path``."""

    action: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row table holding its words, and its number of bits."""

    words: DataFrame
    bits: int
    seed: int


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path``; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": host, "path": F.regexp_extract(text, parts, 2)})


def with_rule(pages: DataFrame, rules: list[Rule], action: str = "action") -> DataFrame:
    """Add ``rule`` and its action, in a column of that name, of the longest fitting rule (null without one); of equal ones, block wins."""
    host, path = F.col("host"), F.col("path")
    fits = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.action).alias("action")),
        )
        for rule in sorted(rules, key=lambda r: (-len(str(r)), r.action != "block", str(r)))
    ]
    best = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,action:string>")
    return pages.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), action: F.col("_best.action")}).drop("_best")


def _positions(key: Column, bits: int, seed: int) -> list[Column]:
    start = F.pmod(F.xxhash64(F.lit(2 * seed), key), F.lit(bits))
    step = F.pmod(F.xxhash64(F.lit(2 * seed + 1), key), F.lit(bits - 1)) + 1
    return [F.pmod(start + i * step, F.lit(bits)) for i in range(PROBES)]


def _encode(keys: DataFrame, count: int, seed: int) -> Level:
    """The Bloom filter of ``count`` keys as one row with an array of 64-bit words."""
    size = max(1, -(-count * BITS_PER_KEY // 64))
    bit = keys.select(F.explode(F.array(*_positions(F.col("key"), size * 64, seed))).alias("bit"))
    set_words = bit.select(F.floor(F.col("bit") / 64).alias("word"), F.expr("shiftleft(1L, int(bit % 64))").alias("mask"))
    empty = keys.sparkSession.range(size).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    words = set_words.unionAll(empty).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("word", "mask")))
    return Level(stored(words.agg(F.transform(ordered, lambda w: w["mask"]).alias("words"))), size * 64, seed)


def _holds(level: Level, key: Column) -> Column:
    words = level.words.select("words").scalar()
    bits = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in _positions(key, level.bits, level.seed)]
    return reduce(Column.__and__, bits)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Bloom filters that together tell the ``listed`` keys from all others in ``universe``.

    Both tables have one column ``key``. Null keys take no part.
    """
    inside = stored(listed.where("key is not null").distinct())
    outside = stored(universe.where("key is not null").distinct().join(inside, "key", "left_anti"))
    levels: list[Level] = []
    while count := inside.count():
        levels.append(_encode(inside, count, len(levels)))
        wrong = stored(outside.where(_holds(levels[-1], F.col("key"))))
        inside, outside = wrong, inside
    return levels


def listed_in(levels: list[Level], key: Column) -> Column:
    """Whether a key of the universe is on the list that the cascade was built for."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in reversed(range(len(levels))):
        answer = F.when(_holds(levels[depth], key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def judge(pages: DataFrame, rules: list[Rule], listed: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` holds the blocked hosts in ``key``. A page takes the verdict of
    its rule, else "block" if its host is listed, else "allow". Null and
    malformed URLs have an empty host. Repeated rows stay; an empty table gives
    an empty one. Columns of ``pages`` with these names are replaced.
    """
    action = "action"
    while action in map(str.lower, pages.columns):
        action = f"_{action}"
    judged = with_rule(with_host_and_path(pages), rules, action)
    shards = max(1, -(-listed.count() // SHARD_KEYS))
    hosts = judged.select(F.col("host").alias("key"))
    if shards > 1:
        hosts = stored(hosts.distinct())

    def shard(column: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(-1), F.col(column)), F.lit(shards))

    cascades = [build_cascade(listed.where(shard("key") == k), hosts.where(shard("key") == k)) for k in range(shards)]
    # All pages are judged in one pass; each asks only the cascade of its own host's shard.
    on_list = F.coalesce(*(F.when(shard("host") == k, listed_in(levels, F.col("host"))) for k, levels in enumerate(cascades)))
    return judged.withColumn("verdict", F.coalesce(action, F.when(on_list, "block").otherwise("allow"))).drop(action)


def mostly_blocked_hosts(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Hosts of which the rules block more pages than they allow, as ``key``."""
    judged = with_rule(with_host_and_path(pages), rules).where("action is not null")
    balance = F.sum(F.when(F.col("action") == "block", 1).otherwise(-1))
    return judged.groupBy(F.col("host").alias("key")).agg(balance.alias("n")).where("n > 0").select("key")
