"""URL filters by exact lists, held in a cascade of Bloom filters.

A Bloom filter says yes to all keys it encodes and, by chance, to some others.
Since all keys that can be asked for are known (those of the corpus), the next
filter encodes just these false positives, the one after that the listed keys
which that filter wrongly says yes to, and so on until none is left.  The
cascade then answers exactly, from a few bits per key and without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sesong.llm.storage import checkpointed

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BITS_PER_KEY, HASHES = 10, 4


def url_host(url: str = "url") -> Column:
    """The host between ``://`` and the path, A-Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: str = "url") -> Column:
    """The path up to a query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def url_keys(host: str, path: str, lengths: list[int]) -> Column:
    """The host and each domain above it, joined with the path's beginnings of the given ``lengths``."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in lengths)),
                      lambda start: start.isNotNull())
    return F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))


def _positions(key: Column, bits: int, level: int) -> list[Column]:
    """The bits of a filter of a given ``level`` that stand for a key."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _encode(keys: DataFrame, level: int) -> tuple[str, int]:
    """A filter of the column ``key``: its 64-bit words as text, and its number of bits."""
    bits = 64 * (1 + keys.count() * BITS_PER_KEY // 64)
    places = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, level))).alias("bit"))
    words = dict(places.groupBy(F.shiftright("bit", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))")).collect())
    return ",".join(str(words.get(i, 0)) for i in range(bits // 64)), bits


def _says_yes(key: Column, level: int, words: str, bits: int) -> Column:
    table = F.split(F.lit(words), ",").cast("array<bigint>")  # a constant: evaluated once per query
    yes = F.lit(True)
    for bit in _positions(key, bits, level):
        word = F.get(table, F.shiftright(bit, 6).cast("int"))
        yes = yes & (F.getbit(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1)
    return yes


class Cascade:
    """Exact membership of the keys of ``universe`` in ``listed`` (one column ``key`` each).

    Listed keys outside the universe don't matter, since nothing asks for them.
    The filters take about two bytes per listed key."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        universe = checkpointed(universe.select("key").distinct())
        inside = checkpointed(universe.join(listed.select("key").distinct(), "key", "left_semi"))
        outside = universe.join(inside, "key", "left_anti")
        self.levels: list[tuple[str, int]] = []
        while not inside.isEmpty():
            level = len(self.levels)
            self.levels.append(_encode(inside, level))
            passed = checkpointed(outside.filter(_says_yes(F.col("key"), level, *self.levels[level])))
            inside, outside = passed, inside

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        found = F.lit(False)
        for level in reversed(range(len(self.levels))):
            found = _says_yes(key, level, *self.levels[level]) & ~found
        return found


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` maps a domain with the beginning of a path, such as
    ``example.org/news/``, to a verdict.  A rule holds for the domain and all its
    subdomains, and the longest one wins.  Where none fits, urls of the domains
    in ``blocked`` (column ``key``) are blocked and all others allowed.  A url
    that is null or has no host is allowed."""
    lengths = sorted({0} | {len(rule) - rule.index("/") for rule in rules})
    parted = pages.select(*(c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")),
                          url_host(url).alias("host"), url_path(url).alias("path"))
    keys = url_keys("host", "path", lengths)
    listed = blocked.select("key")
    if rules:
        listed = listed.union(pages.sparkSession.createDataFrame([(rule,) for rule in rules], "key string"))
    cascade = Cascade(listed, parted.select("host", "path").distinct().select(F.explode(keys).alias("key")))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast(
        "map<string,string>")
    found = parted.withColumn("_found", F.filter(keys, cascade.holds))
    fitting = F.filter("_found", lambda key: F.map_contains_key(verdicts, key))
    longest = F.reduce(fitting, F.lit(None).cast("string"), lambda best, key: F.when(
        F.char_length(key) > F.coalesce(F.char_length(best), F.lit(0)), key).otherwise(best))
    return found.withColumn("rule", longest).withColumn("verdict", F.coalesce(
        F.try_element_at(verdicts, F.col("rule")), F.when(F.size("_found") > 0, "block").otherwise("allow"))).drop("_found")
