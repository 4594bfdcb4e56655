"""URL filter: longest-prefix rules and exact membership in a list of domains.

Membership needs no join. A Bloom filter of the listed domains wrongly admits
a few others, but every domain that can be asked about is in the corpus, so
those few are known: a second filter holds them, a third the listed domains
that the second wrongly admits, and so on until nothing is wrong. A domain is
listed if the first level that doesn't hold it is an even one. The levels are
small arrays that travel inside the query plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.session import Scratch

#: Bits of a filter for each key it holds, and places that each key sets.
BITS_PER_KEY, PLACES = 10, 4
#: Words that, between dots, hyphens, underscores or digits of a domain name, tell gambling, pills, spam, adverts or
#: adult content.
TELLING = ("casino casinos bet bets betting gambling poker roulette slots jackpot lottery "
           "pill pills viagra cialis spam spammer ads adserver advert adverts advertising "
           "adult adults porn porno sex xxx escort escorts").split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A to Z only) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _places(key: Column, level: int, words: int) -> list[Column]:
    """The bits, counted through the whole filter, that a key sets on a level."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(words * 64)) for k in range(PLACES)]


class BloomCascade:
    """Exact membership of keys, for every key of the universe it was built from."""

    def __init__(self, listed: DataFrame, universe: DataFrame, key: str = "key"):
        """Listed keys that no universe key equals take no room; null keys belong to neither."""
        scratch = Scratch(universe.sparkSession)
        keys = universe.select(F.col(key).alias("key")).where("key is not null").distinct()
        known = listed.select(F.col(key).alias("key")).where("key is not null").distinct().withColumn("listed", F.lit(True))
        marked = scratch.save(keys.join(known, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed")))
        self.levels: list[Column] = []
        self.words: list[int] = []
        inside = marked.where("listed")
        outside = marked.where("not listed")
        while (many := inside.count()):
            level, words = len(self.levels), -(-many * BITS_PER_KEY // 64)
            at = inside.select(F.explode(F.array(*_places(F.col("key"), level, words))).alias("p"))
            bits = at.groupBy(F.expr("p div 64").alias("w")).agg(
                F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("b"))
            filled = {r["w"]: r["b"] for r in bits.collect()}
            self.levels.append(F.lit([filled.get(w, 0) for w in range(words)]).cast("array<bigint>"))
            self.words.append(words)
            inside, outside = outside.where(self._admits(F.col("key"), level)), inside

    def _admits(self, key: Column, level: int) -> Column:
        bits = (F.getbit(F.get(self.levels[level], F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1
                for p in _places(key, level, self.words[level]))
        return reduce(lambda a, b: a & b, bits)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed; false for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._admits(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return F.when(key.isNull(), F.lit(False)).otherwise(answer)


def _domains(host: Column) -> Column:
    """A host and all domains above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def telling_domains(pages: DataFrame, url: str = "url") -> DataFrame:
    """(key): the domains of all pages that have one of the `TELLING` words in their first label.

    Of a host such as `www.free-bets.example.com` that is `free-bets.example.com`.
    """
    hosts = pages.select(host_and_path(F.col(url))[0].alias("host")).distinct()
    word = rf"^([^.]*[-_0-9])?({'|'.join(TELLING)})([-_0-9][^.]*)?(\.|$)"
    return hosts.select(F.explode(_domains(F.col("host"))).alias("key")).where(F.col("key").rlike(word)).distinct()


def _fits(host: Column, path: Column, rule: str) -> Column:
    name, _, start = rule.partition("/")
    return ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + start))


def filter_urls(pages: DataFrame, rules: dict[str, str], blocked: list[str] | DataFrame, key: str = "page_id",
                url: str = "url") -> DataFrame:
    """Judge each URL: (key, host, path, rule, verdict).

    `rules` maps `domain/path` to allow or block. A rule fits its domain and
    all below it if the URL's path starts with the rule's path; the longest
    one wins, by its text for equally long ones. Without a rule, a URL is
    blocked if its host or a domain above it is in `blocked` (a list, or a
    DataFrame with a column `key`). Rows keep their number; a null URL has an
    empty host and path and is allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    split = pages.select(key, host.alias("host"), path.alias("path"))
    listed = blocked if isinstance(blocked, DataFrame) else spark.createDataFrame([(b,) for b in blocked], "key string")
    hosts = split.select("host").distinct()
    cascade = BloomCascade(listed, hosts.select(F.explode(_domains(F.col("host"))).alias("key")))
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    pick = F.lit(None).cast("string")
    for rule in reversed(ordered):
        pick = F.when(_fits(F.col("host"), F.col("path"), rule), F.lit(rule)).otherwise(pick)
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    inside = F.exists(_domains(F.col("host")), cascade.contains)
    return split.withColumn("rule", pick).select(
        key, "host", "path", "rule",
        F.coalesce(said, F.when(inside, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))
