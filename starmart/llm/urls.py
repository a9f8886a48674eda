"""URL filter: path rules first, then exact membership of the host in a block list.

The list is held as a Bloom filter cascade. The first filter encodes the listed
keys; the second one those unlisted keys of the corpus that the first lets
through by mistake; the third the listed keys that the second catches by
mistake, and so on until no key is left. As the corpus's complete set of keys
took part, the answer is exact for each of them, and no page row is joined.

A filter holds at most ``keys_per_filter`` listed keys, which bounds what is
sent to every executor. Longer lists are split by a hash of the key, with one
pass over the pages for each part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BITS_PER_KEY, HASHES = 10, 6

#: (verdict, host and path); a rule holds for its host and all subdomains.
DEFAULT_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
                 ("block", "com/de/"))


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty if it is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits, NULL if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (F.col(host) == rule_host) | F.endswith(F.col(host), F.lit(f".{rule_host}"))
        fits.append(F.when(on_host & F.startswith(F.col(path), F.lit(slash + rule_path)),
                           F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


# -- the cascade -----------------------------------------------------------------------------


def _positions(key: str, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(key), F.lit(level * HASHES + i)), F.lit(bits)) for i in range(HASHES)]


def _filter_of(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's words of 64 bits in order."""
    words = (keys.select(F.explode(F.array(*_positions("key", level, bits))).alias("at"))
             .groupBy(F.floor(F.col("at") / 64).alias("id"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("word")))
    dense = keys.sparkSession.range(bits // 64).join(words, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return dense.agg(F.transform(ordered, lambda x: x["word"]).alias("words")).checkpoint()


def _passes(key: str, level: int, bits: int, words: DataFrame) -> Column:
    """Whether ``key`` is in the filter, or seems to be."""
    held = words.scalar()
    return reduce(and_, [F.getbit(F.get(held, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1
                         for at in _positions(key, level, bits)])


def cascade(keys: DataFrame, column: str) -> Column:
    """Membership of ``column`` in the listed ones of ``keys`` (key, listed), exact for every key in it."""
    inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
    levels = []
    while n := inside.count():
        bits = -(-n * BITS_PER_KEY // 64) * 64
        level = len(levels)
        words = _filter_of(inside, level, bits)
        levels.append(_passes(column, level, bits, words))
        inside, outside = outside.where(_passes("key", level, bits, words)).checkpoint(), inside
    member = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        member = F.when(levels[level], member).otherwise(F.lit(level % 2 == 1))
    return member


def flag_listed(pages: DataFrame, column: str, listed: DataFrame, out: str = "listed",
                keys_per_filter: int = 8_000_000) -> DataFrame:
    """``pages`` with a boolean ``out``: whether ``column`` is a ``key`` of ``listed``.

    NULL is never listed. Listed keys that no page has are ignored, repeated ones count once.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    marks = (pages.select(F.col(column).alias("key"), F.lit(0).alias("mark"), F.lit(1).alias("seen"))
             .unionByName(listed.select("key", F.lit(1).alias("mark"), F.lit(0).alias("seen"))))
    keys = (marks.where(F.col("key").isNotNull()).groupBy("key")
            .agg((F.max("mark") == 1).alias("listed"), F.max("seen").alias("seen")).where("seen = 1").checkpoint())
    parts = max(1, -(-keys.where("listed").count() // keys_per_filter))

    def part_of(name: str, i: int) -> Column:
        return F.coalesce(F.pmod(F.xxhash64(F.col(name), F.lit("part")), F.lit(parts)), F.lit(0)) == i

    return reduce(DataFrame.unionByName, [
        pages.where(part_of(column, i)).withColumn(
            out, F.col(column).isNotNull() & cascade(keys.where(part_of("key", i)), column)) for i in range(parts)])


def judge_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``, which has page_id and url.

    The longest fitting rule decides; without one, a host in ``blocked_hosts`` (key) is blocked
    and any other allowed. Repeated rows each give a row; no host is the empty host.
    """
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    return (flag_listed(parsed, "host", blocked_hosts)
            .withColumn("fit", longest_rule("host", "path", rules))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")))


def insecure_hosts(pages: DataFrame) -> DataFrame:
    """(key) of the hosts that never serve a page over https, by the urls of ``pages``."""
    host, _ = host_and_path("url")
    return (pages.select(host.alias("key"), F.lower("url").startswith("https://").alias("secure"))
            .where("key != ''").groupBy("key").agg(F.max("secure").alias("secure")).where("not secure").select("key"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url, with the hosts that never use https as block list."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return judge_urls(pages, insecure_hosts(pages))
