"""URL filters: rules for hosts and paths, and a list of single pages.

Both lists may be long.  Every key that a URL could be listed under is first looked up in a
blocked Bloom filter, whose blocks of 512 bits are few enough to send to every machine whatever
the size of the lists.  Keys that pass are joined exactly with the lists, which removes the false
positives.  A longer list only lets more keys through to that join.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the filter, 64 bytes each: 4 MB in all, good for some three million keys.
BLOCKS = 1 << 16
WORDS = 8


def host(url: str = "url") -> Column:
    """What stands between :// and the path, with A-Z in lower case; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: str = "url") -> Column:
    """Host and path without www., file ending or final slash, so that one page has one name."""
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"(\.html?|/)$", ""))


def judged(pages: DataFrame, rules: DataFrame, listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host and all
    subdomains, if the path starts with the rule's; the longest wins, host and path taken together.
    Where none fits, pages whose canonical URL is in ``listed`` (url) are blocked, all others
    allowed.  A URL that is null or has no :// fits no rule and is allowed.
    """
    entries = rules.select(F.concat("host", "path").alias("key"), "verdict").union(
        listed.where(host() != "").select(F.concat(F.lit("="), canonical()), F.lit("listed"))).distinct()
    # Rules' paths differ in length by a few thousand characters at most.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    # So do the numbers of labels in their hosts; other parts of a host can't be in the list.
    depths = sorted(r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect())
    rows = pages.select("page_id", "url", host().alias("host"), path().alias("path"), canonical().alias("name"))
    labels = F.size(F.split("host", r"\."))
    suffixes = F.array(*[F.when(labels >= n, F.substring_index("host", ".", -n)) for n in depths]).cast("array<string>")
    hosts = F.filter(suffixes, lambda h: h.isNotNull())
    starts = F.array_distinct(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths]))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.filter(starts, lambda s: s.isNotNull()), lambda s: F.concat(h, s))))
    keys = F.when(F.col("host") != "", F.concat(keys, F.array(F.concat(F.lit("="), "name")))).otherwise(F.array().cast("array<string>"))
    # Beside its keys each page has one row without any, which stays whatever is found.
    asked = rows.select("page_id", "url", "host", "path", F.explode(F.concat(F.array(F.lit(None).cast("string")), keys)).alias("key"))
    hits = _possible(asked.where("key is not null"), entries).join(entries, "key")
    columns = ["page_id", "url", "host", "path", "key", "verdict"]
    found = hits.select(columns).union(asked.where("key is null").withColumn("verdict", F.lit(None).cast("string")).select(columns))
    rule = F.when(F.col("verdict") != "listed", F.struct(F.length("key").alias("length"), "key", "verdict"))
    best = found.groupBy("page_id", "url", "host", "path").agg(
        F.max(rule).alias("best"), F.count_if(F.col("key").isNull()).cast("int").alias("rows"),
        F.coalesce(F.bool_or(F.col("verdict") == "listed"), F.lit(False)).alias("listed"))
    verdict = F.coalesce("best.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return best.select("page_id", "host", "path", F.col("best.key").alias("rule"), verdict.alias("verdict"),
                       F.explode(F.array_repeat(F.lit(0), F.col("rows"))).alias("copy")).drop("copy")


def _bits(key: str = "key") -> list[Column]:
    """The block of a key, and the bit it sets in each of the block's words."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 1), {6 * i}) & 63 as int))").alias(f"b{i}") for i in range(WORDS)]
    return [F.pmod(F.xxhash64(key), F.lit(BLOCKS)).alias("block"), *bits]


def _possible(asked: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``asked`` whose key may be in ``entries``: all that are, and few others."""
    bits = entries.select(*_bits()).groupBy("block").agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(WORDS)])
    tested = asked.select("*", *_bits()).join(F.broadcast(bits), "block")
    inside = functools.reduce(Column.__and__, [F.col(f"w{i}").bitwiseAND(F.col(f"b{i}")) != 0 for i in range(WORDS)])
    return tested.where(inside).select(asked.columns)
