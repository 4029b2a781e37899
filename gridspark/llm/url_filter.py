"""URL filter: ordered host and path rules, then a cascade of Bloom filters.

A blocklist of keys (hosts) is encoded so that membership is exact for every
key of the corpus, without joining the corpus to the list. Level 1 is a Bloom
filter of the listed keys. The corpus's unlisted keys that it wrongly accepts
are encoded in level 2, the listed keys that level 2 wrongly accepts in level
3, and so on until a level accepts no key wrongly. A key is listed if the
number of levels that accept it in a row is odd. This is exact because the
levels are built over the complete set of keys in the corpus.

Everything is DataFrame expressions. A filter is one array value that Spark
hands to the tasks. Where a level would hold more than ``slice_keys``,
keys are split by hash and the table passes one bounded cascade after the other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.text import lower_ascii
from gridspark.session import reliable_checkpoint

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Words that name advertising, gambling, pharmacy, adult and spam hosts.
UNWANTED_NAMES = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "xxx"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    A rule such as ``example.org/en/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(fits)
    return fits


def _bits(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]


def _filter_of(keys: DataFrame, level: int, size: int, hashes: int) -> DataFrame:
    """A Bloom filter of ``key`` as one row: ``words``, an array of 64-bit words."""
    spark = keys.sparkSession
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), level, size, hashes))).alias("bit"))
    words = bits.selectExpr("bit div 64 AS word", "shiftleft(1L, cast(bit % 64 AS int)) AS mask")
    words = words.union(spark.range(size // 64).selectExpr("id", "0L"))
    words = words.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("word", "mask")))
    return reliable_checkpoint(words.agg(F.transform(ordered, lambda w: w["mask"]).alias("words")))


def _accepts(words: DataFrame, key: Column, level: int, size: int, hashes: int) -> Column:
    array = words.select("words").scalar()

    def is_set(bit: Column) -> Column:
        word = F.get(array, F.floor(bit / 64).cast("int"))
        return F.call_function("shiftrightunsigned", word, (bit % 64).cast("int")).bitwiseAND(F.lit(1)) == 1

    return reduce(Column.__and__, map(is_set, _bits(key, level, size, hashes)))


def cascade(universe: DataFrame, hashes: int = 6, bits_per_key: int = 9):
    """A test for membership that is exact for every key of ``universe``.

    ``universe`` has distinct ``key`` and a boolean ``listed``. Returns a
    function from a key column to a boolean column.
    """
    levels = []
    inside, outside = universe.filter("listed").select("key"), universe.filter("NOT listed").select("key")
    while (n := inside.count()):
        level, size = len(levels), 64 * math.ceil(n * bits_per_key / 64)
        words = _filter_of(inside, level, size, hashes)
        levels.append((words, size))
        wrong = reliable_checkpoint(outside.filter(_accepts(words, F.col("key"), level, size, hashes)))
        inside, outside = wrong, inside

    def member(key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(range(len(levels))):
            words, size = levels[level]
            answer = _accepts(words, key, level, size, hashes) & ~answer
        return answer

    return member


def flag_listed(rows: DataFrame, key_col: str, listed: DataFrame, flag: str, slice_keys: int = 4_000_000) -> DataFrame:
    """``rows`` with the boolean column ``flag``: whether ``key_col`` is in ``listed``.

    ``listed`` has one column of keys; keys that ``rows`` lacks and repeated or
    null keys change nothing. A null key is never listed. ``slice_keys``
    bounds the keys per level, hence the size of what tasks receive: the
    listed ones and the unlisted ones that a level accepts, about one in 75.
    """
    known = listed.toDF("key").filter("key IS NOT NULL").withColumn("listed", F.lit(True))
    universe = rows.select(F.col(key_col).alias("key"), F.lit(False).alias("listed")).filter("key IS NOT NULL")
    universe = reliable_checkpoint(universe.distinct().union(known.distinct())
                                   .groupBy("key").agg(F.bool_or("listed").alias("listed")))
    n_listed, n_other = universe.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    slices = max(1, math.ceil(max(n_listed, n_other / 50) / slice_keys))
    part = F.pmod(F.xxhash64(F.lit("slice"), F.col("key")), F.lit(slices))
    out = rows.withColumn(flag, F.lit(False))
    for i in range(slices):
        member = cascade(universe.filter(part == i))
        own = F.pmod(F.xxhash64(F.lit("slice"), F.col(key_col)), F.lit(slices)) == i
        out = out.withColumn(flag, F.when(own, F.coalesce(member(F.col(key_col)), F.lit(False))).otherwise(F.col(flag)))
        if slices > 1:
            out = reliable_checkpoint(out)
    return out


def unwanted_hosts(hosts: DataFrame, names: list[str] = UNWANTED_NAMES) -> DataFrame:
    """Those of ``hosts`` with one of ``names`` as a whole word between dots and hyphens."""
    return hosts.filter(F.col("host").rlike(r"(^|[.-])(" + "|".join(names) + r")([.-]|$)")).select("host")


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """For each row of ``pages``: (page_id, host, path, rule, verdict, listed).

    The verdict is that of the longest rule that fits. Where none does, hosts
    in ``listed`` (by default the corpus's own hosts with unwanted names) are
    blocked and others allowed. A url that is null or has no ``://`` has an
    empty host and path and is allowed.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    if listed is None:
        listed = unwanted_hosts(urls.select("host").distinct())
    judged = flag_listed(urls, "host", listed, "listed").withColumn(
        "fits", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fits.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"), "listed")
