"""URL filter: a few host and path rules first, then a large block list held as a cascade of Bloom filters.

The first filter of the cascade holds the listed keys.  Some unlisted keys pass it by chance; the
second filter holds exactly those, the third the listed keys that pass the second, and so on until
no key passes wrongly.  As every key of the corpus took part, a look-up is exact for each of them
and needs no join with the list: the level at which a key first fails tells on which side it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.session import scratch_path

BITS_PER_KEY = 10
HASHES = 6
MAX_LEVELS = 64
# Largest first filter, in bits (64 MB).  A longer list is cut by hash into shards with a cascade each.
SHARD_BITS = 1 << 29

# Made to show what a title of a junk page looks like: shouting, or strings of symbols.
JUNK_TITLE = r"!!|[#*$%&]{3}"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``action`` for a host with its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


SITE_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
              Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty when it is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty when it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(first: np.ndarray, second: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Bit positions of each key at one level; one row per hash."""
    salt = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    a, b = (first ^ salt) * np.uint64(0xBF58476D1CE4E5B9), (second + salt) * np.uint64(0x94D049BB133111EB)
    a, b = a ^ (a >> np.uint64(32)), (b ^ (b >> np.uint64(32))) | np.uint64(1)
    return np.stack([(a + np.uint64(i) * b) % np.uint64(n_bits) for i in range(HASHES)])


def _levels_passed(levels: list[np.ndarray], first: pa.Array, second: pa.Array) -> np.ndarray:
    """Number of filters that each key passes before it first fails one."""
    a, b = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (first, second))
    passed, left = np.zeros(len(a), np.int32), np.arange(len(a))
    for level, bits in enumerate(levels):
        at = _positions(a[left], b[left], level, 8 * len(bits))
        left = left[((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)]
        passed[left] += 1
    return passed


def _filter_of(keys: DataFrame, level: int, n_keys: int) -> np.ndarray:
    """A Bloom filter of ``keys``: each partition finds its own set bytes, Spark merges them."""
    n_bits = 64 * max(1, -(-n_keys * BITS_PER_KEY // 64))

    def own_bytes(batches):
        for batch in batches:
            a, b = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in batch.columns)
            at = _positions(a, b, level, n_bits).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(3)).astype(np.int64)),
                                              pa.array(np.left_shift(1, (at & np.uint64(7)).astype(np.int32)).astype(np.int32))], ["at", "bits"])

    merged = (keys.select("first", "second").mapInArrow(own_bytes, "at long, bits int")
              .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(n_bits // 8, np.uint8)
    bits[merged["at"].to_numpy()] = merged["bits"].to_numpy()
    return bits


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """Filters that tell listed from unlisted keys without error; ``keys``: first, second (its hashes), listed."""
    spark, levels = keys.sparkSession, []
    while len(levels) < MAX_LEVELS:
        filters = spark.sparkContext.broadcast(list(levels))
        passed = F.arrow_udf(lambda a, b: pa.array(_levels_passed(filters.value, a, b)), "int")
        # those that passed every filter so far: the keys of the last one, and the wrong ones that the next has to hold
        wrong = keys.where(F.col("listed") == F.lit(len(levels) % 2 == 0))
        wrong = wrong.where(passed("first", "second") == len(levels)) if levels else wrong
        n_wrong = wrong.count()
        if not n_wrong:
            return levels
        levels.append(_filter_of(wrong, len(levels), n_wrong))
    raise RuntimeError("two keys share both hashes, so no cascade can tell them apart")


def is_listed(df: DataFrame, key: Column, listed_keys: DataFrame, name: str) -> DataFrame:
    """``df`` with a boolean column ``name``: whether its key is in the one column of ``listed_keys``.

    Every distinct key of ``df`` takes part in building the cascade, so the answer is exact for
    each row.  Null keys are never listed.  Repeated keys count once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "url-keys")
    column = F.col(listed_keys.columns[0])
    own = df.select(key.alias("key"), F.lit(False).alias("listed"))
    both = own.union(listed_keys.select(column, F.lit(True))).where("key is not null")
    hashes = lambda k: (F.xxhash64(k), F.xxhash64(k, F.lit(1)))
    first, second = hashes(F.col("key"))
    both.groupBy("key").agg(F.max("listed").alias("listed")).select(first.alias("first"), second.alias("second"), "listed").write.parquet(path)
    keys = spark.read.parquet(path)
    shards = max(1, -(-keys.where("listed").count() * BITS_PER_KEY // SHARD_BITS))
    parts = []
    for shard in range(shards):
        levels = spark.sparkContext.broadcast(build_cascade(keys.where(F.pmod("second", F.lit(shards)) == shard)))
        inside = F.arrow_udf(lambda a, b, levels=levels: pa.array(_levels_passed(levels.value, a, b) % 2 == 1), "boolean")
        first, second = hashes(key)
        rows = df if shards == 1 else df.where(F.pmod(F.coalesce(second, F.lit(0)), F.lit(shards)) == shard)
        parts.append(rows.withColumn(name, key.isNotNull() & inside(first, second)))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def junk_addresses(pages: DataFrame) -> DataFrame:
    """Block list gathered from the pages themselves: host and path of every page with a junk title."""
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1)
    return pages.where(title.rlike(JUNK_TITLE)).select(F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("key")).where("key <> ''")


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = SITE_RULES) -> DataFrame:
    """Page id, host, path, the rule that fits (the longest; else null) and ``allow`` or ``block``.

    Where no rule fits, a URL is blocked if its host and path are in ``listed``.  Null or
    malformed URLs have an empty host and path, fit no rule and are allowed.
    """
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = is_listed(parts, F.concat("host", "path"), listed, "listed")
    rule, action = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: (len(str(r)), str(r))):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, action = F.when(fits, str(r)).otherwise(rule), F.when(fits, r.action).otherwise(action)
    return judged.select("page_id", "host", "path", rule.alias("rule"), action.alias("verdict"))
