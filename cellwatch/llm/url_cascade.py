"""URL rules and block lists judged with Bloom filter cascades.

A cascade answers "is this key listed?" exactly for every key of a known
universe. Level 0 is a Bloom filter of the listed keys; level 1 holds the
unlisted keys that level 0 wrongly accepts; level 2 the listed keys that level 1
wrongly accepts, and so on until a level has no false positive. A key is listed
if the first level that rejects it is an odd one. The filters take about two
bytes for each listed key, so tasks carry them along and pages never meet the
list in a join.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored

BITS_PER_KEY = 12
HASHES = 8
# A list whose filters would take more than this is joined instead of sent to the executors.
MAX_FILTER_BYTES = 64 * 1024 * 1024
# Keys that no level parts have equal 128-bit hashes.
MAX_LEVELS = 64


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def candidate_keys(host: Column, path: Column, prefix_lengths: Sequence[int]) -> Column:
    """Every key a list could hold for a URL, longest first.

    A key is the host or a parent domain of it, followed by a prefix of the path.
    ``prefix_lengths`` are the path lengths that occur in the lists; 0 stands for
    a host without a path.
    """
    labels = F.split(host, r"\.", -1)
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*[F.lit(n) for n in sorted(set(prefix_lengths))])
    fitting = F.filter(lengths, lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(fitting, lambda n: F.concat(d, path.substr(F.lit(1), n)))))
    by_length = F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k")))
    return F.transform(F.array_sort(F.array_distinct(by_length)), lambda s: s["k"])


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key."""
    return [_hash("a", key).alias("h1"), _hash("b", key).alias("h2")]


def _hash(salt: str, key: Column) -> Column:
    return F.xxhash64(F.lit(salt), key)


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, words: int) -> np.ndarray:
    """Bit positions of each key in the filter of a level, one row per key."""
    salt = np.uint64((level * 0x9E3779B97F4A7C15 + 1) & 0xFFFFFFFFFFFFFFFF)
    a = h1.astype(np.uint64) ^ salt
    a = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    b = ((h2.astype(np.uint64) + salt) * np.uint64(0x94D049BB133111EB)) | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    mixed = a[:, None] + steps[None, :] * b[:, None]
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(words * 64)).astype(np.int64)


@dataclass(frozen=True)
class Cascade:
    """The Bloom filters of a list, each an array of 64-bit words."""

    levels: tuple[np.ndarray, ...]

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for the keys of the universe."""
        listed = np.zeros(len(h1), dtype=bool)
        open_keys = np.arange(len(h1))
        for number, words in enumerate(self.levels):
            hit = self._accepts(number, words, h1[open_keys], h2[open_keys])
            listed[open_keys[~hit]] = number % 2 == 1
            open_keys = open_keys[hit]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed

    def reaches(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether every level so far accepts a key."""
        hit = np.ones(len(h1), dtype=bool)
        for number, words in enumerate(self.levels):
            hit &= self._accepts(number, words, h1, h2)
        return hit

    @staticmethod
    def _accepts(number: int, words: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        if not len(h1):
            return np.zeros(0, dtype=bool)
        at = _positions(h1, h2, number, len(words))
        bits = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
        return bits.all(axis=1)


def _level(keys: DataFrame, number: int, size: int) -> np.ndarray:
    """The Bloom filter of ``keys``: tasks set bits, Spark merges them word by word."""
    words = max(1, -(-size * BITS_PER_KEY // 64))

    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            at = _positions(batch["h1"].to_numpy(), batch["h2"].to_numpy(), number, words).ravel()
            word, where = np.unique(at >> 6, return_inverse=True)
            bits = np.zeros(len(word), dtype=np.uint64)
            np.bitwise_or.at(bits, where, np.uint64(1) << (at & 63).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    merged = keys.mapInArrow(set_bits, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    rows = merged.toArrow()
    out = np.zeros(words, dtype=np.uint64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade | None:
    """The cascade of the keys in ``listed`` that tells them from all of ``universe``.

    Both have one column ``key``; nulls and repeats don't count. Returns None for
    a list whose filters would exceed ``MAX_FILTER_BYTES``.
    """
    tagged = listed.select("key", F.lit(1).alias("listed")).union(universe.select("key", F.lit(0).alias("listed")))
    keys = (
        tagged.where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")).select(*key_hashes(F.col("key")), "listed")
    )
    keys = stored(keys, "url-keys")
    cascade = Cascade(())
    encode = keys.where("listed = 1")
    size = encode.count()
    if size * BITS_PER_KEY // 8 > MAX_FILTER_BYTES:
        return None
    while size or not cascade.levels:
        number = len(cascade.levels)
        if number == MAX_LEVELS:
            raise ValueError("listed and unlisted keys share their hashes")
        cascade = Cascade((*cascade.levels, _level(encode, number, size)))
        reaches = F.pandas_udf(lambda a, b, c=cascade: pd.Series(c.reaches(a.to_numpy(), b.to_numpy())), "boolean")
        encode = keys.where((F.col("listed") == number % 2) & reaches("h1", "h2"))
        size = encode.count()
    return cascade


def _first_listed(urls: DataFrame, cascade: Cascade | None, listed: DataFrame, name: str) -> DataFrame:
    """Add column ``name``: the first of ``keys`` that is listed, or null."""
    if cascade is None:
        found = (
            urls.select(F.explode(F.array_distinct("keys")).alias("key")).distinct().join(listed.distinct(), "key", "left_semi")
        )
        hits = urls.select("row_key", F.posexplode("keys").alias("at", "key")).join(found, "key")
        first = hits.groupBy("row_key").agg(F.min_by("key", "at").alias(name))
        return urls.join(first, "row_key", "left")
    carried = urls.sparkSession.sparkContext.broadcast(cascade)

    @F.arrow_udf("int")
    def first(h1: pa.Array, h2: pa.Array) -> pa.Array:
        ends = h1.offsets.to_numpy()
        hit = carried.value.contains(h1.flatten().to_numpy(), h2.flatten().to_numpy())
        hits = np.flatnonzero(hit) + ends[0]
        at = np.searchsorted(hits, ends[:-1])
        nearest = np.append(hits, np.iinfo(np.int64).max)[at]
        return pa.array(np.where(nearest < ends[1:], nearest - ends[:-1] + 1, 0).astype(np.int32))

    hashes = F.transform("keys", partial(_hash, "a")), F.transform("keys", partial(_hash, "b"))
    place = f"{name}_place"
    return urls.withColumn(place, first(*hashes)).withColumn(name, F.expr(f"get(keys, {place} - 1)")).drop(place)


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked: DataFrame) -> DataFrame:
    """Judge the URL of every page by prefix rules and a list of blocked domains.

    ``rules`` maps a host followed by a path prefix, such as ``example.org/es/``,
    to ``allow`` or ``block``. A rule fits its host and all subdomains if the
    path starts with its prefix; the longest fitting rule decides. Pages that no
    rule fits are blocked if ``blocked`` (column ``key``) has their host or a
    parent domain, else allowed.

    Two cascades hold the lists: one the rules, one everything that blocks. Their
    universe is every key that some page's URL yields, so each answer is exact.

    Returns page_id, host, path, rule (null if none fits) and verdict, one row per
    row of ``pages``. A null URL, or one without ``://``, has an empty host and
    path and is allowed unless a rule says otherwise. Other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    lengths = sorted({0, *(len(r) - r.find("/") if "/" in r else 0 for r in rules)})
    urls = (
        pages.select("page_id", "url")
        .withColumns({"host": host, "path": path})
        .withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
        .drop("url")
    )
    rule_keys = spark.createDataFrame([(r,) for r in rules], "key string")
    blocking = spark.createDataFrame([(r,) for r, v in rules.items() if v == "block"], "key string").union(
        blocked.select("key")
    )
    universe = stored(urls.select(F.explode("keys").alias("key")).distinct(), "url-universe")
    of_rules, of_blocking = build_cascade(rule_keys, universe), build_cascade(blocking, universe)
    if of_rules is None or of_blocking is None:
        urls = stored(urls.withColumn("row_key", F.monotonically_increasing_id()), "urls")
    urls = _first_listed(urls, of_rules, rule_keys, "rule")
    # The rule that fits is the only key that counts; without one, the plain domains do.
    own = F.when(F.col("rule").isNotNull(), F.array("rule")).otherwise(F.filter("keys", lambda k: ~F.contains(k, F.lit("/"))))
    urls = _first_listed(urls.withColumn("keys", own), of_blocking, blocking, "block_key")
    verdict = F.when(F.col("block_key").isNotNull(), "block").otherwise("allow")
    return urls.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def domains_with_words(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Domains named by one of ``words``: each starts at a label in which a word occurs, however many follow."""
    host, _ = url_parts(F.col("url"))
    labels = F.split("host", r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    found = pages.select(host.alias("host")).distinct().select(F.explode(domains).alias("key")).distinct()
    return found.where(F.regexp_extract("key", r"^[^.]*", 0).rlike("|".join(words)))
