"""Benchmark passages found in training documents despite changed words.

Spaced seeds are masks over a window of words: only the marked places are hashed,
so a hit survives substitutions at the others. Every hit is then checked by
comparing the words around it one by one. However the changed words are spread,
as long as they are no more than a quarter, one of the masks fits between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import sent_if_small, stored
from cellwatch.llm.words import computed, word_hashes

# 1: hashed, 0: ignored. In 10 to 20 words with any quarter of them changed, one of these
# meets no changed word at some place; with five marks instead of four it takes four masks.
MASKS = ("1111", "1100101")
# Items of fewer words are too short to tell a leak from chance.
LEAST_WORDS = 10
# Words compared around a hit, and the share of them that must be equal.
WINDOW = 20
SIMILARITY = 0.75
# Benchmark seeds sent to the executors at once, about 0.5 KB each with their item's words.
MAX_SEEDS = 50_000


def _seeds(words: str) -> Column:
    """The seeds of a text under every mask: structs of mask, at (the first word's place) and seed."""

    def under(mask: int) -> Column:
        marked = [k for k, use in enumerate(MASKS[mask]) if use == "1"]
        last = F.size(words) - len(MASKS[mask])
        places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        hashed = lambda i: F.xxhash64(F.lit(mask), *[F.get(words, i + k) for k in marked])
        return F.transform(places, lambda i: F.struct(F.lit(mask).alias("mask"), i.alias("at"), hashed(i).alias("seed")))

    return F.concat(*map(under, range(len(MASKS))))


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of every benchmark item: item_id, _item (its word hashes), _mask, _at, _seed."""
    items = benchmark.select("item_id", "text").where("text is not null").dropDuplicates()
    items = computed(items, "_item", word_hashes(F.lower("text"))).where(F.size("_item") >= LEAST_WORDS)
    return items.select("item_id", "_item", F.inline(_seeds("_item")).alias("_mask", "_at", "_seed"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str) -> DataFrame:
    """Benchmark items that occur in documents, with up to a quarter of the words changed.

    Returns ``key`` (a column of ``documents``), item_id, similarity (the highest
    share of equal words in a window that holds a hit) and position (the word at which
    the item would start), one row per key and item. Case is ignored. Null texts,
    and items of fewer than ten words, match nothing.
    """
    seeds = stored(benchmark_seeds(benchmark), "benchmark-seeds")
    blocks = max(1, -(-seeds.count() // MAX_SEEDS))

    texts = computed(documents.select(F.col(key).alias("_key"), "text"), "_words", word_hashes(F.lower("text"))).drop("text")
    placed = texts.select("_key", "_words", F.inline(_seeds("_words")).alias("_own_mask", "_place", "_seed"))

    # All windows of the item that hold the whole seed are compared, and the best one counts.
    width = F.least(F.lit(WINDOW), F.size("_item"))
    span = F.element_at(F.array(*[F.lit(len(m)) for m in MASKS]), F.col("_mask") + 1)
    first = F.greatest(F.lit(0), F.col("_at") + span - width)
    last = F.least(F.col("_at"), F.size("_item") - width)
    shift = F.col("_place") - F.col("_at")
    same = F.transform(F.sequence(first, last + width - 1), lambda j: F.coalesce(F.get("_item", j) == F.get("_words", j + shift), F.lit(False)))
    equal = F.array_max(
        F.transform(F.sequence(F.lit(1), last - first + 1), lambda i: F.size(F.filter(F.slice("_same", i, width), lambda e: e)))
    )

    def hits(block: int) -> DataFrame:
        # At most about MAX_SEEDS rows: a benchmark of any size is searched block by block.
        part = seeds.where(F.pmod(F.xxhash64("_seed"), F.lit(blocks)) == block)
        found = placed.join(F.broadcast(part), "_seed")
        compared = computed(found, "_same", same)
        return compared.select("_key", "item_id", (equal / width).alias("similarity"), shift.alias("position"))

    checked = reduce(DataFrame.union, map(hits, range(blocks))).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct("similarity", "position"), F.struct("similarity", -F.col("position"))).alias("best")
    return checked.groupBy(F.col("_key").alias(key), "item_id").agg(best).select(key, "item_id", "best.*")


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with the columns they came with."""
    rows = documents.select("text", F.struct("*").alias("_row")).withColumn("_text_key", F.sha1("text"))
    leaked = stored(find_leaks(rows, benchmark, "_text_key").select("_text_key").distinct(), "leaked")
    return rows.join(sent_if_small(leaked), "_text_key", "left_anti").select("_row.*")
