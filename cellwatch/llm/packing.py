"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence, and a grouping genetic
algorithm places the pieces: a solution is a set of bins, and crossover hands on
whole bins. Blocks of pieces are packed apart from each other; each block is
evolved on several islands, which swap their best solutions between epochs.
"""

from __future__ import annotations

import base64
import json
import os
import random
import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored

SEQUENCE = 2048
END_OF_TEXT = 0
# Pieces that are packed together. Larger blocks waste less (at most about one
# sequence for each), smaller ones spread over more tasks.
BLOCK = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
OFFSPRING = 12
# How the tokenizer splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE_RUN = re.compile(r"\s\s")
MAX_CACHED_WORDS = 400_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Byte-level BPE that encodes each distinct word once.

    A text in which no two spaces meet splits into tokens at every space, so its
    words can be looked up one by one; other texts are encoded as a whole. Texts
    that hold an added token of the full tokenizer file are encoded by that.
    """

    def __init__(self, ranks_file: str, full_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.full_file, self.full = full_file, None
        with open(full_file, encoding="utf-8") as described:
            self.added = [t["content"] for t in json.load(described).get("added_tokens", [])]

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def _encode_added(self, text: str) -> bytes:
        from tokenizers import Tokenizer

        self.full = self.full or Tokenizer.from_file(self.full_file)
        return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= MAX_CACHED_WORDS:
            self.known.clear()
        ids = self.known[word] = self._encode(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            return self._encode_added(text)
        if SPACE_RUN.search(text):
            return self._encode(text)
        first, *words = text.split(" ")
        if words and words[-1] == "":
            return self._encode(text)
        known, learn = self.known.get, self._learn
        return b"".join([self._encode(first), *[known(w) or learn(w) for w in words]])


@cache
def _tokenizer(folder: str) -> WordTokenizer:
    return WordTokenizer(*(os.path.join(folder, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json")))


def cut_documents(documents: DataFrame, tokenizer_folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence.

    A document is its text's tokens and an end token. A longer one is cut into
    full sequences from its end, so only its first piece may be shorter. Returns
    doc_id, piece, start (tokens before it), length and the CRC-32 of its ids. A
    null text counts as empty: one piece that holds the end token alone.
    """
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_folder)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % sequence or sequence, total + 1, sequence)]
                rows += [
                    (doc, n, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                ]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(sizes: Sequence[int], items: Iterable[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add items, largest first, each to the fullest bin that has room, else to a new one."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has exactly r left
    for at, held in enumerate(bins):
        room = capacity - sum(sizes[i] for i in held)
        by_room.setdefault(room, []).append(at)
        rooms |= 1 << room
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room.setdefault(room - size, []).append(at)
        rooms |= 1 << (room - size)
    return bins


def _fitness(sizes: Sequence[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, the more uneven the filling the better."""
    return len(bins), -sum((sum(sizes[i] for i in held) / capacity) ** 2 for held in bins)


def crossover(
    sizes: Sequence[int], mother: list[list[int]], father: list[list[int]], capacity: int, rng: random.Random
) -> list[list[int]]:
    """Inject well-filled bins of one parent into the other.

    Bins that hold an injected item are dissolved; their other items, and those of
    a few poorly filled bins, are placed again by best fit.
    """
    filled = lambda held: sum(sizes[i] for i in held)
    full = sorted(father, key=lambda held: -filled(held) - rng.random() * capacity * 0.02)
    given = full[: max(1, int(len(full) * rng.uniform(0.2, 0.6)))]
    taken = {i for held in given for i in held}
    kept, displaced = [], []
    for held in mother:
        if taken.isdisjoint(held):
            kept.append(held)
        else:
            displaced += [i for i in held if i not in taken]
    kept.sort(key=filled)
    loose = int(len(kept) * rng.uniform(0, 0.2))
    displaced += [i for held in kept[:loose] for i in held]
    return best_fit(sizes, displaced, [list(held) for held in (*given, *kept[loose:])], capacity)


def evolve(
    sizes: Sequence[int], elites: Sequence[list[list[int]]], capacity: int, seed: int, offspring: int = OFFSPRING
) -> list[list[int]]:
    """Run one epoch on one island, starting from the elites it was sent; returns the best solution."""
    rng = random.Random(seed)
    everything = range(len(sizes))
    population = [*elites, best_fit(sizes, everything, [], capacity)]
    while len(population) < POPULATION:
        shuffled = rng.sample(everything, len(sizes))
        head = shuffled[: len(shuffled) // 8]
        population.append(best_fit(sizes, shuffled[len(head) :], best_fit(sizes, head, [], capacity), capacity))
    scored = sorted(((_fitness(sizes, bins, capacity), n, bins) for n, bins in enumerate(population)), key=lambda s: s[:2])
    least = -(-sum(sizes) // capacity)
    for n in range(offspring):
        if scored[0][0][0] == least:
            break
        mother, father = rng.sample(scored, 2)
        child = crossover(sizes, mother[2], father[2], capacity, rng)
        scored.append((_fitness(sizes, child, capacity), len(population) + n, child))
        scored = sorted(scored, key=lambda s: s[:2])[:POPULATION]
    return scored[0][2]


def _as_bins(places: Sequence[int]) -> list[list[int]]:
    bins: dict[int, list[int]] = {}
    for item, place in enumerate(places):
        bins.setdefault(int(place), []).append(item)
    return list(bins.values())


def _as_places(bins: list[list[int]], n: int) -> np.ndarray:
    places = np.empty(n, dtype=np.int32)
    for number, held in enumerate(bins):
        places[held] = number
    return places


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, block: int = BLOCK) -> DataFrame:
    """Place pieces in sequences; adds sequence_id and offset, gapless from 0 in every sequence.

    ``pieces`` must be a stored table, so that a repeated task sees the same rows.
    """
    whole = pieces.where(F.col("length") == sequence).withColumns(
        {"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )
    rest = pieces.where(F.col("length") < sequence)
    count = rest.count()
    blocks = max(1, -(-count // block))
    names = [c for c in pieces.columns]

    def gather(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows)
            for at in range(0, len(rows), 2 * block):
                part = rows.iloc[at : at + 2 * block]
                yield pd.DataFrame({c: [part[c].to_numpy()] for c in names})

    arrays = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in pieces.schema.fields)
    dealt = rest.repartition(blocks).mapInPandas(gather, arrays).withColumn("block", F.monotonically_increasing_id())
    dealt = stored(dealt, "blocks")

    sizes = dealt.select("block", "length", F.array().cast("array<array<int>>").alias("elites"))
    islands = sizes.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    for epoch in range(EPOCHS):

        def run(batches: Iterable[pd.DataFrame], epoch: int = epoch) -> Iterable[pd.DataFrame]:
            for batch in batches:
                for number, lengths, elites, island in zip(*(batch[c] for c in ("block", "length", "elites", "island")), strict=True):
                    lengths = [int(x) for x in lengths]
                    seed = zlib.crc32(f"{number}:{island}:{epoch}".encode())
                    best = evolve(lengths, [_as_bins(e) for e in elites], sequence, seed)
                    yield pd.DataFrame(
                        {"block": [number], "island": [island], "bins": [len(best)], "places": [_as_places(best, len(lengths))]}
                    )

        spread = islands.repartition(blocks * ISLANDS, "block", "island")
        best = stored(spread.mapInPandas(run, "block long, island int, bins int, places array<int>"), "islands")
        # Each island goes on with its own best solution and its neighbour's.
        moved = best.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "places").union(
            best.select("block", "island", "places")
        )
        elites = moved.groupBy("block", "island").agg(F.collect_list("places").alias("elites"))
        islands = dealt.select("block", "length").join(elites, "block")
    chosen = best.groupBy("block").agg(F.min_by("places", F.struct("bins", "island")).alias("places"))

    def lay_out(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                out = pd.DataFrame({c: row[c] for c in names})
                place = np.asarray(row["places"], dtype=np.int64)
                # Block numbers start a range for each partition and stay below 2**40.
                out["sequence_id"] = row["block"] * 2**20 + place
                out["offset"] = out.groupby("sequence_id")["length"].cumsum() - out["length"]
                yield out

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    packed = dealt.join(chosen, "block").mapInPandas(lay_out, f"{kinds}, sequence_id long, offset long")
    return packed.unionByName(whole)


def pack_documents(documents: DataFrame, tokenizer_folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pack all documents into as few sequences as the search finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Repeated rows are packed like any others. Other
    columns are ignored.
    """
    return pack_pieces(stored(cut_documents(documents, tokenizer_folder, sequence), "pieces"), sequence)
