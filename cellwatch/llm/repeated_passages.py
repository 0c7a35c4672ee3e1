"""Removal of passages that an earlier document already has, byte by byte.

Suffixes are sorted with the difference-cover algorithm: those at two of every
three places are sorted by triples of letters, names of equal triples being sorted
in turn, and the rest are merged in. Equal passages then lie next to each other.

To spread the work, every 50-byte window is assigned to the smallest hash among
the 24-byte strings in it. Equal windows share that hash, so each range of hashes
is sorted apart, and hashes that one document alone has need no sorting at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.hashing import string_hash, sums_before, text_pieces
from cellwatch.llm.storage import Scratch, stored

LENGTH = 50
GRAM = 24
# Pieces of text (about 1 MB each) for every range of hashes.
PIECES_PER_RANGE = 4
NO_ID = np.iinfo(np.int64).max


def _names(first: np.ndarray, second: np.ndarray, third: np.ndarray, top: int) -> tuple[np.ndarray, int]:
    """Ranks of triples of letters below ``top``, and how many differ."""
    pairs = first * top + second
    if top <= 257:
        triples = pairs * top + third
        seen = np.zeros(top**3, np.int32)
        seen[triples] = 1
        ranks = np.cumsum(seen, dtype=np.int32)
        return ranks[triples].astype(np.int64) - 1, int(ranks[-1])
    if top >= 1 << 21:  # three letters don't fit 64 bits
        _, pairs = np.unique(pairs, return_inverse=True)
    distinct, names = np.unique(pairs * top + third, return_inverse=True)
    return names, len(distinct)


def suffix_array(letters: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by the difference cover {1, 2} modulo 3.

    Letters are integers of 1 or more.
    """
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(letters[i:])), dtype=np.int64)
    s = np.concatenate([letters.astype(np.int64), np.zeros(4, np.int64)])
    top = int(s.max()) + 1
    # Places 0, 3, ... are as many as places 1, 4, ..., of which the last may be the end of the text.
    m, k = -(-n // 3), n // 3 if n % 3 == 0 else -(-n // 3) - 1
    zeros, ones, twos = s[0::3][:m], s[1::3][:m], s[2::3][:m]
    after = s[3::3]
    names, distinct = _names(
        np.concatenate([ones, twos[:k]]), np.concatenate([twos, after[:k]]), np.concatenate([after[:m], s[4::3][:k]]), top
    )
    if distinct == m + k:
        rank = names + 1
        order = np.empty(m + k, np.int64)
        order[names] = np.arange(m + k)
    else:
        order = suffix_array(names + 1)
        rank = np.empty(m + k, np.int64)
        rank[order] = np.arange(1, m + k + 1)
    if n % 3 == 1:  # the end of the text comes first and is no suffix
        order = order[1:]
    of_ones, of_twos = np.append(rank[:m], 0), np.append(rank[m:], [0, 0])
    is_one = order < m
    in_ones, in_twos = order[is_one], order[~is_one] - m

    wide = n + 3
    key = zeros * wide + of_ones[:m]
    rest = np.argsort(key)
    before = np.searchsorted((ones * wide + of_twos[:m])[in_ones], key[rest])
    pair = np.concatenate([twos[:k] * top + after[:k], zeros * top + ones])
    if top * top * wide >= 1 << 62:  # two letters and a rank don't fit 64 bits together
        _, pair = np.unique(pair, return_inverse=True)
    before += np.searchsorted((pair[:k] * wide + of_ones[1 : k + 1])[in_twos], (pair[k:] * wide + of_twos[:m])[rest])
    out = np.empty(n, np.int64)
    at = before + np.arange(m)
    free = np.ones(n, bool)
    free[at] = False
    out[at], out[free] = 3 * rest, np.where(is_one, 3 * order + 1, 3 * (order - m) + 2)
    return out


def first_owner(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the ``LENGTH`` bytes at each start, the smallest owner of an equal string."""
    place = np.full(len(data), -1)
    place[starts] = np.arange(len(starts))
    letters = np.cumsum(np.bincount(data, minlength=256) > 0)  # the bytes that occur, numbered from 1
    order = place[suffix_array(letters[data])]
    order = order[order >= 0]
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 18):
        part = order[at - 1 : at + (1 << 18)]
        rows = windows[starts[part]]
        new[at : at + len(part) - 1] = (rows[1:] != rows[:-1]).any(axis=1)
    heads = np.flatnonzero(new)
    out = np.empty(len(starts), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(owners[order], heads), np.diff(np.append(heads, len(order))))
    return out


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``, without sorting that again."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Piece:
    """A few documents as one byte string, cut into runs of windows with the same smallest hash."""

    def __init__(self, data: bytes, starts: np.ndarray, ids: np.ndarray):
        self.data, self.starts, self.ids = np.frombuffer(data, np.uint8), np.asarray(starts), ids
        self.sums = sums_before(self.data)
        count = len(self.data) - LENGTH + 1
        if count <= 0:
            self.hashes, self.first, self.last, self.owner = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
            return
        places = len(self.data) - GRAM + 1
        least = string_hash(self.sums, slice(0, places), slice(GRAM, GRAM + places))
        width, span = LENGTH - GRAM + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[: count], least[width - span :][:count])
        document = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[:count]
        whole = np.arange(count) + LENGTH <= np.repeat(self.starts[1:], np.diff(self.starts))[:count]
        change = np.ones(count, bool)
        change[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], count)
        used = whole[first]
        self.first, self.last = first[used], last[used]
        self.hashes, self.owner = least[self.first], document[self.first]

    def runs(self, shared: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose hash other documents have too, equal ones taken together.

        Returns the runs' numbers, which distinct string each has, and for the
        strings a run that has it, the smallest document id and the range, by range.
        """
        order = np.argsort(self.hashes, kind="stable")
        hashes, owner = self.hashes[order], self.owner[order]
        within = hashes[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] != owner[:-1])]
        chosen = np.flatnonzero(_among(self.hashes, np.sort(np.concatenate([shared, within]))))
        first, end = self.first[chosen], self.last[chosen] + LENGTH - 1
        text = string_hash(self.sums, first, end) + (end - first).astype(np.uint64)
        group = self.hashes[chosen] % np.uint64(ranges)
        order = np.lexsort((text, group))
        new = np.ones(len(order), bool)
        new[1:] = (text[order][1:] != text[order][:-1]) | (group[order][1:] != group[order][:-1])
        example = order[new]
        string = np.empty(len(order), np.int64)
        string[order] = np.cumsum(new) - 1
        smallest = np.full(len(example), NO_ID)
        np.minimum.at(smallest, string, self.ids[self.owner[chosen]])
        return chosen, string, chosen[example], smallest, group[example].astype(np.int64)


def _pack(data: bytes) -> bytes:
    """Bytes as they are stored and shuffled, a third of their size for most texts."""
    return pa.compress(data, codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, codec="zstd", asbytes=True)


def _piece(row: dict) -> Piece:
    ids = np.array([NO_ID if i is None else i for i in row["ids"]], dtype=np.int64)
    return Piece(_unpack(row["data"], row["starts"][-1]), np.asarray(row["starts"], np.int64), ids)


def _shared(row: dict) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, np.uint64) for x in row["shared"] or []] or [np.zeros(0, np.uint64)])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterable[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    Texts are judged as UTF-8 on the input, not on what is left, and matches don't
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 and kept (the remaining bytes), one row per row of
    ``documents``. Null texts are empty. A null doc_id counts as the largest;
    documents with equal ids don't remove each other's text.
    """
    scratch = Scratch()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, data, starts in text_pieces(batch["text"]):
                ids = batch["doc_id"].slice(first, len(starts) - 1).to_pylist()
                yield pa.RecordBatch.from_pylist([{"piece": number, "data": _pack(data.tobytes()), "starts": starts.tolist(), "ids": ids}], PIECE)
                number += 1

    PIECE = pa.schema([("piece", pa.int64()), ("data", pa.binary()), ("starts", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64()))])
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(rows.mapInArrow(cut, "piece long, data binary, starts array<long>, ids array<long>"), "pieces")
    ranges = max(1, -(-pieces.count() // PIECES_PER_RANGE))

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for row in _rows(batches):
            found = _distinct(_piece(row).hashes)
            group = (found % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            used, at = np.unique(group[order], return_index=True)
            parts = [p.tobytes() for p in np.split(found[order], at[1:])] if len(used) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([row["piece"]] * len(used), pa.int64()), pa.array(parts, pa.binary())], ["range", "piece", "hashes"]
            )

    def met_twice(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(h, np.uint64) for h in group["hashes"]]
        found = np.sort(np.concatenate(parts))
        twice = _distinct(found[1:][found[1:] == found[:-1]])
        return pd.DataFrame({"piece": group["piece"], "shared": [p[_among(p, twice)].tobytes() for p in parts]})

    kinds = "range long, piece long, hashes binary"
    shared = pieces.mapInArrow(hashes, kinds).groupBy("range").applyInPandas(met_twice, "piece long, shared binary")
    shared = scratch.store(shared.groupBy("piece").agg(F.collect_list("shared").alias("shared")), "shared-hashes")
    known = pieces.join(shared, "piece", "left")

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for row in _rows(batches):
            piece = _piece(row)
            _, _, example, smallest, group = piece.runs(_shared(row), ranges)
            used, at = np.unique(group, return_index=True)
            data = piece.data.tobytes()
            out = []
            for number, part in zip(used.tolist(), np.split(np.arange(len(example)), at[1:]), strict=False):
                first, end = piece.first[example[part]], piece.last[example[part]] + LENGTH - 1
                text = b"".join([data[a:b] for a, b in zip(first.tolist(), end.tolist(), strict=True)])
                out.append((number, row["piece"], _pack(text), (end - first).tobytes(), smallest[part].tobytes()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["range", "piece", "text", "sizes", "owners"]
            )

    def earliest(group: pd.DataFrame) -> pd.DataFrame:
        each = [np.frombuffer(s, np.int64) for s in group["sizes"]]
        data = np.frombuffer(b"".join([_unpack(t, int(s.sum())) for t, s in zip(group["text"], each, strict=True)]), np.uint8)
        sizes = np.concatenate(each)
        owners = np.concatenate([np.frombuffer(o, np.int64) for o in group["owners"]])
        starts = np.cumsum(sizes) - sizes
        # Equal strings from different pieces are sorted once.
        text = string_hash(sums_before(data), starts, starts + sizes) + sizes.astype(np.uint64)
        _, example, string = np.unique(text, return_index=True, return_inverse=True)
        smallest = np.full(len(example), NO_ID)
        np.minimum.at(smallest, string, owners)
        length = sizes[example]
        windows = length - LENGTH + 1
        begin = np.cumsum(length) - length
        found = first_owner(data[_each(starts[example], length)], _each(begin, windows), np.repeat(smallest, windows))
        found = found[_each((np.cumsum(windows) - windows)[string], windows[string])]
        ends = np.cumsum([(s - LENGTH + 1).sum() for s in each])
        values, lengths = [], []
        for part in np.split(found, ends[:-1]):
            change = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            values.append(part[change].tobytes())
            lengths.append(np.diff(np.append(change, len(part))).tobytes())
        return pd.DataFrame({"piece": group["piece"], "range": group["range"], "first": values, "runs": lengths})

    kinds = "range long, piece long, text binary, sizes binary, owners binary"
    found = known.mapInArrow(strings, kinds).groupBy("range").applyInPandas(earliest, "piece long, range long, first binary, runs binary")
    answers = F.sort_array(F.collect_list(F.struct("range", "first", "runs"))).alias("answers")
    answers = scratch.store(found.groupBy("piece").agg(answers), "first-owners")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for row in _rows(batches):
            piece = _piece(row)
            chosen, string, example, _, _ = piece.runs(_shared(row), ranges)
            parts = [np.repeat(*(np.frombuffer(a[k], np.int64) for k in ("first", "runs"))) for a in row["answers"] or []]
            first = np.concatenate(parts or [np.zeros(0, np.int64)])
            held = piece.last[example] - piece.first[example]
            sizes = piece.last[chosen] - piece.first[chosen]
            earliest_id = first[_each((np.cumsum(held) - held)[string], sizes)]
            windows = _each(piece.first[chosen], sizes)[earliest_id < np.repeat(piece.ids[piece.owner[chosen]], sizes)]
            edges = np.zeros(len(piece.data) + 1, np.int64)
            edges[windows] += 1
            edges[windows + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            out = []
            for doc, a, b in zip(row["ids"], row["starts"], row["starts"][1:], strict=False):
                here = gone[a:b]
                kept = piece.data[a:b][~here].tobytes()
                spans = int(here[:1].sum() + (here[1:] & ~here[:-1]).sum())
                out.append((doc, b - a, int(here.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kinds = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return known.join(answers, "piece", "left").mapInArrow(remove, kinds)
