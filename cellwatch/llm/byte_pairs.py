"""Byte-level BPE encoding by dynamic programming over prefixes.

BPE gives every prefix of a byte string exactly one last token. A token that ends
at some place is that last token if it may stand beside the last token of what
comes before it. So one pass from left to right fills a table of last tokens, and
the encoding is read off it backwards. Bytes can be appended at any time without
looking at the old ones again, and after a change in the middle only the places
near it are worked out anew.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CACHED_WORDS = 400_000
SPACE_RUN = re.compile(r"\s\s")
# The pattern that splits texts into pieces before bytes are merged; {L}, {N} and
# {O} stand for letters, digits and everything else but white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?{O}+|\s+(?!\S)|\s+"
CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "O": r"[^\s\p{L}\p{N}]"}
# All Unicode versions agree on the characters before this one.
SETTLED = "԰"
# No change to a text moves the border of a piece that ends this many pieces before it.
REACH = 2


class Vocabulary:
    """Byte-level BPE tokens by rank, and which of them may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest, self.width = max(map(len, ranks)), max(self.tokens) + 1
        self.automaton = ahocorasick.Automaton()
        # The two tokens that each one was merged from; single bytes have none.
        self.parts: dict[int, tuple[int, int]] = {}
        # Answers of ``stand_apart`` so far, by left * width + right.
        self.apart: dict[int, bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if left < rank and right < rank and self.stand_apart(left, right, rank):
                    self.parts[rank] = left, right
                    break
        self.automaton.make_automaton()

    def stand_apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether two tokens in a row stay as they are, counting merges of a rank below ``before``.

        The merges that made them are undone, the latest first. If at any time the
        two tokens at the border could merge sooner than the merge that was just
        undone, they would have done so. Equal merges are done from left to right.
        """
        tokens, ranks, parts = self.tokens, self.ranks, self.parts
        while ranks.get(tokens[left] + tokens[right], before) >= before:
            if left in parts and (left > right or right not in parts):
                before, left = left, parts[left][1]
            elif right in parts:
                before, right = right + 1, parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def _fill(self, stop: int) -> None:
        """Find the last tokens of all further prefixes of up to ``stop`` bytes."""
        vocabulary, last = self.vocabulary, self.last
        apart, stand_apart = vocabulary.apart, vocabulary.stand_apart
        filled, width = len(last), vocabulary.width
        seen = max(0, filled + 1 - vocabulary.longest)
        for end, (token, length) in vocabulary.automaton.iter(self.data[seen:stop].decode("latin-1")):
            end += seen
            if end < filled:
                continue
            if length <= end:
                left = last[end - length]
                fits = apart.get(left * width + token)
                if fits is None:
                    fits = apart[left * width + token] = stand_apart(left, token)
                if not fits:
                    continue
            last.append(token)
            filled += 1

    def append(self, more: bytes) -> None:
        """Add bytes at the end; the table so far stays as it is."""
        self.data += more
        self._fill(len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Replace bytes ``start`` to ``end``; returns how many places were worked out anew.

        Once as many last tokens in a row as the longest token has bytes are what
        they were, all later ones are, too.
        """
        longest, old = self.vocabulary.longest, self.last[end:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start:]
        changed = stop = start + len(new)
        while stop < len(self.data):
            stop = min(len(self.data), stop + longest)
            self._fill(stop)
            if self.last[stop - longest :] == old[max(0, stop - longest - changed) : stop - changed]:
                self.last += old[stop - changed :]
                break
        self._fill(len(self.data))
        return stop - start

    def ids(self) -> list[int]:
        """Token ids of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


def _as_set(characters: set[str]) -> str:
    """A regular expression's set of these characters, and of a code point that no text has."""
    codes = np.array(sorted({0xD800, *map(ord, characters)}))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "[" + "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs) + "]"


@cache
def _pattern(settled: bool) -> regex.Pattern:
    """The split pattern, with characters classed as tiktoken does.

    Newer Unicode versions class some characters anew, and the two libraries need
    not follow the same one; texts that have only settled characters need no care.
    """
    if settled:
        return regex.compile(SPLIT.format(**CLASSES))
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    exact = {}
    for name, kind in CLASSES.items():
        encoding = tiktoken.Encoding(name, pat_str=f"{kind}+", mergeable_ranks=single, special_tokens={})
        theirs, ours = set(bytes(encoding.encode_ordinary(everything)).decode()), set(regex.findall(kind, everything))
        exact[name] = f"[[[{kind}]--{_as_set(ours - theirs)}]||{_as_set(theirs - ours)}]"
    return regex.compile(SPLIT.format(**exact), regex.V1)


def split_text(text: str, start: int = 0) -> Iterable[str]:
    """The pieces of a text that are encoded apart from each other."""
    return (found[0] for found in _pattern(max(text, default="") < SETTLED).finditer(text, start))


class EncodedText:
    """A text that keeps its encoding while it is changed."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, text
        self.pieces = [(piece, PrefixTable(vocabulary, piece.encode())) for piece in split_text(text)]

    def ids(self) -> list[int]:
        return [token for _, table in self.pieces for token in table.ids()]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end``; only pieces near them are split and encoded again."""
        self.text = self.text[:start] + new + self.text[end:]
        shift = len(new) - (end - start)
        borders = np.cumsum([0, *(len(piece) for piece, _ in self.pieces)]).tolist()
        first = max(0, int(np.searchsorted(borders, start)) - 1 - REACH)
        at, last, fresh = borders[first], {border + shift: n for n, border in enumerate(borders) if border >= end}, []
        for piece in split_text(self.text, at):
            fresh.append(piece)
            at += len(piece)
            if at >= start + len(new) and at in last:
                break
        old = self.pieces[first : last.get(at, len(self.pieces))]
        while fresh and old and fresh[0] == old[0][0]:
            first += 1
            del fresh[0], old[0]
        if len(fresh) == len(old) == 1:
            # The change lies inside one piece, whose table is kept.
            (piece, table), changed = old[0], fresh[0]
            same = len(os.path.commonprefix([piece, changed]))
            tail = len(os.path.commonprefix([piece[same:][::-1], changed[same:][::-1]]))
            before = len(piece[:same].encode())
            table.replace(before, len(piece[: len(piece) - tail].encode()), changed[same : len(changed) - tail].encode())
            self.pieces[first] = changed, table
        else:
            made = [(piece, PrefixTable(self.vocabulary, piece.encode())) for piece in fresh]
            self.pieces[first : first + len(old)] = made


class TextEncoder:
    """Encodes texts and remembers the words that it has seen.

    Ids are little-endian unsigned 32-bit integers. Where no two white spaces meet,
    a piece begins at every space, so words can be cut out and looked up one by one.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= MAX_CACHED_WORDS:
            self.known.clear()
            self.vocabulary.apart.clear()
        pieces = list(split_text(word))
        if len(pieces) == 1:
            ids = np.array(PrefixTable(self.vocabulary, word.encode()).ids(), dtype="<u4").tobytes()
        else:
            ids = b"".join([self.known.get(piece) or self._learn(piece) for piece in pieces])
        self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, learn = self.known.get, self._learn
        if SPACE_RUN.search(text):
            return b"".join([known(piece) or learn(piece) for piece in split_text(text)])
        if text.endswith(" "):
            return self.encode(text[:-1]) + learn(" ")
        first, *words = text.split(" ")
        return (known(first) or learn(first)) + b"".join([known(word) or learn(word) for word in map(" ".__add__, words)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def _encoder(ranks_file: str) -> TextEncoder:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return TextEncoder(Vocabulary(ranks))


def encode_and_decode(documents: DataFrame, ranks_file: str, id_column: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again.

    Returns a row per document: its id, ``ids`` (token ids as little-endian
    unsigned 32-bit integers) and ``decoded`` (the bytes that they stand for). A
    null text counts as empty and has no ids. Repeated rows are encoded like any
    others; other columns are ignored. ``ranks_file`` must lie on every executor.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            decoded = [encoder.decode(found) for found in ids]
            columns = [batch[id_column], pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [id_column, "ids", "decoded"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, "text").mapInArrow(encode, f"{id_column} {kind}, ids binary, decoded binary")


def summarise_round_trip(encoded: DataFrame) -> DataFrame:
    """Number of tokens and digests of ids and decoded bytes."""
    return encoded.select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
