"""Alignment of two tokenizers on the same texts.

Where a token of each tokenizer ends at the same byte, both token lists can be cut:
the ends common to both are the keys that two dictionaries from end to index share.
The slices between them are groups of tokens that cover the same bytes, and inside
a group every pair of overlapping tokens is a link. How often two ids are linked in
the whole corpus shows which tokens correspond.

Texts are handled in blocks. A block holds each of its words once, with the word's
links; the counts of the whole corpus are sent back to the blocks that need them.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.byte_pairs import CLASSES, SETTLED, SPLIT
from cellwatch.llm.storage import stored

# Words of text in a block, but for a single longer text.
BLOCK_WORDS = 500_000
SPACE = "▁"
# A space between two words; each tokenizer begins a token at it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACES = re.compile(r"\s\s|^\s|\s$")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def common_ends(a_ends: Sequence[int], b_ends: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Bytes at which tokens of both lists end, with the number of tokens of each list up to there."""
    a_index = {end: n for n, end in enumerate(a_ends, 1)}
    b_index = {end: n for n, end in enumerate(b_ends, 1)}
    ends = sorted(a_index.keys() & b_index.keys())
    return ends, [a_index[end] for end in ends], [b_index[end] for end in ends]


def overlapping(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last common byte and places of all pairs of tokens that overlap; each end in either list closes one pair."""
    ends = np.union1d(a_ends, b_ends)
    return ends, np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the stretches of an array between successive ends, of which the first is 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])


class Aligner:
    """A byte-level BPE file (A) and a SentencePiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece
        import tiktoken
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        # Byte-level tokens write each byte as one character: printable ones as they are, the rest from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [n for n in range(256) if n not in printable]
        as_byte = {chr(n): n for n in printable} | {chr(256 + k): n for k, n in enumerate(others)}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        ranks = {bytes(as_byte[c] for c in token): n for token, n in vocabulary.items() if all(c in as_byte for c in token)}
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT.format(**CLASSES), mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = {n: token for token, n in ranks.items()}
        pieces = [(self.b.id_to_piece(n), self.b.is_byte(n)) for n in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in pieces]

    def _a_ids(self, word: str) -> list[int]:
        # The faster library may class the letters of new Unicode versions in another way.
        if word.isascii() or max(word) < SETTLED:
            return self.fast.encode_ordinary(" " + word)
        return self.a.encode(" " + word, add_special_tokens=False).ids

    def align(self, words: list[str]) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
        """Align words, each with a space before it.

        Returns for each word its groups as text (null if a tokenizer doesn't keep
        its bytes) and its counts; then a code for each link, and where each word's
        links end.
        """
        a, b = list(map(self._a_ids, words)), self.b.encode(words, num_threads=1)
        a_all, b_all = list(chain.from_iterable(a)), list(chain.from_iterable(b))
        a_bytes, b_bytes = [self.a_bytes[n] for n in a_all], [self.b_bytes[n] for n in b_all]
        if not b"".join(a_bytes) == b"".join(b_bytes) == "".join(map(" ".__add__, words)).encode():
            join = lambda ids, known: b"".join([known[n] for n in ids])
            kept = [join(x, self.a_bytes) == join(y, self.b_bytes) == (" " + w).encode() for w, x, y in zip(words, a, b, strict=True)]
            if not all(kept):
                return self._align_kept(words, np.array(kept))
        a_ends, b_ends = (np.cumsum([len(t) for t in tokens], dtype=np.int64) for tokens in (a_bytes, b_bytes))
        a_word_ends, b_word_ends = (np.cumsum([0, *map(len, ids)]) for ids in (a, b))
        word_ends = np.concatenate([[0], a_ends])[a_word_ends]

        ends, a_cuts, b_cuts = common_ends(a_ends.tolist(), b_ends.tolist())
        a_names, b_names = list(map(str, a_all)), list(map(str, b_all))
        slices = zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts, strict=False)
        groups = [f"{','.join(a_names[i:j])}|{','.join(b_names[k:m])}" for i, j, k, m in slices]
        group_ends = np.searchsorted(ends, word_ends, "right")
        texts = [";".join(groups[i:j]) for i, j in zip(group_ends[:-1].tolist(), group_ends[1:].tolist(), strict=True)]

        link_at, i, j = overlapping(a_ends, b_ends)
        links = (np.array(a_all, dtype=np.int64)[i] << 32) + np.array(b_all, dtype=np.int64)[j]
        link_ends = np.searchsorted(link_at, word_ends, "right")
        counts = np.column_stack([np.diff(e) for e in (a_word_ends, b_word_ends, group_ends, link_ends)])
        return texts, counts, links, link_ends

    def _align_kept(self, words: list[str], kept: np.ndarray) -> tuple[list[str | None], np.ndarray, np.ndarray, np.ndarray]:
        texts, counts = np.full(len(words), None, dtype=object), np.zeros((len(words), len(COUNTS)), dtype=np.int64)
        links = np.empty(0, dtype=np.int64)
        if kept.any():
            texts[kept], counts[kept], links, _ = self.align([w for w, good in zip(words, kept, strict=True) if good])
        return list(texts), counts, links, np.cumsum([0, *counts[:, -1]])


@cache
def _aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def words_of(text: str) -> list[str]:
    """Cut a text at single spaces between words; other white space stays inside the words."""
    if not text:
        return []
    return BETWEEN_WORDS.split(text) if OTHER_SPACES.search(text) else text.split(" ")


class Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values, dtype="<i4").tobytes(), 1)


def _unpack(values: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(values), dtype="<i4")


class Block:
    """Documents on their way to a row: their words by number, and each word once."""

    def __init__(self) -> None:
        self.docs, self.places, self.words, self.ends = [], Places(), array("i"), [0]

    def add(self, doc: object, text: str) -> None:
        self.words.extend(map(self.places.__getitem__, words_of(text)))
        self.docs.append(doc)
        self.ends.append(len(self.words))

    def row(self, number: int, aligner: Aligner) -> dict:
        """One row: documents, words, and how often this block links each pair of ids."""
        texts, counts, links, link_ends = aligner.align(list(self.places))
        words, ends = np.array(self.words, dtype=np.int64), np.array(self.ends)
        lost = np.array([text is None for text in texts], dtype=bool)
        if lost.any():
            # A text with such a word has no tokens at all.
            whole = np.repeat(sums(lost[words], ends) == 0, np.diff(ends))
            words, ends = words[whole], np.concatenate([[0], np.cumsum(whole)])[ends]
        digests = []
        for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            groups = ";".join(map(texts.__getitem__, words[i:j].tolist()))
            digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        times = np.bincount(words, minlength=len(texts))
        pairs, places = np.unique(links, return_inverse=True)
        linked = np.bincount(places, weights=np.repeat(times, np.diff(link_ends)), minlength=len(pairs)).astype(np.int64)
        row = {"block": number, "docs": self.docs, "digests": digests, "pairs": pairs, "linked": linked, "ends": ends}
        row |= {name: sums(counts[:, n][words], ends) for n, name in enumerate(COUNTS)}
        return row | {"words": _pack(words), "links": _pack(places), "word_links": _pack(np.diff(link_ends))}


def align_in_blocks(documents: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id", size: int = BLOCK_WORDS) -> DataFrame:
    """Align all texts; returns a row per block, see :class:`Block`."""
    kind = documents.schema[id_column].dataType.simpleString()
    fields = {"block": "long", "docs": f"array<{kind}>", "digests": "array<string>"}
    fields |= {name: "array<long>" for name in ("pairs", "linked", "ends", *COUNTS)}
    fields |= {name: "binary" for name in ("words", "links", "word_links")}

    def align(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        aligner = _aligner(a_file, b_file)
        number, block, ids = TaskContext.get().partitionId() << 32, Block(), None

        def finished() -> pa.RecordBatch:
            row = block.row(number, aligner)
            docs = pa.array([row["docs"]], pa.list_(ids))
            return pa.RecordBatch.from_arrays([docs if f == "docs" else pa.array([row[f]]) for f in fields], list(fields))

        for batch in batches:
            ids = batch[id_column].type
            for doc, text in zip(batch[id_column].to_pylist(), batch["text"], strict=True):
                block.add(doc, text.as_py() or "")
                if len(block.words) >= size:
                    yield finished()
                    number, block = number + 1, Block()
        if block.docs:
            yield finished()

    return documents.select(id_column, "text").mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def link_counts(blocks: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all blocks, and whether that is the most for its B id."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "linked")).alias("p")).select("p.*")
    total = each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("linked").alias("total"))
    # An id of B has at most one pair for each id of A.
    most = F.max("total").over(Window.partitionBy(F.col("pair") % F.lit(2**32)))
    return total.withColumn("best", F.col("total") == most)


def align_documents(documents: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id", size: int = BLOCK_WORDS) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a SentencePiece model (B) on every text.

    Returns a row per document: its id, n_a and n_b (tokens), n_groups, n_links,
    n_best (links whose pair of ids is the most frequent one of its B id in the
    whole corpus, ties included), count_sum (how often each link's pair occurs in
    the corpus, added up) and groups_sha256 (of ``a1,a2|b1;a3|b2``, ids in order).

    Null and empty texts have no tokens, nor have texts whose bytes a tokenizer
    doesn't keep, such as those with the character that B writes for a space. Their
    numbers are 0 and their digest is empty. Repeated rows count each time; other
    columns are ignored. Both files must lie on every executor.
    """
    blocks = stored(align_in_blocks(documents, a_file, b_file, id_column, size), "aligned")
    needed = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    found = needed.join(link_counts(blocks), "pair").groupBy("block")
    found = found.agg(F.array_sort(F.collect_list(F.struct("place", "total", "best"))).alias("found"))
    found = found.select("block", F.col("found.total").alias("total"), F.col("found.best").cast("array<int>").alias("best"))
    kind = documents.schema[id_column].dataType.simpleString()
    columns = [id_column, *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                column = lambda name: batch[name][n].values
                numbers = lambda name: np.asarray(column(name) if batch[name][n].is_valid else [], dtype=np.int64)
                words, links, word_links = (_unpack(batch[name][n].as_py()) for name in ("words", "links", "word_links"))
                ends, link_ends = numbers("ends"), np.cumsum([0, *word_links])
                of_corpus = [pa.array(sums(sums(numbers(name)[links], link_ends)[words], ends)) for name in ("best", "total")]
                yield pa.RecordBatch.from_arrays([column("docs"), *map(column, COUNTS), *of_corpus, column("digests")], columns)

    longs = ", ".join(f"{name} long" for name in columns[1:-1])
    whole = blocks.drop("pairs", "linked").join(found, "block", "left")
    return whole.mapInArrow(add_up, f"{id_column} {kind}, {longs}, groups_sha256 string")


def tokenizer_files(folder: str) -> tuple[str, str]:
    """The two tokenizers' files in a folder."""
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
