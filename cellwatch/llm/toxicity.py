"""Toxic documents found with a string-kernel support vector machine.

The kernel compares words by the letter subsequences they share, gaps allowed at
a price, so an insult with letters put in or left out stays close to the insult.
Kernel values to a few landmark words (Nyström's method) are the features of a
linear machine, trained on words of labelled texts; a document's score is that of
its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import Scratch
from cellwatch.llm.words import words

# Labelled documents used for training, about: of more, so many are chosen by the hash of their id.
MAX_TRAINING_TEXTS = 50_000
# Words taken over from the labelled texts at most: toxic ones, and the most frequent others.
MAX_TOXIC_WORDS = 64
CLEAN_WORDS = 1500
CLEAN_LANDMARKS = 12
# A word is toxic if it occurs in this share of toxic texts, and this many times more often there than in others.
MIN_SHARE = 0.02
MIN_LIFT = 15.0
MIN_TEXTS = 5
# Letters per subsequence, price of each letter spanned, and letters of a word compared at once.
ORDER = 3
DECAY = 0.8
WIDTH = 24
SLOPE = 4.0
# Words whose value a task remembers; others are computed again when they return.
REMEMBERED = 1 << 17
LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Signs written in place of letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_CODES = np.full(256, 255, dtype=np.uint8)
for _code, _letter in enumerate(LETTERS):
    _CODES[[ord(_letter), ord(_letter.upper())]] = _code
_CODES[[ord(c) for c in STAND_INS if c != "!"]] = [LETTERS.index(v) for c, v in STAND_INS.items() if c != "!"]


def letter_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each word as codes, in rows of ``WIDTH``, and the word each row belongs to.

    Stand-ins count as letters, all else is left out. A longer word has several
    rows that overlap by half. Unused places hold 255.
    """
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    codes = _CODES[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]] if len(texts) and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    used = np.concatenate([[0], np.cumsum(codes != 255)])
    starts = used[ends - ends[0]]
    letters = np.concatenate([codes[codes != 255], np.full(WIDTH, 255, np.uint8)])
    sizes = np.diff(starts)
    half = WIDTH // 2
    rows = np.maximum(1, -(-(sizes - half) // half))
    owner = np.repeat(np.arange(len(sizes)), rows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    first = starts[:-1][owner] + step * half
    places = np.arange(WIDTH)
    at = first[:, None] + places
    out = letters[np.minimum(at, len(letters) - 1)]
    out[at >= starts[1:][owner][:, None]] = 255
    return out, owner


def subsequence_kernel(rows: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Gap-weighted common subsequences of ``ORDER`` letters between each row and one word."""
    n, m = len(rows), len(word)
    # open_[i][:, k]: subsequences of i letters begun in both, priced up to the present place in each.
    open_ = [np.ones((n, m + 1), np.float32)] + [np.zeros((n, m + 1), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, np.float32)
    for place in range(rows.shape[1]):
        letter = rows[:, place]
        if (letter == 255).all():
            break
        same = letter[:, None] == word[None, :]
        total += (np.where(same, open_[ORDER - 1][:, :-1], 0)).sum(axis=1) * DECAY**2
        for i in range(ORDER - 1, 0, -1):
            begun = np.where(same, open_[i - 1][:, :-1], 0) * np.float32(DECAY**2)
            reach = np.zeros(n, np.float32)
            for k in range(m):
                reach = reach * np.float32(DECAY) + begun[:, k]
                open_[i][:, k + 1] = open_[i][:, k + 1] * np.float32(DECAY) + reach
    return total


def _self_kernel(rows: np.ndarray) -> np.ndarray:
    """The kernel of each row with itself."""
    n, width = rows.shape
    open_ = [np.ones((n, width + 1), np.float32)] + [np.zeros((n, width + 1), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, np.float32)
    for place in range(width):
        letter = rows[:, place]
        if (letter == 255).all():
            break
        same = (letter[:, None] == rows) & (letter != 255)[:, None]
        total += np.where(same, open_[ORDER - 1][:, :-1], 0).sum(axis=1) * DECAY**2
        for i in range(ORDER - 1, 0, -1):
            begun = np.where(same, open_[i - 1][:, :-1], 0) * np.float32(DECAY**2)
            reach = np.zeros(n, np.float32)
            for k in range(width):
                reach = reach * np.float32(DECAY) + begun[:, k]
                open_[i][:, k + 1] = open_[i][:, k + 1] * np.float32(DECAY) + reach
    return total


def similarities(rows: np.ndarray, landmarks: list[np.ndarray]) -> np.ndarray:
    """Normalised kernel between each row and each landmark: 1 for equal words."""
    rows = rows[:, : max(1, int((rows != 255).sum(axis=1).max(initial=1)))]
    own = np.sqrt(np.maximum(_self_kernel(rows), 1e-9))
    out = np.empty((len(rows), len(landmarks)), np.float32)
    for k, word in enumerate(landmarks):
        out[:, k] = subsequence_kernel(rows, word) / own / np.sqrt(subsequence_kernel(word[None, :], word)[0])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, their weights, and which letters a word needs to come near a toxic one."""

    landmarks: tuple[np.ndarray, ...]
    weights: np.ndarray
    bias: float
    needed: np.ndarray

    def decide(self, texts: pa.Array) -> np.ndarray:
        """Decision value of each word: 1 or more like an insult, -1 or less like any other word.

        Words that lack a letter of every insult (two letters, if it has more than
        five different ones) are not compared.
        """
        rows, owner = letter_rows(texts)
        out = np.full(len(texts), -1.0, np.float32)
        masks = np.bitwise_or.reduce(np.where(rows == 255, 0, 1 << np.minimum(rows, 31).astype(np.uint32)), axis=1).astype(np.uint32)
        near = np.zeros(len(rows), bool)
        for letters in self.needed:
            near |= np.bitwise_count(letters & ~masks) <= (np.bitwise_count(letters) > 5)
        near = np.flatnonzero(near)
        # Words of like length together: the kernel's cost follows the longest.
        near = near[np.argsort((rows[near] != 255).sum(axis=1), kind="stable")]
        for at in range(0, len(near), 8000):
            part = near[at : at + 8000]
            value = similarities(rows[part], list(self.landmarks)) @ self.weights + self.bias
            np.maximum.at(out, owner[part], value.astype(np.float32))
        return out


def fit_words(toxic: list[str], clean: list[str]) -> ToxicityModel | None:
    """Train on labelled words; None without a toxic one."""
    codes = lambda found: [r[r != 255] for r in letter_rows(pa.array(found, pa.string()))[0]] if found else []
    bad = [w for w in codes(toxic) if len(w) >= ORDER]
    good = [w for w in codes(clean) if len(w) >= ORDER]
    if not bad:
        return None
    landmarks = [*bad, *good[:: max(1, len(good) // CLEAN_LANDMARKS)][:CLEAN_LANDMARKS]]
    rows = np.full((len(bad) + len(good), WIDTH), 255, np.uint8)
    for k, word in enumerate([*bad, *good]):
        rows[k, : len(word)] = word
    kernel = similarities(np.stack([rows[k] for k in range(len(rows))]), landmarks).astype(np.float64)
    among = np.full((len(landmarks), WIDTH), 255, np.uint8)
    for k, word in enumerate(landmarks):
        among[k, : len(word)] = word
    values, vectors = np.linalg.eigh(similarities(among, landmarks).astype(np.float64))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    features = np.hstack([kernel @ root, np.ones((len(rows), 1))])
    target = np.where(np.arange(len(rows)) < len(bad), 1.0, -1.0)
    cost = np.where(target > 0, len(good) / len(bad) + 1, 1.0)
    # Squared hinge loss by Newton steps: each solves for the words inside the margin.
    weights = np.zeros(features.shape[1])
    ridge = np.diag([*np.full(len(landmarks), 1e-2), 1e-6])
    for _ in range(30):
        inside = target * (features @ weights) < 1
        held = features[inside] * cost[inside, None]
        new = np.linalg.solve(features[inside].T @ held + ridge, held.T @ target[inside])
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    needed = np.array([np.bitwise_or.reduce(1 << np.unique(w).astype(np.uint32)) for w in bad], dtype=np.uint32)
    return ToxicityModel(tuple(landmarks), (root @ weights[:-1]).astype(np.float32), float(weights[-1]), needed)


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn toxic words from labelled documents and train on them.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). About
    ``MAX_TRAINING_TEXTS`` documents are used at most. Copies of a text count once,
    as toxic if any label says so.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = int(MAX_TRAINING_TEXTS / max(1, labels.count()) * 2**20)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**20)) < share)
    letters = F.translate(F.lower("text"), "".join(STAND_INS), "".join(STAND_INS.values()))
    found = F.array_distinct(F.transform(words(letters), lambda w: F.regexp_replace(w, "[^a-z]", "")))
    # The chosen labels are few whatever the input, so they go to the texts and not the other way round.
    texts = documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", F.xxhash64("text").alias("copy"), found.alias("words"))
    scratch = Scratch()
    texts = scratch.store(texts.groupBy("copy").agg(F.max("toxic").alias("toxic"), F.first("words").alias("words")), "labelled-words")
    counted = texts.select("toxic", F.explode("words").alias("word")).where("length(word) >= 3")
    counted = counted.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    counted = scratch.store(counted, "word-counts")
    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_texts, clean_texts = (max(1, x or 0) for x in totals)
    share = F.col("t") / toxic_texts
    toxic = (share >= MIN_SHARE) & (F.col("t") >= MIN_TEXTS) & (share >= MIN_LIFT * (F.col("c") + 1) / clean_texts)
    bad = counted.where(toxic).orderBy(F.desc("t"), "word").limit(MAX_TOXIC_WORDS).select("word").toPandas()["word"]
    good = counted.where(~toxic).orderBy(F.desc("c"), "word").limit(CLEAN_WORDS).select("word").toPandas()["word"]
    scratch.drop()
    return fit_words(list(bad), list(good))


def score_documents(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, 0 to 1: how sure it is that the whole text of a document is toxic.

    Texts without words, null texts, and all texts if there is no model, score as clean.
    """
    carried = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = carried.value
        seen, known = pa.array([], pa.large_string()), np.zeros(0, np.float32)
        for texts in batches:
            worst = np.full(len(texts), -1.0)
            # A few texts at a time, so that the words of long ones stay within memory.
            for at in range(0, len(texts) if model else 0, 2000):
                split = pc.utf8_split_whitespace(texts.slice(at, 2000).fill_null("").cast(pa.large_string()))
                found = split.flatten().dictionary_encode()
                place = pc.index_in(found.dictionary, seen).fill_null(-1).to_numpy()
                new = found.dictionary.filter(pa.array(place < 0))
                values = np.append(known, -1.0)[place]
                values[place < 0] = fresh = model.decide(new)
                if len(seen) < REMEMBERED:
                    seen, known = pa.concat_arrays([seen, new]), np.append(known, fresh)
                values = values[found.indices.to_numpy()]
                ends = split.offsets.to_numpy() - split.offsets[0].as_py()
                if len(values):
                    full = np.flatnonzero(np.diff(ends))
                    worst[at + full] = np.maximum.reduceat(values, ends[:-1][full])
            yield pa.array(1 / (1 + np.exp(-SLOPE * worst)), pa.float64())

    return documents.withColumn("score", score("text"))
