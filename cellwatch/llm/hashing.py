"""Hashes of words, shingles and byte strings for whole Arrow columns at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes hashed at once; a longer text is a piece of its own.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# A random odd number for each byte value, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240101)).integers(0, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
_ROLL = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=U64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of a base modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE) + 1, base, dtype=U64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def sums_before(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Running polynomial sums, from which :func:`string_hash` gets any substring's hash."""
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(values[data] * _powers_of(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def string_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the substrings from ``start`` up to ``end``; equal strings have equal hashes."""
    inverse = _powers_of(_BASE_INVERSE, len(sums))[: len(sums)]
    return mix((sums[end] - sums[start]) * inverse[start])


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A text column as UTF-8 in pieces of about ``PIECE`` bytes.

    Yields the number of the first text, the bytes, and where each text starts
    (with the end as last entry). Texts are never cut; null counts as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, with A-Z lower-cased, and the number of words before each text."""
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    before = np.concatenate([[True], space])
    first = np.flatnonzero(~space & (before[:-1] | edge[:-1]))
    after = np.concatenate([space[1:], [True]]) if len(data) else space
    last = np.flatnonzero(~space & (after | edge[1:]))
    return string_hash(sums_before(data, _LOWER_VALUES), first, last + 1), np.searchsorted(first, starts)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct five-word shingles of each text, as 64-bit hashes.

    A text of fewer words has one shingle, its whole word sequence; one without
    words has none.
    """
    size = len(_ROLL)
    for _, data, starts in text_pieces(texts):
        words, before = word_hashes(data, starts)
        count = len(words) - size + 1
        grams = np.zeros(max(count, 0), dtype=U64)
        for k in range(size if count > 0 else 0):
            grams += words[k : k + count] * _ROLL[k]
        grams = mix(grams)
        for a, b in zip(before, before[1:], strict=False):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                yield mix((words[a:b] * _ROLL[: b - a]).sum(keepdims=True) + U64(b - a))
            else:
                yield np.zeros(0, dtype=U64)
