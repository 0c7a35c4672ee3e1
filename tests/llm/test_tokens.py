"""Byte-pair encoding and tokenizer alignment against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from cellwatch.llm import byte_pairs, token_alignment
from cellwatch.llm.byte_pairs import EncodedText, PrefixTable, Vocabulary, split_text

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with every kind of white space, marks of both tokenizers, and letters of new Unicode versions.
ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "\n\nline\n one\t",
    "a▁b c",
    "<|endoftext|> <s> </s> <0x0A>",
    "nul \x00 and \x1c 　 wide",
    "中文字 ՘ \U00011de0 é ñ́",
    "it's we'll 'tis 12345",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as lines:
        return Vocabulary({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


@pytest.fixture(scope="module")
def encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


@pytest.fixture(scope="module")
def odd_documents(spark, documents):
    odd = spark.createDataFrame([(100 + n, t) for n, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    return documents.unionByName(odd, allowMissingColumns=True)


ALPHABETS = ["ab ", "aaaab", "the ing tion 's 're  \n", "0123 .,;!?-", "éüß中文字 ñ́", "\U00011de0՘ a1 "]


def test_encoding_equals_tiktoken(vocabulary, encoding):
    rng = random.Random(1)
    for _ in range(1500):
        text = "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(0, 60)))
        got = [token for piece in split_text(text) for token in PrefixTable(vocabulary, piece.encode()).ids()]
        assert got == encoding.encode_ordinary(text), text


def test_edited_texts_keep_the_exact_encoding(vocabulary, encoding):
    rng = random.Random(2)
    for _ in range(400):
        letters = rng.choice(ALPHABETS)
        draw = lambda most: "".join(rng.choices(letters, k=rng.randint(0, most)))
        text = EncodedText(vocabulary, draw(80))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            text.replace(start, min(len(text.text), start + rng.randint(0, 4)), draw(5))
            text.append(draw(3))
            assert text.ids() == encoding.encode_ordinary(text.text)


def test_a_change_is_encoded_near_its_place_only(vocabulary):
    rng = random.Random(3)
    table = PrefixTable(vocabulary, "".join(rng.choices("abcdefgh", k=100_000)).encode())
    assert table.replace(500, 502, b"zebra") < 1000
    assert table.last == PrefixTable(vocabulary, table.data).last


def test_documents_are_encoded_and_decoded(spark, odd_documents, encoding):
    ranks = f"{FOLDER}/byte_bpe_50k.tiktoken"
    got = byte_pairs.encode_and_decode(odd_documents, ranks).collect()
    want = [(r.doc_id, r.text or "") for r in odd_documents.select("doc_id", "text").collect()]
    ids = lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got), key=key) == sorted(
        ((doc, ids(text), text.encode()) for doc, text in want), key=key
    )
    summary = {r.doc_id: r for r in byte_pairs.summarise_round_trip(byte_pairs.encode_and_decode(odd_documents, ranks)).collect()}
    assert summary[11].n_tokens == 2 and summary[9].n_tokens == 0
    assert summary[11].ids_sha256 == hashlib.sha256(ids("two words")).hexdigest()
    assert byte_pairs.encode_and_decode(odd_documents.limit(0), ranks).count() == 0


def _align_by_hand(rows):
    """Whole texts encoded at once, and every pair of tokens compared."""
    a = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    decoder = tokenizers.decoders.ByteLevel()
    found, counts = [], Counter()
    for doc, text in rows:
        whole = (" " + (text or "")).encode()
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        b_bytes = [bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in b_ids]
        if not text or b"".join(b_bytes) != whole:
            found.append((doc, [], [], [], []))
            continue
        assert decoder.decode([a.id_to_token(n) for n in a_ids]) == whole.decode()
        # One character stands for one byte in a token of A.
        a_ends = list(accumulate(len(a.id_to_token(n)) for n in a_ids))
        b_ends = list(accumulate(map(len, b_bytes)))
        links, start = [], 0
        for i, end in enumerate(a_ends):
            for j in range(bisect_right(b_ends, start), len(b_ends)):
                if (b_ends[j - 1] if j else 0) >= end:
                    break
                links.append((a_ids[i], b_ids[j]))
            start = end
        both, groups, i, j = sorted(set(a_ends) & set(b_ends)), [], 0, 0
        for end in both:
            x, y = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(f"{','.join(map(str, a_ids[i:x]))}|{','.join(map(str, b_ids[j:y]))}")
            i, j = x, y
        counts.update(links)
        found.append((doc, a_ids, b_ids, groups, links))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for doc, a_ids, b_ids, groups, links in found:
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc, len(a_ids), len(b_ids), len(groups), len(links), best, sum(counts[link] for link in links), digest


@pytest.mark.parametrize("size", [1, 200, token_alignment.BLOCK_WORDS])
def test_alignment_equals_comparing_all_tokens(odd_documents, size):
    files = token_alignment.tokenizer_files(FOLDER)
    got = token_alignment.align_documents(odd_documents, *files, size=size)
    key = lambda row: (row[0] is None, row)
    want = _align_by_hand([(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()])
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)


def test_alignment_of_an_empty_table(documents):
    files = token_alignment.tokenizer_files(FOLDER)
    assert token_alignment.align_documents(documents.limit(0), *files).count() == 0
    nothing = token_alignment.align_documents(documents.where("doc_id = 9").select("doc_id", "text"), *files).collect()
    assert [tuple(r) for r in nothing] == [(9, 0, 0, 0, 0, 0, 0, "")]


def test_groups_are_cut_at_common_ends():
    assert token_alignment.common_ends([2, 3, 6], [1, 3, 5, 6]) == ([3, 6], [2, 3], [2, 4])
    _, a, b = token_alignment.overlapping(np.array([2, 3, 6]), np.array([1, 3, 5, 6]))
    assert list(zip(a.tolist(), b.tolist(), strict=True)) == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3)]
