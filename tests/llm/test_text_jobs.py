"""Jobs on documents, against brute force over small tables."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest

from cellwatch.llm import decontamination, near_duplicates, packing, personal_data, quality, repeated_passages, toxicity
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_quality_measures_match_brute_force(documents, texts):
    def measures(text):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    got = quality.judge_documents(documents).select("doc_id", *quality.MEASURES)
    assert rows(got) == sorted(((i, *measures(t)) for i, t in texts), key=str)


def test_quality_drops_what_is_odd_for_its_source(spark):
    good = [(i, prose(i, 50), "en", "web") for i in range(150)]
    bad = [(1000, prose(1, 50).replace(" ", "%%% "), "en", "web"), (1001, "a b c d e " * 20, "en", None), (1002, None, None, None)]
    kept = quality.keep_good_documents(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(150))


def test_near_duplicates_match_brute_force(documents, texts):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [shingles(t) for _, t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    smallest = {r: min((i for k, (i, _) in enumerate(texts) if root[k] == r and i is not None), default=None) for r in root}
    want = sorted(((i, len(s), smallest[r]) for (i, _), s, r in zip(texts, sets, root, strict=True)), key=str)
    got = near_duplicates.group_near_duplicates(documents)
    assert rows(got.select("doc_id", "n_shingles", "component_id")) == want


def test_one_of_each_near_duplicate_class_stays(documents):
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9, 10, 11, 13, 14, 15]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2), rng.integers(0, 2**63, 1000, dtype=np.uint64)
    a, b = (near_duplicates.registers(np.unique(np.concatenate([common, own[k::2]]))) for k in (0, 1))
    assert near_duplicates.estimate_similarity(a, b) == pytest.approx(0.75, abs=0.13)


def test_repeated_passages_match_brute_force(documents, texts):
    encoded = [((2**63 - 1 if i is None else i), (t or "").encode()) for i, t in texts]
    first = {}
    for i, data in encoded:
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    want = []
    for (doc, _), (i, data) in zip(texts, encoded, strict=True):
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want.append((doc, len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeated_passages(documents)
    assert rows(got.select("doc_id", "n_bytes", "n_removed", "kept_sha256")) == sorted(want, key=str)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_is_sorted(letters):
    for n in range(40):
        text = np.random.default_rng(n).integers(1, letters + 1, n)
        assert repeated_passages.suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())


def test_benchmark_passages_are_found_despite_changed_words(spark):
    item = prose(50, 40)
    changed = item.split()
    changed[5] = changed[17] = changed[30] = "new"
    table = [(1, prose(51, 80)), (2, f"{prose(52, 30)} {item.upper()} x"), (3, " ".join(changed)), (4, None), (None, item), (5, "")]
    docs = spark.createDataFrame(table, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (4, "")], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, "doc_id")
    assert rows(found.select("doc_id", "item_id")) == [(2, 1), (3, 1), (None, 1)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, bench).collect()) == [1, 4, 5]


def test_benchmark_passages_are_found_whichever_quarter_of_the_words_changed(spark):
    from itertools import combinations

    for size in range(decontamination.LEAST_WORDS, decontamination.WINDOW + 1):
        seeds = [sum(1 << at + k for k, c in enumerate(m) if c == "1") for m in decontamination.MASKS for at in range(size - len(m) + 1)]
        changes = np.array([sum(1 << k for k in c) for c in combinations(range(size), size // 4)])
        assert np.any([changes & s == 0 for s in seeds], axis=0).all()

    items = {size: prose(size, size) for size in (10, 16, 20, 40)}
    table = []
    for size, item in items.items():
        for every in (4, 5):
            for start in range(every):
                changed = ["new" if k % every == every - 1 else w for k, w in enumerate(item.split())]
                table.append((len(table), f"{prose(70, 30 + start)} {' '.join(changed)} {prose(71, 30)}", size))
    # All changes at one end: only the other end is like the item.
    table.append((len(table), " ".join(items[40].split()[:15]) + " " + prose(72, 30), 40))
    docs = spark.createDataFrame([r[:2] for r in table], "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, "doc_id")
    assert rows(found.select("doc_id", "item_id")) == sorted(((i, size) for i, _, size in table), key=str)


def test_personal_data_is_found_and_removed():
    # Invented addresses and numbers.
    text = "a.b@mail.example.com at 10.0.0.255 or 10.0.0.256, +1 (212) 555-0100; 4111 1111 1111 1111, 4111 1111 1111 1112 x@y é@ü"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.find_spans(text)]
    assert found == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
    ]
    assert personal_data.redact(text).startswith("<email> at <ip> or 10.0.0.256, <phone>; <card>, ")
    assert personal_data.find_spans(None) == [] and personal_data.redact(None) is None
    assert personal_data.find_spans("1" * 5000) == []


def test_packing_keeps_every_token(documents, texts):
    import os
    import zlib

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = []
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        head = len(ids) % 2048 or 2048
        cuts = [0, *range(head, len(ids) + 1, 2048)]
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            want.append((doc, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    got = packing.pack_documents(documents, folder).toPandas()
    assert sorted(map(str, rows_of(got, 5))) == sorted(map(str, want))
    for _, placed in got.sort_values("offset").groupby("sequence_id"):
        assert placed["length"].sum() <= 2048
        assert (placed["length"].cumsum() - placed["length"] == placed["offset"]).all()


def rows_of(frame, width):
    return [tuple(None if v != v else int(v) for v in row[:width]) for row in frame.itertuples(index=False)]


def test_tokens_of_texts_with_odd_spaces():
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ours, theirs = packing._tokenizer(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("", " ", "a ", " a", "a  b", "a\nb c", "it's 12 ok!\n", "é ü x", "tab\t x", "🙂 🙂", "one <|endoftext|> two"):
        assert np.frombuffer(ours.ids(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_toxic_texts_are_told_apart(spark):
    # Invented stand-ins for insults.
    insults = ["grumblefot", "wexlick"]
    clean = [(k, prose(k, 60), 0) for k in range(80)]
    bad = [(k, f"{prose(k, 30)} {insults[k % 2]} {prose(k + 500, 30)}", 1) for k in range(100, 130)]
    labelled = spark.createDataFrame(clean + bad, "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.drop("toxic"), labelled.drop("text"))
    new = [(1, "sun ves grumble-fot lo"), (2, "mi wexxlick"), (3, prose(900, 200)), (4, ""), (5, None)]
    scored = toxicity.score_documents(spark.createDataFrame(new, "doc_id long, text string"), model)
    assert {r.doc_id for r in scored.collect() if r.score >= 0.7} == {1, 2}
    assert toxicity.fit_words([], ["word"]) is None


def test_string_kernel_matches_brute_force():
    from itertools import combinations

    def brute(a, b):
        weight = lambda s: [(tuple(s[i] for i in at), toxicity.DECAY ** (at[-1] - at[0] + 1)) for at in combinations(range(len(s)), 3)]
        return sum(x * y for u, x in weight(a) for v, y in weight(b) if u == v)

    for a, b in (("idiot", "idiot"), ("abcabc", "acb"), ("xaybzc", "abc")):
        row, _ = toxicity.letter_rows(pa.array([a, b]))
        assert toxicity.subsequence_kernel(row[:1], row[1][: len(b)])[0] == pytest.approx(brute(a, b), rel=1e-4)


def test_empty_tables(documents):
    empty = documents.limit(0)
    assert quality.judge_documents(empty).count() == 0
    assert near_duplicates.group_near_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert personal_data.report_personal_data(empty).count() == 0
