"""Small tables made up for the tests, with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import os
import random

import pytest

# Spark's Python workers import the package too.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_ROOT, os.environ.get("PYTHONPATH")]))


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter sun ves ri pal do ne".split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text) rows: copies, near copies, short, empty, null and very long texts."""
    base = prose(1, 120)
    changed = base.split()
    changed[50] = "other"
    return [
        (5, base),
        (3, base),
        (3, base),
        (4, " ".join(changed)),
        (None, base + " end"),
        (7, prose(2, 120)),
        (8, ""),
        (9, None),
        (10, " \n\t "),
        (11, "two words"),
        (12, "Two  WORDS"),
        (13, prose(3, 30_000)),
        (14, prose(4, 60) + "\n" + base[:300]),
        (15, "é" * 80 + " ü " + "é" * 80),
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names the jobs use themselves."""
    rows = [(i, t, "en", "web", 1, i) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, node long").coalesce(3)
