"""Quality rules whose thresholds follow each language and source.

What is odd for one source is normal for another: thresholds are fences above the
quartiles of every (language, source), read from quantile sketches that tasks
build apart and Spark merges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.storage import stored
from cellwatch.llm.words import SPACE_RUN, SPACES, computed, word_hashes

SYMBOLS = "[#*$%&|<>]"
SHINGLE = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SKETCH_SIZE = 400
# A group with fewer documents than this shares the thresholds of its language.
MIN_GROUP = 100
# A fence lies this many interquartile ranges above the upper quartile.
FENCE = 3.0
# Signals of bad text, and the least distance of a fence from the upper quartile:
# it keeps groups in which a signal hardly varies from losing clean documents.
SIGNALS = {"symbol_rate": 0.1, "shout_rate": 0.4, "dup_line_rate": 0.5, "repeat_rate": 0.25}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_positions(grams: Column) -> Column:
    """Places, in order, of the values that occur twice or more."""
    placed = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    pairs = F.arrays_zip(F.slice(placed, 1, F.size(grams) - 1).alias("a"), F.slice(placed, 2, F.size(grams) - 1).alias("b"))
    equal = F.filter(pairs, lambda p: p["a"]["g"] == p["b"]["g"])
    return F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda p: F.array(p["a"]["i"], p["b"]["i"])))))


def _covered(places: Column, width: int) -> Column:
    """Number of places covered by windows of ``width`` that start at the sorted ``places``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last"))
    step = lambda s, p: F.struct((s["n"] + F.least(F.lit(width), p - s["last"])).alias("n"), p.alias("last"))
    return F.aggregate(places, start, step, lambda s: s["n"])


def measure(documents: DataFrame) -> DataFrame:
    """Measure the whole text of every document; replaces ``text`` by the measures.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    five-word windows found twice or more in the text) are counts; the signals are
    rates between the counts. A null text has none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    out = computed(documents, "_words", word_hashes(F.col("text")))
    window = F.transform(
        F.sequence(F.lit(0), F.size("_words") - SHINGLE),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)]),
    )
    out = computed(out, "_grams", F.when(F.size("_words") >= SHINGLE, window).otherwise(F.array().cast("array<long>")))
    out = computed(out, "_lines", lines)
    repeats = F.size(F.array_distinct("_grams")) < F.size("_grams")
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, SPACE_RUN, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(repeats, _covered(_repeated_positions(F.col("_grams")), SHINGLE)).otherwise(F.lit(0)),
        "_n_lines": F.size("_lines"),
        "_n_capitals": F.regexp_count(text, F.lit("[A-Z]{2}")),
    }
    kept = [c for c in documents.columns if c != "text" and c not in counts and c not in SIGNALS]
    measured = out.select(*kept, *[c.cast("long").alias(name) for name, c in counts.items()])
    per_word = {"symbol_rate": "n_symbols", "shout_rate": "_n_capitals", "repeat_rate": "n_repeat_words"}
    rates = {name: F.col(c) / F.greatest("n_words", F.lit(1)) for name, c in per_word.items()}
    rates["dup_line_rate"] = F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))
    return measured.withColumns(rates).drop("_n_lines", "_n_capitals")


def _fences(prefix: str) -> list[Column]:
    """The highest value of each signal that is not odd, from its sketch."""
    out = []
    for name, least in SIGNALS.items():
        low, high = (F.kll_sketch_get_quantile_double(f"{prefix}{name}", F.lit(q)) for q in (0.25, 0.75))
        out.append((high + F.greatest(FENCE * (high - low), F.lit(least))).alias(f"max_{name}"))
    return out


def thresholds(measured: DataFrame) -> DataFrame:
    """The fence of each signal (``max_<signal>``) per lang and source, nulls being groups too."""
    sketches = [F.kll_sketch_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SIGNALS]
    groups = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "quality-sketches")
    merged = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(s, F.lit(SKETCH_SIZE)).alias(s) for s in SIGNALS])
    own = groups.where(F.col("n") >= MIN_GROUP).select("lang", "source", *_fences(""))
    languages = merged.select(F.col("lang").alias("_lang"), *_fences(""))
    small = groups.where(F.col("n") < MIN_GROUP).select("lang", "source")
    shared = small.join(languages, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang")
    return own.unionByName(shared)


def judge_measured(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table of measured documents.

    The base rule drops texts of fewer than ten words and those of which more than
    a fifth is repeated; a document that passes is kept if every signal stays
    within the fence of its language and source.
    """
    fences = stored(thresholds(measured), "quality-thresholds").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = F.lit(True)
    for name in SIGNALS:
        within &= F.col(name) <= F.col(f"max_{name}")
    # The fences are stored, so Spark knows their size and ships them only if they are few.
    judged = measured.join(fences, same, "left").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & within).drop("_lang", "_source")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Verdict on every document: doc_id, the measures, base_failed and kept."""
    measured = stored(measure(documents.select("doc_id", "lang", "source", "text")), "measured")
    return judge_measured(measured).select("doc_id", *MEASURES, "base_failed", "kept")


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with the columns they came with."""
    rows = documents.select("lang", "source", "text", F.struct("*").alias("_row"))
    return judge_measured(stored(measure(rows), "measured")).where("kept").select("_row.*")
