"""Words and their hashes as Spark columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    The optimiser otherwise copies an expression into every place that refers to
    it, inside the loop of a higher-order function too.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
