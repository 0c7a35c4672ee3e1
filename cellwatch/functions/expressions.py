"""Column-level helpers built from Spark's native functions.

All helpers return :class:`pyspark.sql.Column` objects, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# A wall-clock time: ``yyyy-MM-dd HH:mm:ss`` optionally followed by a zone offset
# (``Z``, ``+HH:MM`` or ``-HH:MM``) that is dropped without conversion.
WALLCLOCK_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"

def epoch() -> Column:
    """1970-01-01 00:00 as a zoneless timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_MINUTE = 60_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, by scaling first.

    This is the rounding rule of the reports (scale, round half to even, scale
    back), which differs from Spark's ``round`` (half up) and from ``bround``
    (which rounds the exact decimal value).
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def parse_wallclock(c: str | Column) -> Column:
    """Parse wall-clock text to ``timestamp_ntz``; anything unparseable is null."""
    text = col_of(c)
    # The pattern fixes the place of the time in the text, so it is matched once.
    return F.when(text.rlike(WALLCLOCK_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def null_if_nan(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), col_of(ts))


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, epoch())


def floor_minutes(ts: str | Column, minutes: int) -> Column:
    """Floor a zoneless timestamp to a clock-aligned ``minutes`` slot."""
    step = F.lit(int(minutes) * MICROS_PER_MINUTE)
    m = epoch_micros(ts)
    return from_epoch_micros(m - F.pmod(m, step))


def ceil_minutes(ts: str | Column, minutes: int) -> Column:
    """Ceiling of a zoneless timestamp to a clock-aligned ``minutes`` slot."""
    step = F.lit(int(minutes) * MICROS_PER_MINUTE)
    m = epoch_micros(ts)
    r = F.pmod(m, step)
    return from_epoch_micros(F.when(r == 0, m).otherwise(m - r + step))


def bucket_of(ts: str | Column, minutes: int) -> Column:
    """Integer clock-aligned bucket number of ``ts`` for buckets ``minutes`` wide."""
    m = epoch_micros(ts)
    step = F.lit(int(minutes) * MICROS_PER_MINUTE)
    return ((m - F.pmod(m, step)) / step).cast("long")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in minutes, as a double (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(float(MICROS_PER_MINUTE))


def add_minutes(ts: str | Column, minutes: Column | float) -> Column:
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MICROSECOND", (m * F.lit(MICROS_PER_MINUTE)).cast("long"), col_of(ts))


def any_of(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def count_true(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    return reduce(lambda a, b: a + b, [c.cast("int") for c in cols]) if cols else F.lit(0)


def exact_mean(c: str | Column, scale: int = 9, window: WindowSpec | None = None) -> Column:
    """Mean of the non-null values, summed exactly as a decimal; of a group's rows, or of a ``window``.

    A double ``avg`` depends on summation order, which changes with the number of
    partitions; summing decimals makes the mean (and anything rounded from it)
    independent of how the rows were split.
    """
    x = col_of(c)
    total, n = F.sum(x.cast(f"decimal(38,{scale})")), F.count(x)
    if window is not None:
        total, n = total.over(window), n.over(window)
    return (total / n).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` dividing first, null for a zero or null whole."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def counts_as_text(pairs: Column) -> Column:
    """Render an array of ``struct(key, n)`` as ``{'key': n, ...}``, largest count first.

    Ties are ordered by key ascending.
    """
    ordered = F.array_sort(
        F.transform(pairs, lambda p: F.struct((-p["n"]).alias("neg"), p["key"].alias("key"), p["n"].alias("n")))
    )
    items = F.transform(ordered, lambda p: F.concat(F.lit("'"), p["key"], F.lit("': "), p["n"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(items, ", "), F.lit("}"))
