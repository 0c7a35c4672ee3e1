"""Running values over a key's ordered rows that stay balanced when one key dominates.

A per-key ordering is normally a window partitioned by the key, which sends
every row of the key to one task. One storm-heavy site can hold a large share of
the alarm log, so the rows here are split by clock buckets: the window runs per
(key, bucket), and what earlier buckets hold comes from a small per-bucket aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.expressions import bucket_of

BUCKET_COL = "_order_bucket"
CARRY_COL = "_bucket_carry"


def with_running(
    df: DataFrame,
    keys: list[str],
    ts_col: str,
    order: list,
    values: dict[str, str],
    how: str,
    bucket_minutes: int,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums or maxima (``how``) over the key's rows so far; ``values`` maps new columns to old ones.

    Rows are ordered by ``order``, which must begin with ``ts_col``. With
    ``inclusive`` unset the row itself doesn't count. Keys must not be null. What
    earlier buckets hold is carried on from one row per key and bucket.
    """
    combine = {"sum": F.sum, "max": F.max}[how]
    columns = df.columns
    bucketed = df.withColumn(BUCKET_COL, bucket_of(ts_col, bucket_minutes))
    carried = {out: f"{CARRY_COL}_{out}" for out in values}
    per_bucket = bucketed.groupBy(*keys, BUCKET_COL).agg(*[combine(values[out]).alias(c) for out, c in carried.items()])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, BUCKET_COL, *[combine(c).over(earlier).alias(c) for c in carried.values()])
    inside = Window.partitionBy(*keys, BUCKET_COL).orderBy(*order)
    inside = inside.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = bucketed.join(carry, on=[*keys, BUCKET_COL], how="left")
    joined = joined.withColumns({out: combine(value).over(inside) for out, value in values.items()})
    if how == "sum":
        both = {out: F.coalesce(out, F.lit(0)) + F.coalesce(c, F.lit(0)) for out, c in carried.items()}
    else:
        both = {out: F.greatest(out, c) for out, c in carried.items()}
    return joined.withColumns(both).select(*columns, *values)


def merge_intervals(df: DataFrame, keys: list[str], start: str, end: str, bucket_minutes: int) -> DataFrame:
    """Join intervals of a key that overlap or touch, directly or through others, into stretches.

    Returns ``keys``, ``start`` and ``end``. Every interval must end after it starts.
    """
    # Of intervals with one start only the longest matters.
    longest = df.groupBy(*keys, start).agg(F.max(end).alias(end))
    reached = with_running(longest, keys, start, [start], {"_reached": end}, "max", bucket_minutes, inclusive=False)
    opens = F.when(F.col("_reached").isNull() | (F.col(start) > F.col("_reached")), F.col(start))
    opened = with_running(reached.withColumn("_opens", opens), keys, start, [start], {"_stretch": "_opens"}, "max", bucket_minutes)
    return opened.groupBy(*keys, "_stretch").agg(F.max(end).alias(end)).select(*keys, F.col("_stretch").alias(start), end)
