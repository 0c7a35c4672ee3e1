"""Patterns in a site's alarms: flapping chains, time under Critical alarms, and cascades between types."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, Settings
from cellwatch.functions.expressions import MICROS_PER_MINUTE, bucket_of, epoch_micros, minutes_between
from cellwatch.operators.alarms import flag_flaps
from cellwatch.operators.ordering import merge_intervals

SITE = "network_element_id"
TYPE = "alarm_type"
TS = "timestamp"


def flap_chains(closed: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Chains of flapping repeats per site and type, each an alarm that stays and those dropped after it.

    Only chains with a dropped alarm are returned; ``chain_length`` counts all
    rows, exact repeats included. Rows without site or type never flap.
    """
    keyed = closed.filter(F.col(SITE).isNotNull() & F.col(TYPE).isNotNull()).select(SITE, TYPE, TS, "alarm_id")
    flagged = flag_flaps(keyed, settings).withColumn("_bucket", bucket_of(TS, settings.order_bucket_minutes))
    # Chains are counted per time bucket first; what begins a bucket without a kept alarm goes on from an earlier one.
    inside = Window.partitionBy(SITE, TYPE, "_bucket").orderBy(TS, "is_flap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = F.max(F.when(~F.col("is_flap"), F.col(TS))).over(inside)
    pieces = flagged.withColumn("_begun", begun).groupBy(SITE, TYPE, "_bucket", "_begun").agg(F.max(TS).alias("_last"), F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy(SITE, TYPE).orderBy("_bucket", "_begun").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chains = pieces.withColumn("first_raise", F.max("_begun").over(so_far)).groupBy(SITE, TYPE, "first_raise")
    chains = chains.agg(F.max("_last").alias("last_raise"), F.sum("_n").alias("chain_length"))
    return chains.filter(F.col("chain_length") > 1)


def critical_time(closed: DataFrame, settings: Settings = DEFAULT_SETTINGS, severity: str = "Critical") -> DataFrame:
    """Minutes per site and calendar day with an alarm of the severity open, overlaps counted once.

    ``n_stretches`` counts the separate stretches that cover part of the day.
    Alarms without site or clear time, or cleared before they were raised, don't count.
    """
    open_for = closed.filter(
        F.col(SITE).isNotNull() & (F.col("severity") == severity) & (F.col("cleared_timestamp") > F.col(TS))
    ).select(SITE, F.col(TS).alias("start"), F.col("cleared_timestamp").alias("end"))
    stretches = merge_intervals(open_for, [SITE], "start", "end", settings.order_bucket_minutes)
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))
    daily = stretches.select("*", F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    covered = minutes_between(F.greatest("start", midnight), F.least("end", F.date_add("day", 1).cast("timestamp_ntz")))
    return daily.groupBy(SITE, "day").agg(F.sum(covered).alias("critical_minutes"), F.count(F.lit(1)).alias("n_stretches"))


def followups(alarms: DataFrame, window_minutes: float = 360.0) -> DataFrame:
    """Which alarm types follow which on the same site within a window, and how much more often than usual.

    An alarm is followed by a type if one of that type is raised strictly later and
    at most the window later. ``lift`` compares the rate with that of all alarms,
    whatever their type.

    Each site's raise times are handed over as arrays, in which the next alarm of a
    type is looked up for all alarms at once.
    """
    width = int(round(window_minutes * MICROS_PER_MINUTE))

    def of_site(rows: pa.Table) -> pa.Table:
        types = rows["first_type"].combine_chunks().dictionary_encode()
        kind, t = types.indices.to_numpy(), rows["t"].to_numpy()
        found = []
        for next_kind, next_type in enumerate(types.dictionary.to_pylist()):
            later = np.sort(t[kind == next_kind])
            place = np.searchsorted(later, t, side="right")
            delay = later[np.minimum(place, len(later) - 1)] - t
            followed = (place < len(later)) & (delay <= width)
            n, total = np.zeros((2, len(types.dictionary)), np.int64)
            np.add.at(n, kind[followed], 1)
            np.add.at(total, kind[followed], delay[followed])
            firsts = np.flatnonzero(n)
            found.append(pa.table([types.dictionary.take(firsts), [next_type] * len(firsts), n[firsts], total[firsts]], schema))
        return pa.concat_tables(found)

    names = ["first_type", "next_type", "n_followed", "_delay"]
    schema = pa.schema(zip(names, [pa.string(), pa.string(), pa.int64(), pa.int64()], strict=True))
    typed = alarms.filter(F.col(SITE).isNotNull() & F.col(TYPE).isNotNull())
    events = typed.select(SITE, F.col(TYPE).alias("first_type"), epoch_micros(TS).alias("t"))
    per_site = events.groupBy(SITE).applyInArrow(of_site, "first_type string, next_type string, n_followed long, _delay long")
    pairs = per_site.groupBy("first_type", "next_type").agg(F.sum("n_followed").alias("n_followed"), F.sum("_delay").alias("_delay"))
    per_type = events.groupBy("first_type").agg(F.count(F.lit(1)).alias("n_first"))
    # One row per type, and one per pair of types.
    per_type = per_type.withColumn("_all", F.sum("n_first").over(Window.partitionBy()))
    usual = F.sum("n_followed").over(Window.partitionBy("next_type")) / F.col("_all")
    rate = F.col("n_followed") / F.col("n_first")
    return pairs.join(per_type, "first_type").select(
        "first_type",
        "next_type",
        "n_first",
        "n_followed",
        rate.alias("follow_rate"),
        (rate / usual).alias("lift"),
        (F.col("_delay") / F.col("n_followed") / F.lit(float(MICROS_PER_MINUTE))).alias("mean_delay_min"),
    )
