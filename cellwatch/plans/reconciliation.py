"""An account of every raw row: processed, or rejected for a reason and set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, METRICS, Settings
from cellwatch.functions.expressions import MICROS_PER_MINUTE, null_if_nan, parse_wallclock, pct
from cellwatch.operators.alarms import flag_flaps

SITE = "network_element_id"
TS = "timestamp"
# Reasons in the order in which they are tried.
REJECTIONS = {"kpi_samples": ("bad_time", "no_site", "off_grid", "superseded"), "alarm_log": ("bad_time", "flap")}


def rejected_samples(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw KPI samples that don't reach the regular grid, unchanged, with their ``outcome``.

    Equal rows are counted first and written out again at the end, so a sample sent
    a million times is compared once.
    """
    columns = raw.columns
    variants = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_time", parse_wallclock(TS))
    first = variants.filter(F.col("_time").isNotNull() & F.col(SITE).isNotNull()).groupBy(SITE).agg(F.min("_time").alias("_first"))
    offset = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_time"))
    step = F.lit(int(settings.granularity_minutes) * MICROS_PER_MINUTE)
    reason = (
        F.when(F.col("_time").isNull(), "bad_time").when(F.col(SITE).isNull(), "no_site").when(F.pmod(offset, step) != 0, "off_grid")
    )
    judged = variants.join(first, SITE, "left").withColumn("outcome", reason)
    # The grid keeps the sample that sorts first; equal ones differ at most in how the time is written.
    values = [null_if_nan(c) if c in METRICS else F.col(c) for c in ("technology", "region", *METRICS) if c in columns]
    order = [v.asc_nulls_last() for v in values]
    place = F.row_number().over(Window.partitionBy(SITE, "_time").orderBy(*order, TS))
    on_grid = judged.filter(F.col("outcome").isNull()).withColumn("outcome", F.lit("superseded"))
    on_grid = on_grid.withColumn("_copies", F.col("_copies") - F.when(place == 1, 1).otherwise(0))
    rejected = judged.filter(F.col("outcome").isNotNull()).unionByName(on_grid).filter(F.col("_copies") > 0)
    return rejected.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*columns, "outcome")


def rejected_alarms(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw alarm records that don't reach the processed table, unchanged, with their ``outcome``."""
    columns = raw.columns
    timed = raw.withColumns({"_written": F.col(TS), TS: parse_wallclock(TS)})
    lost = timed.filter(F.col(TS).isNull()).withColumn("outcome", F.lit("bad_time"))
    flaps = flag_flaps(timed.filter(F.col(TS).isNotNull()), settings).filter("is_flap").drop("is_flap")
    rejected = lost.unionByName(flaps.withColumn("outcome", F.lit("flap")))
    return rejected.withColumn(TS, F.col("_written")).select(*columns, "outcome")


def reconcile(samples: DataFrame, alarms: DataFrame, output: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the rejected rows of both tables under ``output`` and count all rows by outcome.

    There is a folder for each table, with one partition for each reason; neither may
    exist yet. Rows that aren't rejected are ``kept``. Every outcome has a row.
    """
    spark = samples.sparkSession
    parts = []
    for name, raw, rejected in (
        ("kpi_samples", samples, rejected_samples(samples, settings)),
        ("alarm_log", alarms, rejected_alarms(alarms, settings)),
    ):
        rejected.write.partitionBy("outcome").parquet(f"{output}/{name}")
        schema = rejected.schema
        found = spark.read.schema(schema).parquet(f"{output}/{name}").groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
        reasons = spark.createDataFrame([(name, r) for r in REJECTIONS[name]], "source_table string, outcome string")
        reasons = reasons.join(found, "outcome", "left").select("source_table", "outcome", F.coalesce("n", F.lit(0)).alias("n_rows"))
        kept = raw.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name), F.lit("kept"), "n")
        # All rows are kept but for the rejected ones.
        lost = found.select(F.lit(name), F.lit("kept"), -F.col("n"))
        kept = kept.union(lost).toDF("source_table", "outcome", "n_rows")
        parts.append(reasons.union(kept.groupBy("source_table", "outcome").agg(F.sum("n_rows").alias("n_rows"))))
    whole = F.sum("n_rows").over(Window.partitionBy("source_table"))
    return parts[0].union(parts[1]).withColumn("share_pct", pct(F.col("n_rows"), whole))
