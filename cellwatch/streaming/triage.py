"""KPI breaches with the alarms open at their time, from two streams that correct each other.

Each stream adds what a micro-batch brings to a table of its own: breaching samples,
and alarms with the time for which they are open. Reading puts both together, so a
late sample or alarm changes exactly the rows that it touches, whenever it arrives.

How many alarms are open is counted, not searched for: along a site's time every
raise adds one and every clearing takes one away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, SEVERITY_ORDER, Settings
from cellwatch.functions.catalog import Rules
from cellwatch.functions.expressions import add_minutes
from cellwatch.operators.alarms import clean_alarm_timestamps
from cellwatch.operators.kpi import breach_flags, clean_kpi_timestamps
from cellwatch.operators.ordering import with_running
from cellwatch.streaming.runner import read_batches, read_stream, run_until_drained, write_batch

SITE = "network_element_id"
TS = "timestamp"
BREACHES = f"{SITE} string, {TS} timestamp_ntz, metrics array<string>"
ALARMS = f"alarm_id string, {SITE} string, raised timestamp_ntz, until timestamp_ntz, severity string"


def breaching_samples(samples: DataFrame, rules: Rules) -> DataFrame:
    """Samples that breach a threshold as delivered, with the metrics that do."""
    flagged = breach_flags(samples, rules).filter(F.col("any_breach") & F.col(SITE).isNotNull())
    metrics = [F.when(F.col(f"{r.metric}_breach"), F.lit(r.metric)) for r in rules.kpi]
    return flagged.select(SITE, TS, F.array_compact(F.array(*metrics)).alias("metrics"))


def open_times(alarms: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """When each alarm opens and closes; ``until`` is null for those that stay open for good."""
    assumed = F.when(F.coalesce(F.col("status") == "Active", F.lit(False)), None)
    assumed = assumed.otherwise(add_minutes(TS, settings.open_alarm_hours * 60))
    until = F.coalesce("cleared_timestamp", assumed)
    return alarms.filter(F.col(SITE).isNotNull()).select("alarm_id", SITE, F.col(TS).alias("raised"), until.alias("until"), "severity")


def triage(breaches: DataFrame, alarms: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per site and time with a breach: the metrics, the open alarms and the worst severity among them."""
    alarms = alarms.dropDuplicates(["alarm_id"]).filter(F.col("until").isNull() | (F.col("until") > F.col("raised")))
    # Every alarm counts in total and under its severity.
    levels = {"_open": F.lit(1)} | {f"_{s}": F.when(F.col("severity") == s, 1).otherwise(0) for s in SEVERITY_ORDER}
    ends = F.explode(F.array(F.struct(F.col("raised").alias(TS), F.lit(1).alias("by")), F.struct(F.col("until").alias(TS), F.lit(-1).alias("by"))))
    changes = alarms.withColumn("_end", ends).filter(F.col("_end")[TS].isNotNull())
    changes = changes.select(SITE, F.col("_end")[TS].alias(TS), *[(level * F.col("_end.by")).alias(c) for c, level in levels.items()])
    changes = changes.groupBy(SITE, TS).agg(*[F.sum(c).alias(c) for c in levels])
    found = breaches.select(SITE, TS, F.explode("metrics").alias("metric")).groupBy(SITE, TS)
    found = found.agg(F.array_sort(F.collect_set("metric")).alias("breached_metrics"))
    # With one row for each site and time, changes at the time of a breach count for it.
    timeline = found.join(changes, [SITE, TS], "full")
    running = {f"{c}_now": c for c in levels}
    counted = with_running(timeline, [SITE], TS, [TS], running, "sum", settings.order_bucket_minutes)
    worst = F.coalesce(*[F.when(F.col(f"_{s}_now") > 0, F.lit(s)) for s in SEVERITY_ORDER])
    return counted.filter(F.col("breached_metrics").isNotNull()).select(
        SITE, TS, "breached_metrics", F.col("_open_now").alias("open_alarms"), worst.alias("worst_severity")
    )


def start_triage(
    spark: SparkSession,
    samples_source: str,
    alarms_source: str,
    store: str,
    rules: Rules,
    settings: Settings = DEFAULT_SETTINGS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream samples and alarms into the tables under ``store`` and wait for both.

    The store remembers what it has read: started again, it goes on with new files.
    """
    samples = clean_kpi_timestamps(read_stream(spark, samples_source, "kpi_samples", max_files_per_trigger))
    alarms = clean_alarm_timestamps(read_stream(spark, alarms_source, "alarm_log", max_files_per_trigger))
    for name, rows in (("breaches", breaching_samples(samples, rules)), ("alarms", open_times(alarms, settings))):

        def keep(batch: DataFrame, batch_id: int, name: str = name) -> None:
            write_batch(batch, f"{store}/{name}", batch_id)

        writer = rows.writeStream.foreachBatch(keep).option("checkpointLocation", f"{store}/checkpoints/{name}")
        run_until_drained(writer, trigger)


def read_triage(spark: SparkSession, store: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The triage as the rows that have arrived so far tell it."""
    breaches = read_batches(spark, f"{store}/breaches", BREACHES)
    alarms = read_batches(spark, f"{store}/alarms", ALARMS)
    breaches = spark.createDataFrame([], BREACHES) if breaches is None else breaches
    return triage(breaches, spark.createDataFrame([], ALARMS) if alarms is None else alarms, settings)
