"""Alarm log as a stream: flap removal with late rows, and the set of open alarms.

Flap removal keeps a row unless another alarm of the same site and type was
raised before it (by raise time, then alarm id) less than the flap window
earlier. A late row therefore decides its own fate and may turn a later row
that was already kept into a flap, so the job keeps a change log instead of an
append-only output:

* ``rows``: every distinct parsed alarm, written once per micro-batch and
  partitioned by raise day;
* ``decisions``: (alarm_id, kept) for each row whose fate a micro-batch
  settled or changed.

A micro-batch reads only the raise days around its own rows (as many before and
after as the window may reach), so its cost follows
its own size and not the size of the log. The result is the newest decision of
each alarm joined back to its row.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.config import ALARM_COLUMNS, DEFAULT_SETTINGS, Settings
from cellwatch.operators.alarms import clean_alarm_timestamps, flag_flaps
from cellwatch.sources.tables import ALARM_RAW_SCHEMA
from cellwatch.streaming.runner import (
    BATCH_COL,
    read_batches,
    read_stream,
    run_until_drained,
    table_exists,
    write_batch,
)

SITE = "network_element_id"
DAY = "raise_day"

OPEN_ALARM_COLUMNS = ("alarm_id", SITE, "alarm_type", "severity", "timestamp")


def dedupe_batch(
    batch: DataFrame,
    batch_id: int,
    store: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Fold one micro-batch of parsed alarms into the change log under ``store``."""
    spark = batch.sparkSession
    rows_root, decisions_root = f"{store}/rows", f"{store}/decisions"
    rows = batch.select(*ALARM_COLUMNS).withColumn(DAY, F.to_date("timestamp"))
    keyed = F.col(SITE).isNotNull() & F.col("alarm_type").isNotNull()
    # Copies of a row without site or type are never flaps, so every copy stays.
    loose = rows.filter(~keyed)
    incoming = rows.filter(keyed).dropDuplicates(["alarm_id"])
    days = sorted({r[0] for r in rows.select(DAY).distinct().collect()})
    if not days:
        return
    # The raise days of the batch bound the distinct days listed here (a calendar, not the rows).
    reach = int(-(-settings.flap_window_minutes // 1440))
    near_days = sorted({d + timedelta(days=k) for d in days for k in range(-reach, reach + 1)})
    stored = read_batches(spark, rows_root)
    if stored is not None:
        stored = stored.filter((F.col(BATCH_COL) < F.lit(int(batch_id))) & F.col(DAY).isin(near_days)).drop(BATCH_COL)
        # A repeated alarm_id is an identical row, so it has the same raise day.
        fresh = incoming.join(stored.select("alarm_id"), on="alarm_id", how="left_anti").unionByName(loose)
    else:
        fresh = incoming.unionByName(loose)
    write_batch(fresh, rows_root, batch_id, partition_by=(DAY,))
    fresh = read_batches(spark, rows_root).filter(F.col(BATCH_COL) == F.lit(int(batch_id))).drop(BATCH_COL)

    columns = ("alarm_id", SITE, "alarm_type", "timestamp")
    nearby = fresh.select(*columns, F.lit(True).alias("_new"))
    if stored is not None:
        nearby = nearby.unionByName(stored.select(*columns, F.lit(False).alias("_new")))
    # Of the stored rows only those change that now follow a new one closely.
    flagged = flag_flaps(nearby, settings, previous="_new").filter(F.col("_new") | F.col("previous"))
    # Copies of a row without site or type share one decision.
    write_batch(flagged.select("alarm_id", (~F.col("is_flap")).alias("kept")).distinct(), decisions_root, batch_id)


def read_deduped(spark: SparkSession, store: str) -> DataFrame:
    """Kept alarms as the change log under ``store`` stands now."""
    rows = read_batches(spark, f"{store}/rows")
    decisions = read_batches(spark, f"{store}/decisions")
    if rows is None or decisions is None:
        return clean_alarm_timestamps(spark.createDataFrame([], ALARM_RAW_SCHEMA)).select(*ALARM_COLUMNS)
    latest = decisions.groupBy("alarm_id").agg(F.max_by("kept", BATCH_COL).alias("kept"))
    return rows.join(latest.filter(F.col("kept")), on="alarm_id", how="left_semi").select(*ALARM_COLUMNS)


def start_flap_removal(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the raw alarm log under ``source`` into the flap-removal change log and wait for it."""
    parsed = clean_alarm_timestamps(read_stream(spark, source, "alarm_log", max_files_per_trigger))
    writer = (
        parsed.writeStream.foreachBatch(lambda df, batch_id: dedupe_batch(df, batch_id, store, settings))
        .option("checkpointLocation", checkpoint)
    )
    run_until_drained(writer, trigger)


def open_alarms(parsed: DataFrame) -> DataFrame:
    """Alarms whose status is exactly Active and that carry no clear time, one row per alarm_id."""
    active = parsed.filter((F.col("status") == F.lit("Active")) & F.col("cleared_timestamp").isNull())
    return active.dropDuplicates(["alarm_id"]).select(*OPEN_ALARM_COLUMNS)


def start_open_alarms(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the raw alarm log into a Parquet table of open alarms and wait for it.

    The de-duplication state holds one key per open alarm; the file sink and its
    checkpoint make every row land exactly once across restarts.
    """
    parsed = clean_alarm_timestamps(read_stream(spark, source, "alarm_log", max_files_per_trigger))
    writer = (
        open_alarms(parsed)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    run_until_drained(writer, trigger)


def read_open_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Open alarms written so far (the file sink's log hides files of unfinished batches)."""
    schema = "alarm_id string, network_element_id string, alarm_type string, severity string, timestamp timestamp_ntz"
    if not table_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


# Reference statements (DuckDB) of the results once the whole log has arrived,
# used to test the streaming jobs: flap removal on the parsed rows (no closing)
# and the distinct open alarms.
def _reference_sql() -> dict[str, str]:
    from cellwatch.operators.alarms import ALARM_CHAIN_SQL

    columns = """alarm_id, ts AS "timestamp", cleared AS cleared_timestamp, network_element_id, technology, region,
  alarm_type, alarm_code, severity, severity_rank, status, description, duration_minutes"""
    return {
        "alarm_stream_dedupe": "WITH "
        + ALARM_CHAIN_SQL
        + f""", parsed_flagged AS (
  SELECT *, coalesce(network_element_id IS NOT NULL AND alarm_type IS NOT NULL AND
    date_diff('microsecond', lag(ts) OVER (PARTITION BY network_element_id, alarm_type ORDER BY ts, alarm_id), ts) < 600000000,
    false) AS is_flap
  FROM alarm_clean)
SELECT {columns} FROM parsed_flagged WHERE NOT is_flap""",
        "open_alarms_stream": "WITH "
        + ALARM_CHAIN_SQL
        + """SELECT DISTINCT alarm_id, network_element_id, alarm_type, severity, ts AS "timestamp"
FROM alarm_clean WHERE status = 'Active' AND cleared IS NULL""",
    }


REFERENCE_SQL = _reference_sql()
