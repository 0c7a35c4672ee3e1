"""KPI samples and alarm log from an operator database over JDBC.

The reads are split into time slices, one partition each, so a large table is
pulled by many tasks in parallel and each slice's bound is evaluated by the
database. Times are compared as ``yyyy-MM-dd HH:mm:ss`` text, which orders the
same way as the times themselves whether the column holds text or timestamps.
Rows come back conformed to the raw table schemas, so the cleaning jobs read
them exactly as they read Parquet exports.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.sources.tables import SCHEMAS, conform_columns

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def _as_time(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.strptime(str(value)[:19], TIME_FORMAT)


def time_slice_predicates(
    column: str,
    start: str | datetime | None,
    end: str | datetime | None,
    slices: int = 1,
    quote: str = '"',
) -> list[str]:
    """WHERE clauses that split [start, end) into ``slices`` equal time ranges.

    With an open bound the clause simply omits it; with both bounds missing
    there is one clause that keeps every row.
    """
    col = f"{quote}{column}{quote}"
    if start is None or end is None or slices <= 1:
        parts = []
        if start is not None:
            parts.append(f"{col} >= '{_as_time(start).strftime(TIME_FORMAT)}'")
        if end is not None:
            parts.append(f"{col} < '{_as_time(end).strftime(TIME_FORMAT)}'")
        return [" AND ".join(parts) if parts else "1 = 1"]
    lo, hi = _as_time(start), _as_time(end)
    if hi <= lo:
        return [f"{col} >= '{lo.strftime(TIME_FORMAT)}' AND {col} < '{hi.strftime(TIME_FORMAT)}'"]
    step = (hi - lo) / slices
    edges = [lo + step * i for i in range(slices)] + [hi]
    # Whole seconds, so adjacent slices share an exact boundary.
    edges = [e - timedelta(microseconds=e.microsecond) for e in edges]
    return [
        f"{col} >= '{a.strftime(TIME_FORMAT)}' AND {col} < '{b.strftime(TIME_FORMAT)}'"
        for a, b in zip(edges[:-1], edges[1:])
        if a < b
    ]


def conform_raw(df: DataFrame, name: str) -> DataFrame:
    """Cast a database result to the raw schema of ``name``; times become wall-clock text."""
    out = []
    for field in SCHEMAS[name].fields:
        if field.name not in df.columns:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = df.schema[field.name].dataType.simpleString()
        if field.name in ("timestamp", "cleared_timestamp") and src.startswith("timestamp"):
            out.append(F.date_format(F.col(field.name), "yyyy-MM-dd HH:mm:ss").alias(field.name))
        else:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    slices: int = 1,
    properties: dict | None = None,
    column_map: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """One raw table (``name`` is ``kpi_samples`` or ``alarm_log``) read in parallel time slices.

    ``column_map`` maps canonical column names to those of the database.
    """
    props = {"fetchsize": "10000", **(properties or {})}
    predicates = time_slice_predicates((column_map or {}).get("timestamp") or "timestamp", start, end, slices)
    df = spark.read.jdbc(url=url, table=table, predicates=predicates, properties=props)
    return conform_raw(conform_columns(df, column_map, table=name), name)


def read_network_tables(
    spark: SparkSession,
    url: str,
    kpi_table: str = "kpi_samples",
    alarm_table: str = "alarm_log",
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    slices: int = 1,
    properties: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """KPI samples and alarm log with optional time bounds, as the raw Parquet tables would give them."""
    kpi = read_jdbc_table(spark, url, kpi_table, "kpi_samples", start, end, slices, properties)
    alarms = read_jdbc_table(spark, url, alarm_table, "alarm_log", start, end, slices, properties)
    return kpi, alarms
