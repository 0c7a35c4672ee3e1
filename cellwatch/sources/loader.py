"""One entry point for loading the KPI samples or the alarm log from any supported source.

``kind`` is ``parquet``, ``csv`` or ``sql`` (a database over JDBC). Source
columns are renamed to the canonical names, the optional time window is
applied, and the result has the raw table layout the cleaning jobs expect:
times stay wall-clock text, to be parsed (and rejected when unparseable) by
the cleaners.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cellwatch.functions.expressions import parse_wallclock
from cellwatch.sources import jdbc
from cellwatch.sources.tables import (
    REQUIRED_ALARM_COLUMNS,
    conform_columns,
    filter_window,
    prefilter_text_window,
    read_csv_text,
    window_bounds,
    with_declared_types,
)

KINDS = ("parquet", "csv", "sql")


def load_source(
    spark: SparkSession,
    name: str,
    kind: str,
    location: str,
    start=None,
    end=None,
    column_map: Mapping[str, str | None] | None = None,
    jdbc_table: str | None = None,
    jdbc_properties: dict | None = None,
    jdbc_slices: int = 1,
) -> DataFrame:
    """Load ``kpi_samples`` or ``alarm_log`` from a file path or a JDBC URL.

    For files, ``location`` is a path (or folder of part files); for ``sql`` it
    is the JDBC URL and ``jdbc_table`` the table name. The time window keeps
    rows whose time falls inside it (a date covers its whole day); the raw time
    text is kept as it is.
    """
    if name not in ("kpi_samples", "alarm_log"):
        raise ValueError(f"unknown table {name!r}; use kpi_samples or alarm_log")
    if kind not in KINDS:
        raise ValueError(f"unknown source kind {kind!r}; use one of {', '.join(KINDS)}")
    if kind == "sql":
        # The database compares whole seconds and leaves out its end; the exact bound follows below.
        first, last = window_bounds(start, end)
        typed = jdbc.read_jdbc_table(
            spark,
            location,
            jdbc_table or name,
            name,
            first,
            last and last + timedelta(seconds=1),
            jdbc_slices,
            jdbc_properties,
            column_map=column_map,
        )
    else:
        raw = read_csv_text(spark, location, name) if kind == "csv" else spark.read.parquet(location)
        required = REQUIRED_ALARM_COLUMNS if name == "alarm_log" else ("timestamp", "network_element_id")
        typed = with_declared_types(conform_columns(raw, column_map, required, name), name)
    windowed = prefilter_text_window(typed, start, end)
    if start is None and end is None:
        return windowed
    # Exact bound on the parsed time; the raw text itself is left for the cleaners.
    exact = filter_window(windowed.withColumn("_t", parse_wallclock("timestamp")), start, end, "_t")
    return exact.drop("_t")
