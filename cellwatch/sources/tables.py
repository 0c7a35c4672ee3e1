"""Raw input tables: declared schemas, readers and the load window.

Raw tables keep their times as text, exactly as an element manager or a
performance collector exports them; parsing happens in the cleaning operators.
Every reader declares its schema, so nothing is inferred from the data.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.config import METRICS

log = logging.getLogger(__name__)

KPI_RAW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("network_element_id", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in METRICS]
)

ALARM_RAW_SCHEMA = T.StructType(
    [
        T.StructField("alarm_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("cleared_timestamp", T.StringType()),
        T.StructField("network_element_id", T.StringType()),
        T.StructField("technology", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("alarm_type", T.StringType()),
        T.StructField("alarm_code", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("severity_rank", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("duration_minutes", T.DoubleType()),
    ]
)

KPI_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("breach_direction", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("threshold_4g", T.DoubleType()),
        T.StructField("threshold_5g", T.DoubleType()),
        T.StructField("health_weight", T.DoubleType()),
        T.StructField("higher_is_better", T.BooleanType()),
    ]
)

ALARM_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("alarm_type", T.StringType()),
        T.StructField("alarm_code", T.StringType()),
        T.StructField("alarm_category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("severity_rank", T.IntegerType()),
    ]
)

SCHEMAS = {
    "kpi_samples": KPI_RAW_SCHEMA,
    "alarm_log": ALARM_RAW_SCHEMA,
    "kpi_catalog": KPI_CATALOG_SCHEMA,
    "alarm_catalog": ALARM_CATALOG_SCHEMA,
}

# Columns an alarm log must carry for the cleaning job.
REQUIRED_ALARM_COLUMNS = ("alarm_id", "timestamp", "network_element_id", "alarm_type", "severity", "status")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the four input tables from ``folder/name.fmt`` with its declared schema."""
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        return with_declared_types(read_csv_text(spark, path, name), name)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def read_csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV file with a header, every column as text under its header name.

    Only alarm descriptions may hold line breaks; the other tables are read
    line by line, so Spark can split a large file.
    """
    return spark.read.option("header", True).option("escape", '"').option("multiLine", name == "alarm_log").csv(path)


def with_declared_types(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name``, found by name; absent columns and unreadable values are null."""
    return df.select(
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in SCHEMAS[name].fields
        ]
    )


def read_kpi_csv(spark: SparkSession, path: str) -> DataFrame:
    """KPI samples from a CSV file with a header; times stay text for the cleaner."""
    return with_declared_types(read_csv_text(spark, path, "kpi_samples"), "kpi_samples")


def read_alarm_csv(spark: SparkSession, path: str) -> DataFrame:
    """Alarm log from a CSV file with a header; quoted fields may hold commas and line breaks."""
    return with_declared_types(read_csv_text(spark, path, "alarm_log"), "alarm_log")


def conform_columns(
    df: DataFrame,
    column_map: Mapping[str, str | None] | None = None,
    required: tuple[str, ...] = (),
    table: str = "table",
) -> DataFrame:
    """Rename source columns to the canonical names and warn about gaps.

    ``column_map`` maps canonical name to source name; ``None`` entries are
    ignored. A mapped source column that is absent, or a required canonical
    column that is still missing after renaming, is logged, not raised.
    """
    renames = {}
    for canonical, raw in (column_map or {}).items():
        if raw is None or raw == canonical:
            continue
        if raw in df.columns:
            renames[raw] = canonical
        else:
            log.warning("%s: mapped column %r for %r is absent", table, raw, canonical)
    out = df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in required if c not in out.columns]
    if missing:
        log.warning("%s: required columns missing: %s", table, ", ".join(missing))
    return out


_DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _bound(value: str | datetime | None, is_end: bool) -> tuple[datetime | None, bool]:
    """Resolve a window bound to (instant, inclusive).

    A date covers its whole day, so an end date becomes the next midnight,
    exclusive. A timestamp is exact and inclusive.
    """
    if value is None:
        return None, True
    if isinstance(value, datetime):
        return value, True
    text = str(value).strip()
    if _DATE_ONLY.match(text):
        day = datetime.strptime(text, "%Y-%m-%d")
        return (day + timedelta(days=1), False) if is_end else (day, True)
    return datetime.fromisoformat(text), True


def window_bounds(start=None, end=None) -> tuple[datetime | None, datetime | None]:
    """First and last instant of a window; an end date gives the midnight after it."""
    return _bound(start, is_end=False)[0], _bound(end, is_end=True)[0]


def filter_window(df: DataFrame, start=None, end=None, ts_col: str = "timestamp") -> DataFrame:
    """Keep rows with ``start <= ts <= end`` on a parsed ``timestamp_ntz`` column."""
    lo, _ = _bound(start, is_end=False)
    hi, hi_inclusive = _bound(end, is_end=True)
    ts = F.col(ts_col)
    if lo is not None:
        df = df.filter(ts >= F.lit(lo.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    if hi is not None:
        h = F.lit(hi.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        df = df.filter(ts <= h if hi_inclusive else ts < h)
    return df


def prefilter_text_window(df: DataFrame, start=None, end=None, ts_col: str = "timestamp") -> DataFrame:
    """Coarse filter on raw time text that the Parquet scan can push down.

    Wall-clock text sorts like the time it spells, whatever zone suffix follows,
    so a string range that is one second wider than the window removes only rows
    the exact filter would remove too (unparseable text outside the range is
    dropped by the cleaner anyway).
    """
    lo, _ = _bound(start, is_end=False)
    hi, _ = _bound(end, is_end=True)
    c = F.col(ts_col)
    if lo is not None:
        df = df.filter(c >= F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")))
    if hi is not None:
        df = df.filter(c < F.lit((hi + timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")))
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a table; a rerun replaces the previous output rather than appending to it."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("escape", '"')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
