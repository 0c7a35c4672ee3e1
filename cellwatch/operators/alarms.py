"""Alarm log cleaning and enrichment.

The processed alarm table is built as

    clean_alarm_timestamps -> close_active_alarms -> dedupe_flapping
        -> alarm_time_features -> classify_alarms -> inter_alarm_gap -> site_reliability

Closing sees the flapping repeats; the gaps and per-site means do not.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import ALARM_COLUMNS, DEFAULT_SETTINGS, Settings
from cellwatch.functions.catalog import Rules, severity_rank_of, with_category
from cellwatch.functions.expressions import (
    MICROS_PER_MINUTE,
    add_minutes,
    bucket_of,
    exact_mean,
    minutes_between,
    null_if_nan,
    parse_wallclock,
    round_half_even,
)

SITE = "network_element_id"


def clean_alarm_timestamps(raw: DataFrame) -> DataFrame:
    """Parse raise and clear times as wall-clock time; drop rows whose raise time does not parse.

    An unparseable clear time becomes null and the row stays. A NaN duration is
    treated as missing.
    """
    exprs = []
    for c in ALARM_COLUMNS:
        if c in ("timestamp", "cleared_timestamp"):
            exprs.append(parse_wallclock(c).alias(c))
        elif c == "duration_minutes":
            exprs.append(null_if_nan(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs).filter(F.col("timestamp").isNotNull())


def close_active_alarms(df: DataFrame, end_time=None) -> DataFrame:
    """Clear still-active alarms at the analysis end and recompute durations.

    The end defaults to the latest raise time in the table. When at least one
    row is active, every duration becomes (clear - raise) in minutes rounded to
    one decimal; otherwise the recorded durations stay. Adds ``is_active``.
    """
    is_active = F.coalesce(F.col("status") == F.lit("Active"), F.lit(False))
    facts = df.select(F.struct(F.max("timestamp").alias("end"), F.bool_or(is_active).alias("any")).alias("f")).scalar()
    # Bound once to a column so the subquery runs once, not once per field read.
    df = df.withColumn("_facts", facts)
    end = F.lit(end_time).cast("timestamp_ntz") if end_time is not None else F.col("_facts")["end"]
    any_active = F.col("_facts")["any"]
    cleared = F.when(is_active, end).otherwise(F.col("cleared_timestamp"))
    out = df.withColumn("is_active", is_active).withColumn("cleared_timestamp", cleared)
    duration = F.when(
        F.coalesce(any_active, F.lit(False)),
        round_half_even(minutes_between("timestamp", "cleared_timestamp"), 1),
    ).otherwise(F.col("duration_minutes"))
    return out.withColumn("duration_minutes", duration).drop("_facts")


def flag_flaps(df: DataFrame, settings: Settings = DEFAULT_SETTINGS, previous: str | None = None) -> DataFrame:
    """Add ``is_flap``: raised under the flap window after the previous alarm of its site and type.

    The previous alarm counts whether or not it is itself a flap, so a chain of
    close repeats keeps only its first row. Exact repeats are flaps of each
    other. Rows with a null site or type are never flaps. For a column named by
    ``previous``, a flap also gets the previous alarm's value as ``previous``.
    """
    within = settings.flap_window_minutes
    # A key's rows are spread over time buckets; those whose window reaches into the next one are shown there, too.
    width = max(settings.order_bucket_minutes, math.ceil(within))
    reached = F.sequence(bucket_of("timestamp", width), bucket_of(add_minutes("timestamp", within), width))
    shown = df.select("*", F.posexplode_outer(reached).alias("_copy", "_bucket"))
    before = Window.partitionBy(SITE, "alarm_type", "_bucket").orderBy("timestamp", "alarm_id")
    gap = F.timestamp_diff("MICROSECOND", F.lag("timestamp").over(before), F.col("timestamp"))
    is_flap = F.col(SITE).isNotNull() & F.col("alarm_type").isNotNull() & (gap < int(round(within * MICROS_PER_MINUTE)))
    added = {"is_flap": F.coalesce(is_flap, F.lit(False))}
    if previous:
        added["previous"] = F.when(is_flap, F.lag(previous).over(before))
    return shown.withColumns(added).filter(F.coalesce("_copy", F.lit(0)) == 0).select(*df.columns, *added)


def dedupe_flapping(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop flapping repeats (see :func:`flag_flaps`); kept rows are unchanged."""
    return flag_flaps(df, settings).filter(~F.col("is_flap")).drop("is_flap")


def flap_summary(df: DataFrame, settings: Settings = DEFAULT_SETTINGS, top_n: int = 5) -> DataFrame:
    """Flap count overall and for the ``top_n`` alarm types that flap most."""
    flaps = flag_flaps(df, settings).filter(F.col("is_flap"))
    per_type = flaps.groupBy("alarm_type").agg(F.count(F.lit(1)).alias("flap_count"))
    # One row per flapping type: small enough for a single-partition window.
    with_total = per_type.withColumn("total_flaps", F.sum("flap_count").over(Window.partitionBy()))
    top = with_total.orderBy(F.col("flap_count").desc(), F.col("alarm_type").asc()).limit(top_n)
    w = Window.orderBy(F.col("flap_count").desc(), F.col("alarm_type").asc())
    return top.select(
        "alarm_type",
        "flap_count",
        "total_flaps",
        F.row_number().over(w).cast("int").alias("flap_rank"),
    )


def alarm_time_features(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hour, weekday (Monday 0), weekend flag, day type and operations shift of the raise time."""
    hour = F.hour("timestamp")
    dow = F.weekday("timestamp")
    shift = (
        F.when((hour >= settings.morning_start_hour) & (hour < settings.afternoon_start_hour), F.lit("morning"))
        .when((hour >= settings.afternoon_start_hour) & (hour < settings.night_start_hour), F.lit("afternoon"))
        .otherwise(F.lit("night"))
    )
    return df.withColumns(
        {
            "hour": hour.cast("int"),
            "dayofweek": dow.cast("int"),
            "is_weekend": dow >= 5,
            "day_type": F.when(dow >= 5, F.lit("weekend")).otherwise(F.lit("weekday")),
            "shift": shift,
        }
    )


def duration_band(duration: str = "duration_minutes") -> F.Column:
    d = F.col(duration)
    return (
        F.when(d.isNull(), F.lit("unknown"))
        .when(d < 15, F.lit("short"))
        .when(d <= 60, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def classify_alarms(df: DataFrame, rules: Rules) -> DataFrame:
    """Category from the catalogue (``Other`` if unknown), rank from severity, and a duration band."""
    return with_category(df, rules).withColumns(
        {
            "severity_rank": severity_rank_of(F.col("severity")),
            "duration_band": duration_band(),
        }
    )


def inter_alarm_gap(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Minutes since the same site's previous alarm of any type, rounded to one decimal.

    Without flapping repeats a site has at most one alarm per type and flap
    window, however heavy its storms, so its alarms fit in one task.
    """
    earlier = Window.partitionBy(SITE).orderBy("timestamp", "alarm_type", "alarm_id")
    gap = round_half_even(minutes_between(F.lag("timestamp").over(earlier), "timestamp"), 1)
    return df.withColumn("inter_alarm_gap_min", F.when(F.col(SITE).isNotNull(), gap))


def site_reliability(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Attach each site's mean time between failures (hours) and mean time to repair (minutes).

    The means are taken where the gaps were found, so the alarms are not moved again.
    """
    site = Window.partitionBy(SITE)
    known = F.col(SITE).isNotNull()
    mtbf = exact_mean("inter_alarm_gap_min", settings.mean_scale, site) / F.lit(60.0)
    mttr = exact_mean("duration_minutes", settings.mean_scale, site)
    return df.withColumns(
        {
            "site_mtbf_hrs": F.when(known, round_half_even(mtbf, 2)),
            "site_mttr_min": F.when(known, round_half_even(mttr, 1)),
        }
    )


PROCESSED_ALARM_COLUMNS = ALARM_COLUMNS + (
    "is_active",
    "hour",
    "dayofweek",
    "is_weekend",
    "day_type",
    "shift",
    "alarm_category",
    "duration_band",
    "inter_alarm_gap_min",
    "site_mtbf_hrs",
    "site_mttr_min",
)


def active_alarms(clean: DataFrame) -> DataFrame:
    """Alarms whose status is exactly ``Active``, repeats kept."""
    return clean.filter(F.col("status") == F.lit("Active")).select("alarm_id", SITE, "alarm_type")


# Reference statements (DuckDB) of the alarm cleaning chain, used to test the jobs.
# ``ALARM_CHAIN_SQL`` defines common table expressions: alarm_clean, alarm_closed,
# alarm_flagged (with is_flap), alarm_kept and alarms (the processed table, time
# columns named ts and cleared).
WALLCLOCK_SQL = r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:\d{{2}})?') THEN try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') END"

ALARM_CHAIN_SQL = (
    """
alarm_parsed AS (
  SELECT alarm_id, """
    + WALLCLOCK_SQL.format(c='"timestamp"')
    + """ AS ts, """
    + WALLCLOCK_SQL.format(c="cleared_timestamp")
    + """ AS cleared,
    network_element_id, technology, region, alarm_type, alarm_code, severity, severity_rank, status, description,
    CASE WHEN isnan(duration_minutes) THEN NULL ELSE duration_minutes END AS duration_minutes
  FROM alarm_log),
alarm_clean AS (SELECT * FROM alarm_parsed WHERE ts IS NOT NULL),
alarm_facts AS (SELECT max(ts) AS end_ts, coalesce(bool_or(status = 'Active'), false) AS any_active FROM alarm_clean),
alarm_closing AS (
  SELECT c.*, coalesce(c.status = 'Active', false) AS is_active,
         CASE WHEN c.status = 'Active' THEN f.end_ts ELSE c.cleared END AS new_cleared, f.any_active
  FROM alarm_clean c CROSS JOIN alarm_facts f),
alarm_closed AS (
  SELECT alarm_id, ts, new_cleared AS cleared, network_element_id, technology, region, alarm_type, alarm_code,
         severity, severity_rank, status, description,
         CASE WHEN any_active THEN round_even(date_diff('microsecond', ts, new_cleared) / 60000000.0 * 10.0, 0) / 10.0
              ELSE duration_minutes END AS duration_minutes,
         is_active
  FROM alarm_closing),
alarm_flagged AS (
  SELECT *, coalesce(network_element_id IS NOT NULL AND alarm_type IS NOT NULL AND
         date_diff('microsecond', lag(ts) OVER (PARTITION BY network_element_id, alarm_type ORDER BY ts, alarm_id), ts) < 600000000, false) AS is_flap
  FROM alarm_closed),
alarm_kept AS (SELECT * EXCLUDE (is_flap) FROM alarm_flagged WHERE NOT is_flap),
alarm_enriched AS (
  SELECT k.alarm_id, k.ts, k.cleared, k.network_element_id, k.technology, k.region, k.alarm_type, k.alarm_code, k.severity,
         CASE k.severity WHEN 'Critical' THEN 1 WHEN 'Major' THEN 2 WHEN 'Minor' THEN 3 WHEN 'Warning' THEN 4 ELSE 99 END AS severity_rank,
         k.status, k.description, k.duration_minutes, k.is_active,
         CAST(hour(k.ts) AS INTEGER) AS hour, CAST(isodow(k.ts) - 1 AS INTEGER) AS dayofweek,
         isodow(k.ts) - 1 >= 5 AS is_weekend,
         CASE WHEN isodow(k.ts) - 1 >= 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
         CASE WHEN hour(k.ts) >= 6 AND hour(k.ts) < 14 THEN 'morning' WHEN hour(k.ts) >= 14 AND hour(k.ts) < 22 THEN 'afternoon' ELSE 'night' END AS shift,
         coalesce(cat.alarm_category, 'Other') AS alarm_category,
         CASE WHEN k.duration_minutes IS NULL THEN 'unknown' WHEN k.duration_minutes < 15 THEN 'short'
              WHEN k.duration_minutes <= 60 THEN 'medium' ELSE 'long' END AS duration_band,
         CASE WHEN k.network_element_id IS NOT NULL THEN round_even(date_diff('microsecond',
              lag(k.ts) OVER (PARTITION BY k.network_element_id ORDER BY k.ts, k.alarm_type, k.alarm_id), k.ts) / 60000000.0 * 10.0, 0) / 10.0 END AS inter_alarm_gap_min
  FROM alarm_kept k LEFT JOIN (SELECT alarm_type AS cat_type, alarm_category FROM alarm_catalog) cat ON cat.cat_type = k.alarm_type),
alarm_site AS (
  SELECT network_element_id, round_even(avg(inter_alarm_gap_min) / 60.0 * 100.0, 0) / 100.0 AS site_mtbf_hrs,
         round_even(avg(duration_minutes) * 10.0, 0) / 10.0 AS site_mttr_min
  FROM alarm_enriched WHERE network_element_id IS NOT NULL GROUP BY network_element_id),
alarms AS (
  SELECT e.*, s.site_mtbf_hrs, s.site_mttr_min
  FROM alarm_enriched e LEFT JOIN alarm_site s ON s.network_element_id = e.network_element_id)
"""
)

REFERENCE_SQL = {
    "alarm_clean_timestamps": "WITH "
    + ALARM_CHAIN_SQL
    + """SELECT alarm_id, ts AS "timestamp", cleared AS cleared_timestamp, network_element_id, technology, region,
       alarm_type, alarm_code, severity, severity_rank, status, description, duration_minutes FROM alarm_clean""",
    "alarm_close_active": "WITH "
    + ALARM_CHAIN_SQL
    + """SELECT alarm_id, ts AS "timestamp", cleared AS cleared_timestamp, network_element_id, technology, region,
       alarm_type, alarm_code, severity, severity_rank, status, description, duration_minutes, is_active FROM alarm_closed""",
    "dedupe_flapping": "WITH "
    + ALARM_CHAIN_SQL
    + """SELECT alarm_id, ts AS "timestamp", cleared AS cleared_timestamp, network_element_id, technology, region,
       alarm_type, alarm_code, severity, severity_rank, status, description, duration_minutes, is_active FROM alarm_kept""",
    "flap_summary": "WITH "
    + ALARM_CHAIN_SQL
    + """, per AS (SELECT alarm_type, count(*) AS flap_count FROM alarm_flagged WHERE is_flap GROUP BY alarm_type)
SELECT alarm_type, flap_count, (SELECT count(*) FROM alarm_flagged WHERE is_flap) AS total_flaps,
       CAST(row_number() OVER (ORDER BY flap_count DESC, alarm_type) AS INTEGER) AS flap_rank
FROM per ORDER BY flap_count DESC, alarm_type LIMIT 5""",
    "alarm_time_features": "WITH "
    + ALARM_CHAIN_SQL
    + """SELECT alarm_id, ts AS "timestamp", hour, dayofweek, is_weekend, day_type, shift FROM alarms""",
    "alarm_classify": "WITH " + ALARM_CHAIN_SQL + "SELECT alarm_id, alarm_category, severity_rank, duration_band FROM alarms",
    "inter_alarm_gap": "WITH " + ALARM_CHAIN_SQL + "SELECT alarm_id, inter_alarm_gap_min FROM alarms",
    "site_reliability": "WITH "
    + ALARM_CHAIN_SQL
    + "SELECT alarm_id, network_element_id, site_mtbf_hrs, site_mttr_min FROM alarms",
    "active_alarms": "WITH "
    + ALARM_CHAIN_SQL
    + "SELECT alarm_id, network_element_id, alarm_type FROM alarm_clean WHERE status = 'Active'",
    "alarm_preprocess": "WITH "
    + ALARM_CHAIN_SQL
    + """SELECT alarm_id, ts AS "timestamp", cleared AS cleared_timestamp, network_element_id, technology, region,
       alarm_type, alarm_code, severity, severity_rank, status, description, duration_minutes, is_active, hour, dayofweek,
       is_weekend, day_type, shift, alarm_category, duration_band, inter_alarm_gap_min, site_mtbf_hrs, site_mttr_min
FROM alarms""",
}
