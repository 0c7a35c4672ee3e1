"""Profiles of the loaded tables before cleaning: overviews, nulls, statistics and distributions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwatch.config import ALARM_COLUMNS, KPI_COLUMNS, METRICS
from cellwatch.functions.catalog import Rules, generic_breach, with_category
from cellwatch.functions.expressions import floor_minutes, pct, round_half_even
from cellwatch.functions.frames import combine_rows, with_metric_row
from cellwatch.operators.stats import box_stats, exact_quantiles

SITE = "network_element_id"
TS = "timestamp"


def stack_metrics(df: DataFrame, metrics, keys=()) -> DataFrame:
    """Long form ``keys + (metric, value)`` of the non-null metric values."""
    metrics = [m for m in metrics if m in df.columns]
    return (
        df.select(
            *keys,
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])).alias("s"),
        )
        .select(*keys, "s.metric", "s.value")
        .filter(F.col("value").isNotNull())
    )


def kpi_overview(kpi: DataFrame) -> DataFrame:
    """Rows, columns, sites, time range and the sorted distinct technologies and regions."""
    return kpi.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len([c for c in KPI_COLUMNS if c in kpi.columns])).cast("int").alias("n_columns"),
        F.count_distinct(SITE).alias("n_sites"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_time"),
        F.sort_array(F.collect_set("technology")).alias("technologies"),
        F.sort_array(F.collect_set("region")).alias("regions"),
    )


def alarm_overview(alarms: DataFrame) -> DataFrame:
    """Rows, columns, sites, raise-time range and distinct alarm types of the loaded log."""
    return alarms.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len([c for c in ALARM_COLUMNS if c in alarms.columns])).cast("int").alias("n_columns"),
        F.count_distinct(SITE).alias("n_sites"),
        F.min(TS).alias("first_raise"),
        F.max(TS).alias("last_raise"),
        F.count_distinct("alarm_type").alias("n_types"),
    )


def _null_rows(df: DataFrame, table: str, columns) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    counts = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols])).alias("s"),
        "_n",
    ).select("table_name", "s.column_name", round_half_even(pct(F.col("s.nulls"), F.col("_n")), 2).alias("missing_pct"))


def null_profile(kpi: DataFrame, alarms: DataFrame) -> DataFrame:
    """Percentage of missing values per column of both loaded tables (NaN counts as missing)."""
    return _null_rows(kpi, "kpi", KPI_COLUMNS).unionByName(_null_rows(alarms, "alarm", ALARM_COLUMNS))


def kpi_metric_stats(kpi: DataFrame, rules: Rules) -> DataFrame:
    """Per metric over its non-null values: min, mean, median, max, sample std and generic breach share."""
    rs = [r for r in rules.kpi if r.metric in kpi.columns]
    aggs = []
    for r in rs:
        x = F.col(r.metric)
        aggs += [
            F.min(x).alias(f"{r.metric}__min"),
            F.avg(x).alias(f"{r.metric}__mean"),
            F.max(x).alias(f"{r.metric}__max"),
            F.stddev_samp(x).alias(f"{r.metric}__std"),
            round_half_even(pct(F.count_if(x.isNotNull() & generic_breach(r, x)), F.count(x)), 2).alias(
                f"{r.metric}__breach_pct"
            ),
        ]
    wide = kpi.agg(*aggs)
    stats = ("min", "mean", "max", "std", "breach_pct")
    per_metric = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.metric).alias("metric"), *[F.col(f"{r.metric}__{s}").alias(s) for s in stats])
                    for r in rs
                ]
            )
        ).alias("s")
    ).select("s.*")
    # Medians over the stacked (metric, value) rows, so no metric's values meet in one task.
    stacked = kpi.select(
        F.explode(F.array(*[F.struct(F.lit(r.metric).alias("metric"), F.col(r.metric).cast("double").alias("value")) for r in rs])).alias("m")
    ).select("m.*")
    medians = exact_quantiles(stacked, "value", ["metric"], {"median": 0.5})
    return per_metric.join(medians, on="metric", how="left").select(
        "metric", "min", "mean", "median", "max", "std", "breach_pct"
    )


def value_counts(kpi: DataFrame, alarms: DataFrame, rules: Rules, top_types: int = 12) -> DataFrame:
    """Counts and shares of the categorical values of both tables; only the largest alarm types are kept."""

    def counts(df, fields):
        total = df.select(F.count(F.lit(1))).scalar()
        stacked = df.select(
            F.explode(F.array(*[F.struct(F.lit(name).alias("field"), expr.alias("value")) for name, expr in fields])).alias(
                "s"
            )
        ).select("s.*")
        return (
            stacked.filter(F.col("value").isNotNull())
            .groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("share_pct", round_half_even(pct(F.col("n"), total), 2))
        )

    kpi_counts = counts(kpi, [("technology", F.col("technology")), ("region", F.col("region"))])
    alarm_counts = counts(
        with_category(alarms, rules),
        [
            ("severity", F.col("severity")),
            ("status", F.col("status")),
            ("alarm_type", F.col("alarm_type")),
            ("alarm_category", F.col("alarm_category")),
        ],
    )
    w = Window.partitionBy("field").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = alarm_counts.withColumn("_r", F.row_number().over(w))
    alarm_kept = ranked.filter((F.col("field") != "alarm_type") | (F.col("_r") <= top_types)).drop("_r")
    return kpi_counts.unionByName(alarm_kept)


def alarm_duration_stats(alarms: DataFrame) -> DataFrame:
    """Distribution of recorded durations overall (severity null) and per severity, rounded to 1."""
    d = "duration_minutes"
    vals = alarms.filter(F.col(d).isNotNull())

    def aggs():
        return [
            F.count(F.lit(1)).alias("n"),
            round_half_even(F.avg(d), 1).alias("mean"),
            round_half_even(F.stddev_samp(d), 1).alias("std"),
            round_half_even(F.min(d), 1).alias("min"),
            round_half_even(F.max(d), 1).alias("max"),
        ]

    probs = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    order = ["severity", "n", "mean", "std", "min", "p25", "median", "p75", "max"]
    rounded = [round_half_even(F.col(k), 1).alias(k) for k in probs]
    known = vals.filter(F.col("severity").isNotNull())
    per = (
        known.groupBy("severity")
        .agg(*aggs())
        .join(exact_quantiles(known, d, ["severity"], probs), on="severity", how="inner")
        .select(*[c for c in order if c not in probs], *rounded)
    )
    overall = combine_rows(vals.agg(*aggs()), exact_quantiles(vals, d, [], probs).select(*probs)).select(
        F.lit(None).cast("string").alias("severity"), *[c for c in order[1:] if c not in probs], *rounded
    )
    return per.unionByName(overall).select(*order)


def kpi_histogram(kpi: DataFrame, metrics=METRICS, n_bins: int = 60) -> DataFrame:
    """Density histogram of each metric in ``n_bins`` equal bins; every bin is listed.

    A constant metric gets a single bin 0 of width 0 and a null density.
    """
    vals = stack_metrics(kpi, metrics)
    bounds = vals.groupBy("metric").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    lo, hi, x = F.col("_lo"), F.col("_hi"), F.col("value")
    width = (hi - lo) / F.lit(float(n_bins))

    def edge(i):
        return F.when(i >= n_bins, hi).otherwise(lo + i.cast("double") * width)

    placed = with_metric_row(vals, bounds)
    b = F.least(F.floor((x - lo) / (hi - lo) * F.lit(float(n_bins))), F.lit(n_bins - 1)).cast("int")
    placed = placed.withColumn("_b", F.when(hi == lo, F.lit(0)).otherwise(b))
    placed = placed.withColumn("_b", F.when((hi > lo) & (x < edge(F.col("_b"))), F.col("_b") - 1).otherwise(F.col("_b")))
    placed = placed.withColumn(
        "_b",
        F.when((hi > lo) & (F.col("_b") < n_bins - 1) & (x >= edge(F.col("_b") + 1)), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = placed.groupBy("metric", "_b").agg(F.count(F.lit(1)).alias("n"))
    bins = bounds.select(
        "metric", "_lo", "_hi", "_n", F.explode(F.when(F.col("_hi") > F.col("_lo"), F.sequence(F.lit(0), F.lit(n_bins - 1))).otherwise(F.array(F.lit(0)))).alias("_b")
    )
    out = bins.join(counts, on=["metric", "_b"], how="left")
    lo_e = F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(edge(F.col("_b")))
    hi_e = F.when(F.col("_hi") == F.col("_lo"), F.col("_hi")).otherwise(edge(F.col("_b") + 1))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select(
        "metric",
        F.col("_b").cast("int").alias("bin"),
        lo_e.alias("lo"),
        hi_e.alias("hi"),
        n.alias("n"),
        F.when(hi_e > lo_e, n / (F.col("_n") * (hi_e - lo_e))).alias("density"),
    )


KDE_POINTS = 1000


def kpi_density(kpi: DataFrame, metrics=METRICS, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian kernel density of each metric at ``points`` evenly spaced points.

    Bandwidth is ``std * n ** (-1/5)``; the points reach half the range beyond
    each end. Values are first reduced to (value, count) pairs by a grouped
    aggregate; each task then adds up its pairs' kernels at every point with
    NumPy, and a final grouped sum combines the tasks. Metrics with fewer than
    two distinct values have no rows.
    """
    vals = stack_metrics(kpi, metrics)
    params = vals.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("a"),
        F.max("value").alias("b"),
        F.count_distinct("value").alias("k"),
    )
    params = params.filter(F.col("k") >= 2).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    pairs = vals.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("c"))
    work = with_metric_row(pairs, params.select("metric", "a", "b", "h"))

    out_schema = T.StructType(
        [T.StructField("metric", T.StringType()), T.StructField("point", T.IntegerType()), T.StructField("part", T.DoubleType())]
    )

    def partial_sums(batches):
        sums = {}
        for pdf in batches:
            for metric, g in pdf.groupby("metric"):
                a, b, h = float(g["a"].iloc[0]), float(g["b"].iloc[0]), float(g["h"].iloc[0])
                span = b - a
                grid = np.linspace(a - span / 2.0, b + span / 2.0, points)
                v = g["value"].to_numpy(dtype=float)
                c = g["c"].to_numpy(dtype=float)
                acc = sums.setdefault(metric, np.zeros(points))
                for lo in range(0, len(v), 2048):
                    z = (grid[None, :] - v[lo : lo + 2048, None]) / h
                    acc += (c[lo : lo + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        for metric, acc in sums.items():
            yield pd.DataFrame({"metric": metric, "point": np.arange(points, dtype="int32"), "part": acc})

    parts = work.mapInPandas(partial_sums, schema=out_schema)
    summed = parts.groupBy("metric", "point").agg(F.sum("part").alias("_sum"))
    joined = summed.join(params.select("metric", "n", "a", "b", "h"), on="metric", how="inner")
    span = F.col("b") - F.col("a")
    x = F.col("a") - span / 2.0 + F.col("point").cast("double") * (F.lit(2.0) * span / F.lit(float(points - 1)))
    x = F.when(F.col("point") == points - 1, F.col("b") + span / 2.0).otherwise(x)
    norm = F.col("n").cast("double") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return joined.select("metric", "point", x.alias("x"), (F.col("_sum") / norm).alias("density"))


def kpi_box_stats(kpi: DataFrame, metrics=METRICS) -> DataFrame:
    """Box-plot statistics of each metric per technology."""
    vals = stack_metrics(kpi.filter(F.col("technology").isNotNull()), metrics, keys=("technology",))
    return box_stats(vals, "value", ["metric", "technology"])


def alarm_duration_box_stats(alarms: DataFrame) -> DataFrame:
    """Box-plot statistics of durations per severity."""
    vals = alarms.filter(F.col("duration_minutes").isNotNull() & F.col("severity").isNotNull())
    return box_stats(vals, "duration_minutes", ["severity"])


def kpi_hourly_series(kpi: DataFrame, rules: Rules, site: str | None = None) -> DataFrame:
    """Hourly mean of each metric over every clock hour of the loaded range (empty hours kept).

    With ``site`` the series is that site's; otherwise it is fleet-wide.
    """
    rs = [r for r in rules.kpi if r.metric in kpi.columns]
    rows = kpi if site is None else kpi.filter(F.col(SITE) == F.lit(site))
    hourly = rows.groupBy(floor_minutes(TS, 60).alias("hour_start")).agg(*[F.avg(r.metric).alias(r.metric) for r in rs])
    hours = rows.agg(floor_minutes(F.min(TS), 60).alias("_lo"), floor_minutes(F.max(TS), 60).alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    full = hours.join(hourly, on="hour_start", how="left")
    stacked = full.select(
        "hour_start",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.metric).alias("metric"),
                        F.col(r.metric).alias("mean_value"),
                        generic_breach(r, F.col(r.metric)).alias("breach"),
                    )
                    for r in rs
                ]
            )
        ).alias("s"),
    )
    return stacked.select("s.metric", "hour_start", "s.mean_value", "s.breach")


def site_kpi_series(clean: DataFrame, rules: Rules, sites=(), metrics=()) -> DataFrame:
    """Samples of chosen sites and metrics as delivered, with threshold crossings; an empty choice means all.

    The generic threshold applies whatever the technology. Missing values never breach.
    """
    chosen = [r for r in rules.kpi if r.metric in clean.columns and (not metrics or r.metric in metrics)]
    rows = clean.filter(F.col(SITE).isNotNull())
    rows = rows.filter(F.col(SITE).isin(list(sites))) if sites else rows
    each = [
        F.struct(
            F.lit(r.metric).alias("metric"),
            F.col(r.metric).alias("value"),
            F.lit(float(r.threshold)).alias("threshold"),
            generic_breach(r, F.col(r.metric)).alias("breach"),
        )
        for r in chosen
    ]
    empty = "array<struct<metric:string,value:double,threshold:double,breach:boolean>>"
    return rows.select(SITE, "timestamp", F.explode(F.array(*each).cast(empty)).alias("s")).select(SITE, "timestamp", "s.*")


def kpi_hour_site_means(kpi: DataFrame, metric: str = "throughput_mbps") -> DataFrame:
    """Mean of one metric per site and hour of day."""
    return (
        kpi.filter(F.col(SITE).isNotNull())
        .groupBy(SITE, F.hour(TS).cast("int").alias("hour"))
        .agg(F.avg(metric).alias("mean_value"))
    )


def alarm_temporal_counts(alarms: DataFrame) -> DataFrame:
    """Alarm counts by hour of day and by weekday (Monday 0), each split by severity."""
    sev = alarms.filter(F.col("severity").isNotNull())
    stacked = sev.select(
        "severity",
        F.explode(
            F.array(
                F.struct(F.lit("hour").alias("grain"), F.hour(TS).cast("int").alias("slot")),
                F.struct(F.lit("weekday").alias("grain"), F.weekday(TS).cast("int").alias("slot")),
            )
        ).alias("s"),
    )
    return stacked.groupBy("s.grain", "s.slot", "severity").agg(F.count(F.lit(1)).alias("n")).select(
        "grain", "slot", "severity", "n"
    )


def alarm_type_site_counts(alarms: DataFrame, types: Column) -> DataFrame:
    """Alarm count for every (type, site) pair of the distinct non-null values, zero-filled.

    ``types`` is the array of distinct alarm types; each distinct site
    is expanded over it with a generator and the observed counts are joined on.
    """
    counts = (
        alarms.filter(F.col("alarm_type").isNotNull() & F.col(SITE).isNotNull())
        .groupBy("alarm_type", SITE)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sites = alarms.filter(F.col(SITE).isNotNull()).select(SITE).distinct()
    cells = sites.withColumn("_types", types).select(F.explode("_types").alias("alarm_type"), SITE)
    return cells.join(counts, on=["alarm_type", SITE], how="left").select(
        "alarm_type", SITE, F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def infer_granularity(kpi: DataFrame) -> DataFrame:
    """Most common gap between a site's consecutive samples and the expected rows per site.

    The gap is the mode of the per-site differences (smallest on a tie), cut to
    whole minutes; the expected rows are ``floor(span / gap) + 1`` over the
    whole table's span, using the uncut gap.
    """
    # Repeats of one (site, time) are counted rather than ordered: each repeat
    # contributes a zero gap, and the window then runs over distinct times only,
    # so copies of a site's samples never pile up in one task.
    per_time = (
        kpi.filter(F.col(SITE).isNotNull() & F.col(TS).isNotNull())
        .groupBy(SITE, TS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(SITE).orderBy(TS)
    steps = per_time.select(
        F.timestamp_diff("MICROSECOND", F.lag(TS).over(w), F.col(TS)).alias("_gap"), F.lit(1).cast("long").alias("_k")
    ).filter(F.col("_gap").isNotNull())
    repeats = per_time.filter(F.col("_n") > 1).select(
        F.lit(0).cast("long").alias("_gap"), (F.col("_n") - 1).alias("_k")
    )
    counted = steps.unionByName(repeats).groupBy("_gap").agg(F.sum("_k").alias("_k"))
    # The most frequent gap, the smallest one on a tie.
    top = F.max(F.struct(F.col("_k"), (-F.col("_gap")).alias("_neg")))
    gap = counted.agg((-top["_neg"]).alias("gap"))
    span = kpi.agg(F.timestamp_diff("MICROSECOND", F.min(TS), F.max(TS)).alias("span"))
    return combine_rows(gap, span).select(
        F.floor(F.col("gap") / F.lit(60_000_000)).cast("long").alias("granularity_minutes"),
        (F.floor(F.try_divide(F.col("span"), F.col("gap"))) + 1).cast("long").alias("expected_rows_per_site"),
    )


# Reference statements (DuckDB) of the profiling tables, used to test the jobs.
# They read ``kpi_clean`` and ``alarm_clean`` of the two cleaning chains.
def _reference_sql() -> dict[str, str]:
    from cellwatch.operators.alarms import ALARM_CHAIN_SQL
    from cellwatch.operators.kpi import kpi_chain_sql

    base = "WITH " + kpi_chain_sql() + ", " + ALARM_CHAIN_SQL
    kpi_names = {"timestamp": "ts"}
    alarm_names = {"timestamp": "ts", "cleared_timestamp": "cleared"}
    nulls = " UNION ALL ".join(
        [
            f"SELECT 'kpi' AS table_name, '{c}' AS column_name, "
            f"round_even(CAST(count(*) - count({kpi_names.get(c, c)}) AS DOUBLE) / count(*) * 100.0 * 100.0, 0) / 100.0 "
            f"AS missing_pct FROM kpi_clean"
            for c in KPI_COLUMNS
        ]
        + [
            f"SELECT 'alarm', '{c}', "
            f"round_even(CAST(count(*) - count({alarm_names.get(c, c)}) AS DOUBLE) / count(*) * 100.0 * 100.0, 0) / 100.0 "
            f"FROM alarm_clean"
            for c in ALARM_COLUMNS
        ]
    )
    hourly = " UNION ALL ".join(
        f"""SELECT '{m}' AS metric, h.hour_start, avg(k.{m}) AS mean_value,
  coalesce(CASE WHEN c.breach_direction = 'below' THEN avg(k.{m}) < c.threshold ELSE avg(k.{m}) > c.threshold END, false) AS breach
FROM hours h LEFT JOIN kpi_clean k ON date_trunc('hour', k.ts) = h.hour_start
CROSS JOIN (SELECT * FROM kpi_catalog WHERE metric = '{m}') c
GROUP BY h.hour_start, c.breach_direction, c.threshold"""
        for m in METRICS
    )
    stats = " UNION ALL ".join(
        f"""SELECT '{m}' AS metric, min(k.{m}) AS min, avg(k.{m}) AS mean, quantile_cont(k.{m}, 0.5) AS median,
  max(k.{m}) AS max, stddev_samp(k.{m}) AS std,
  round_even(CAST(count_if(CASE WHEN c.breach_direction = 'below' THEN k.{m} < c.threshold ELSE k.{m} > c.threshold END)
    AS DOUBLE) / count(k.{m}) * 100.0 * 100.0, 0) / 100.0 AS breach_pct
FROM kpi_clean k CROSS JOIN (SELECT * FROM kpi_catalog WHERE metric = '{m}') c GROUP BY c.breach_direction, c.threshold"""
        for m in METRICS
    )
    r1 = "round_even(({}) * 10.0, 0) / 10.0"
    dur = ", ".join(
        [
            "count(*) AS n",
            r1.format("avg(duration_minutes)") + " AS mean",
            r1.format("stddev_samp(duration_minutes)") + " AS std",
            r1.format("min(duration_minutes)") + " AS min",
            r1.format("quantile_cont(duration_minutes, 0.25)") + " AS p25",
            r1.format("quantile_cont(duration_minutes, 0.5)") + " AS median",
            r1.format("quantile_cont(duration_minutes, 0.75)") + " AS p75",
            r1.format("max(duration_minutes)") + " AS max",
        ]
    )
    def box(values: str, keys: str) -> str:
        """Box statistics of ``values`` (a query with columns key..., x) grouped by ``keys``."""
        return f""", vals AS ({values}),
q AS (SELECT {keys}, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM vals GROUP BY {keys}),
w AS (
  SELECT {", ".join(f"q.{k}" for k in keys.split(", "))}, q.q1, q.median, q.q3,
    min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
    max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
  FROM q JOIN vals v USING ({keys}) GROUP BY ALL)
SELECT w.*, (SELECT count(*) FROM vals v2 WHERE {" AND ".join(f"v2.{k} = w.{k}" for k in keys.split(", "))}
  AND (v2.x < w.whisker_low OR v2.x > w.whisker_high)) AS n_outliers
FROM w"""

    kpi_vals = " UNION ALL ".join(
        f"SELECT '{m}' AS metric, technology, {m} AS x FROM kpi_clean WHERE {m} IS NOT NULL AND technology IS NOT NULL"
        for m in METRICS
    )
    hist_vals = " UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS x FROM kpi_clean WHERE {m} IS NOT NULL" for m in METRICS)
    return {
        "kpi_box_stats": base + box(kpi_vals, "metric, technology"),
        "alarm_duration_box_stats": base
        + box("SELECT severity, duration_minutes AS x FROM alarms WHERE duration_minutes IS NOT NULL AND severity IS NOT NULL", "severity"),
        "kpi_histogram": base
        + f""", vals AS ({hist_vals}),
b AS (SELECT metric, min(x) AS lo, max(x) AS hi, count(*) AS total, (max(x) - min(x)) / 60.0 AS w FROM vals GROUP BY metric),
placed AS (
  SELECT v.metric, CASE WHEN b.hi = b.lo THEN 0 ELSE list_max(list_filter(range(60), lambda i: v.x >= b.lo + i * b.w)) END AS bin
  FROM vals v JOIN b USING (metric)),
counts AS (SELECT metric, bin, count(*) AS n FROM placed GROUP BY ALL),
bins AS (
  SELECT b.*, i AS bin FROM b, (SELECT unnest(range(60)) AS i) r WHERE b.hi > b.lo OR r.i = 0),
edged AS (
  SELECT metric, bin, total,
    CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS e_lo,
    CASE WHEN hi = lo THEN hi WHEN bin = 59 THEN hi ELSE lo + (bin + 1) * w END AS e_hi
  FROM bins)
SELECT e.metric, CAST(e.bin AS INTEGER) AS bin, e.e_lo AS lo, e.e_hi AS hi, coalesce(c.n, 0) AS n,
  CASE WHEN e.e_hi > e.e_lo THEN coalesce(c.n, 0) / (e.total * (e.e_hi - e.e_lo)) END AS density
FROM edged e LEFT JOIN counts c ON c.metric = e.metric AND c.bin = e.bin""",
        "value_counts": base
        + """, kpi_n AS (SELECT count(*) AS total FROM kpi_clean),
alarm_n AS (SELECT count(*) AS total FROM alarm_clean),
kpi_vals AS (
  SELECT 'technology' AS field, technology AS value FROM kpi_clean UNION ALL SELECT 'region', region FROM kpi_clean),
alarm_vals AS (
  SELECT 'severity' AS field, severity AS value FROM alarm_clean
  UNION ALL SELECT 'status', status FROM alarm_clean
  UNION ALL SELECT 'alarm_type', alarm_type FROM alarm_clean
  UNION ALL SELECT 'alarm_category', coalesce(c.alarm_category, 'Other')
    FROM alarm_clean a LEFT JOIN alarm_catalog c ON c.alarm_type = a.alarm_type),
counted AS (
  SELECT field, value, count(*) AS n, 'kpi' AS t FROM kpi_vals WHERE value IS NOT NULL GROUP BY ALL
  UNION ALL SELECT field, value, count(*), 'alarm' FROM alarm_vals WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rn FROM counted)
SELECT field, value, n,
  round_even(CAST(n AS DOUBLE) / (CASE WHEN t = 'kpi' THEN (SELECT total FROM kpi_n) ELSE (SELECT total FROM alarm_n) END)
    * 100.0 * 100.0, 0) / 100.0 AS share_pct
FROM ranked WHERE field <> 'alarm_type' OR rn <= 12""",
        "infer_granularity": base
        + """, sited AS (SELECT network_element_id, ts FROM kpi_clean WHERE network_element_id IS NOT NULL),
gaps AS (SELECT date_diff('microsecond', lag(ts) OVER (PARTITION BY network_element_id ORDER BY ts), ts) AS gap FROM sited),
common AS (SELECT gap FROM gaps WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap LIMIT 1)
SELECT CAST(floor(c.gap / 60000000) AS BIGINT) AS granularity_minutes,
  CAST(floor(date_diff('microsecond', min(s.ts), max(s.ts)) / c.gap) AS BIGINT) + 1 AS expected_rows_per_site
FROM sited s, common c GROUP BY c.gap""",
        "kpi_metric_stats": base + stats,
        "alarm_duration_stats": base
        + f"""SELECT severity, {dur} FROM alarm_clean WHERE duration_minutes IS NOT NULL AND severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT NULL, {dur} FROM alarm_clean WHERE duration_minutes IS NOT NULL""",
        "alarm_overview": base
        + """SELECT count(*) AS n_rows, 13 AS n_columns, count(DISTINCT network_element_id) AS n_sites,
  min(ts) AS first_raise, max(ts) AS last_raise, count(DISTINCT alarm_type) AS n_types
FROM alarm_clean""",
        "kpi_overview": base
        + """SELECT count(*) AS n_rows, 12 AS n_columns, count(DISTINCT network_element_id) AS n_sites,
  min(ts) AS first_time, max(ts) AS last_time,
  list_sort(list_distinct(list(technology) FILTER (WHERE technology IS NOT NULL))) AS technologies,
  list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))) AS regions
FROM kpi_clean""",
        "null_profile": base + nulls,
        "alarm_type_site_counts": base
        + """, types AS (SELECT DISTINCT alarm_type FROM alarm_clean WHERE alarm_type IS NOT NULL),
sites AS (SELECT DISTINCT network_element_id FROM alarm_clean WHERE network_element_id IS NOT NULL),
counts AS (SELECT alarm_type, network_element_id, count(*) AS n FROM alarm_clean GROUP BY ALL)
SELECT t.alarm_type, s.network_element_id, coalesce(c.n, 0) AS n
FROM types t CROSS JOIN sites s
LEFT JOIN counts c ON c.alarm_type = t.alarm_type AND c.network_element_id = s.network_element_id""",
        "kpi_hour_site_means": base
        + """SELECT network_element_id, CAST(hour(ts) AS INTEGER) AS hour, avg(throughput_mbps) AS mean_value
FROM kpi_clean WHERE network_element_id IS NOT NULL GROUP BY ALL""",
        "alarm_temporal_counts": base
        + """SELECT 'hour' AS grain, CAST(hour(ts) AS INTEGER) AS slot, severity, count(*) AS n
FROM alarm_clean WHERE severity IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'weekday', CAST(isodow(ts) - 1 AS INTEGER), severity, count(*)
FROM alarm_clean WHERE severity IS NOT NULL GROUP BY ALL""",
        "kpi_hourly_series": base
        + f""", hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour_start
  FROM kpi_clean)
{hourly}""",
    }


REFERENCE_SQL = _reference_sql()
