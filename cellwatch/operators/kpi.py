"""KPI sample cleaning and feature derivation.

The processed KPI table is built as

    clean_kpi_timestamps -> regular_grid -> impute (ffill | interpolate | flag)
        -> breach_flags -> kpi_time_features -> rate_of_change -> health_score -> rolling_stats

Imputation runs before the flags, so filled values can breach. All per-site
steps share one partitioning by site and one ordering by time: a site's grid
is bounded by its span, so a site's rows always fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cellwatch.config import DEFAULT_SETTINGS, KPI_COLUMNS, METRICS, Settings
from cellwatch.functions.catalog import Rules, breach
from cellwatch.functions.expressions import (
    MICROS_PER_MINUTE,
    count_true,
    any_of,
    null_if_nan,
    parse_wallclock,
    round_half_even,
)
from cellwatch.functions.trailing import trailing_stats

SITE = "network_element_id"
TS = "timestamp"

# Grid slots generated per chunk; a site's grid is built as chunks of slots so
# that no single generated array grows with the site's span.
GRID_CHUNK = 96


def _site_window():
    return Window.partitionBy(SITE).orderBy(TS)


def _running(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def present_metrics(df: DataFrame, metrics=METRICS) -> list[str]:
    return [m for m in metrics if m in df.columns]


def clean_kpi_timestamps(raw: DataFrame) -> DataFrame:
    """Parse sample times as wall-clock time, drop unparseable rows, and turn NaN metrics into nulls."""
    exprs = []
    for c in raw.columns:
        if c == TS:
            exprs.append(parse_wallclock(c).alias(c))
        elif c in METRICS:
            exprs.append(null_if_nan(c).alias(c))
        else:
            exprs.append(F.col(c))
    return raw.select(*exprs).filter(F.col(TS).isNotNull())


def regular_grid(clean: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Put each site on a regular grid from its first to its last sample.

    The grid starts at the site's first sample time (not on the clock). Samples
    off the grid are dropped; of several samples on one slot the one sorting
    first by technology, region and then the metrics (ascending, nulls last) is
    kept; empty slots get null metrics. Technology and region are carried
    forward from the site's latest earlier non-null value.

    Repeated samples of one (site, time) are first reduced to the one that
    would be kept, by an aggregate that combines map-side before its shuffle
    on (site, time): a site flooded with copies of its samples does not send
    them all to one task. The reduced rows are then hash-partitioned by site
    once, and a site's rows there are bounded by its distinct sample times. Each
    sample on the grid then opens the slots up to the next one, in day-sized
    chunks, so no generated array grows with a gap.
    """
    metrics = present_metrics(clean)
    step = int(settings.granularity_minutes) * MICROS_PER_MINUTE
    carried = ("technology", "region", *metrics)
    sample_parts = []
    for c in carried:
        sample_parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    samples = (
        clean.filter(F.col(SITE).isNotNull())
        .groupBy(SITE, TS)
        .agg(F.min(F.struct(*sample_parts)).alias("_s"))
        .select(SITE, TS, *[F.col("_s")[c].alias(c) for c in carried])
    )
    # The per-site windows downstream reuse this partitioning and cost CPU rather
    # than bytes, so the configured number of partitions is kept as is instead
    # of letting adaptive execution merge them by size.
    n_parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_time = _site_window()
    run, whole = _running(in_time), _whole(in_time)
    first, last = F.first(TS).over(whole), F.last(TS).over(whole)
    slot_of = lambda time: F.timestamp_diff("MICROSECOND", F.col("_first"), F.col(time)) / F.lit(step)
    on_grid = (
        samples.repartition(n_parts, SITE)
        .withColumns({"_first": first, "_last": last})
        .filter(F.pmod(F.timestamp_diff("MICROSECOND", F.col("_first"), F.col(TS)), F.lit(step)) == 0)
        .withColumns({"_slot": slot_of(TS).cast("long"), "_end": F.floor(slot_of("_last")).cast("long") + 1})
    )
    opened = on_grid.withColumns(
        {
            "_after": F.coalesce(F.lead("_slot").over(in_time), F.col("_end")),
            "technology": F.last("technology", ignorenulls=True).over(run),
            "region": F.last("region", ignorenulls=True).over(run),
        }
    )
    chunks = F.sequence(F.col("_slot"), F.col("_after") - 1, F.lit(GRID_CHUNK).cast("long"))
    chunked = opened.select("*", F.explode(chunks).alias("_c"))
    slots = F.sequence(F.col("_c"), F.least(F.col("_c") + GRID_CHUNK, F.col("_after")) - 1)
    rows = chunked.select("*", F.explode(slots).alias("_k"))
    return rows.select(
        F.timestamp_add("MICROSECOND", F.col("_k") * F.lit(step), F.col("_first")).alias(TS),
        SITE,
        "technology",
        "region",
        *[F.when(F.col("_k") == F.col("_slot"), F.col(m)).alias(m) for m in metrics],
    )


def impute_ffill(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Fill each site's gaps with the latest earlier value, and leading gaps with the first value."""
    w = _site_window()
    run, whole = _running(w), _whole(w)
    fills = {
        m: F.coalesce(F.col(m), F.last(m, ignorenulls=True).over(run), F.first(m, ignorenulls=True).over(whole))
        for m in present_metrics(df, metrics)
    }
    return df.withColumns(fills)


def impute_interpolate(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Fill each site's gaps linearly by row position; leading and trailing gaps take the nearest value."""
    metrics = present_metrics(df, metrics)
    w = _site_window()
    run = _running(w)
    w_desc = Window.partitionBy(SITE).orderBy(F.col(TS).desc())
    run_desc = _running(w_desc)
    pos = "_pos"
    out = df.withColumn(pos, F.row_number().over(w))
    prev = {}
    for m in metrics:
        prev[f"_pv_{m}"] = F.last(m, ignorenulls=True).over(run)
        prev[f"_pp_{m}"] = F.last(F.when(F.col(m).isNotNull(), F.col(pos)), ignorenulls=True).over(run)
        prev[f"_nv_{m}"] = F.last(m, ignorenulls=True).over(run_desc)
        prev[f"_np_{m}"] = F.last(F.when(F.col(m).isNotNull(), F.col(pos)), ignorenulls=True).over(run_desc)
    out = out.withColumns({k: v for k, v in prev.items() if k.startswith(("_pv_", "_pp_"))})
    out = out.withColumns({k: v for k, v in prev.items() if k.startswith(("_nv_", "_np_"))})
    fills = {}
    for m in metrics:
        pv, pp, nv, np_ = (F.col(f"_{p}_{m}") for p in ("pv", "pp", "nv", "np"))
        slope = (nv - pv) / (np_ - pp).cast("double")
        fills[m] = (
            F.when(F.col(m).isNotNull(), F.col(m))
            .when(pv.isNotNull() & nv.isNotNull(), slope * (F.col(pos) - pp).cast("double") + pv)
            .otherwise(F.coalesce(pv, nv))
        )
    return out.withColumns(fills).select(*df.columns)


def flag_missing(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Add ``<metric>_missing`` for all metrics, true exactly when the value is null."""
    return df.withColumns({f"{m}_missing": F.col(m).isNull() for m in metrics})


def impute(df: DataFrame, strategy: str = "ffill", settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    if strategy == "ffill":
        return impute_ffill(df, settings.metrics)
    if strategy == "interpolate":
        return impute_interpolate(df, settings.metrics)
    if strategy == "flag":
        return flag_missing(df, settings.metrics)
    raise ValueError(f"unknown missing-value strategy {strategy!r}; use ffill, interpolate or flag")


def breach_flags(df: DataFrame, rules: Rules) -> DataFrame:
    """``<metric>_breach`` per rule, ``any_breach`` and ``critical_kpi_count``; never null."""
    tech = F.col("technology") if "technology" in df.columns else None
    flags = {f"{r.metric}_breach": breach(r, F.col(r.metric), tech) for r in rules.kpi if r.metric in df.columns}
    out = df.withColumns(flags)
    cols = [F.col(c) for c in flags]
    return out.withColumns({"any_breach": any_of(cols), "critical_kpi_count": count_true(cols).cast("int")})


def kpi_time_features(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hour, weekday (Monday 0), weekend and peak-hour flags, and the peak/off-peak slot."""
    hour = F.hour(TS)
    dow = F.weekday(TS)
    peak = (hour >= settings.peak_start_hour) & (hour < settings.peak_end_hour)
    return df.withColumns(
        {
            "hour": hour.cast("int"),
            "dayofweek": dow.cast("int"),
            "is_weekend": dow >= 5,
            "is_peak_hour": peak,
            "time_slot": F.when(peak, F.lit("peak")).otherwise(F.lit("off_peak")),
        }
    )


def rolling_columns(metrics, settings: Settings = DEFAULT_SETTINGS) -> list[str]:
    return [
        f"{m}_roll_{label}_{stat}" for m in metrics for label, _ in settings.rolling_windows for stat in ("mean", "std")
    ]


def rolling_stats(df: DataFrame, metrics=METRICS, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Trailing mean and sample standard deviation over the last n grid rows, rounded to 4.

    Means are exact at nine decimals, so a mean that falls on a rounding tie rounds
    the same way on every run. Where a window holds a value of 1e19 or more, the
    mean is that of the doubles. Deviations come from the window's own values in
    double precision.

    Spark's sliding frames go through a whole window again for every row. Here each
    site's columns are handed over as arrays, in which a step serves all rows.
    """
    metrics = present_metrics(df, metrics)
    windows = [n for _, n in settings.rolling_windows]
    names = rolling_columns(metrics, settings)

    def of_site(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(TS)
        values = np.array([rows[m].to_numpy() for m in metrics], dtype=float)
        stats = [stat for n in windows for stat in trailing_stats(values, n)]
        columns = [pa.array(stat[i], from_pandas=True) for i in range(len(metrics)) for stat in stats]
        return pa.table([*rows.columns, *columns], names=[*rows.column_names, *names])

    if not names:
        return df
    schema = StructType([*df.schema.fields, *[StructField(name, DoubleType()) for name in names]])
    return df.groupBy(SITE).applyInArrow(of_site, schema)


def rate_of_change(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Change from the site's previous grid row: ``<m>_delta`` (r4) and ``<m>_pct_chg`` (r2)."""
    metrics = present_metrics(df, metrics)
    w = _site_window()
    prev = {f"_prev_{m}": F.lag(m).over(w) for m in metrics}
    out = df.withColumns(prev)
    deltas = {f"{m}_delta": round_half_even(F.col(m) - F.col(f"_prev_{m}"), 4) for m in metrics}
    pcts = {
        f"{m}_pct_chg": round_half_even((F.try_divide(F.col(m), F.col(f"_prev_{m}")) - F.lit(1.0)) * F.lit(100.0), 2)
        for m in metrics
    }
    return out.withColumns({**deltas, **pcts}).select(*df.columns, *deltas.keys(), *pcts.keys())


def health_score(df: DataFrame, rules: Rules) -> DataFrame:
    """Weighted 0-100 health score from metrics min-max scaled over the whole table.

    A constant metric scales to 1 before the lower-is-better flip; a null in a
    non-constant metric makes the score null. The weight total covers every
    catalogue metric, present or not. The bounds are one scalar aggregate that
    the plan evaluates once and broadcasts.
    """
    present = [r for r in rules.kpi if r.metric in df.columns]
    if not present:
        return df.withColumn("kpi_health_score", F.lit(None).cast("double"))
    bounds = df.select(
        F.struct(*[F.min(r.metric).alias(f"{r.metric}_lo") for r in present], *[F.max(r.metric).alias(f"{r.metric}_hi") for r in present])
    ).scalar()
    # Bound once to a column: each field read of the subquery itself would be a
    # separate subquery that recomputes the whole input.
    with_bounds = df.withColumn("_bounds", bounds)
    total: Column | None = None
    for r in present:
        lo, hi = F.col("_bounds")[f"{r.metric}_lo"], F.col("_bounds")[f"{r.metric}_hi"]
        scaled = F.when(hi == lo, F.lit(1.0)).otherwise((F.col(r.metric) - lo) / (hi - lo))
        if not r.higher_is_better:
            scaled = F.lit(1.0) - scaled
        term = scaled * F.lit(float(r.weight))
        total = term if total is None else total + term
    weight = rules.total_weight
    score = total / F.lit(weight) * F.lit(100.0) if weight > 0 else total
    return with_bounds.withColumn("kpi_health_score", round_half_even(score, 2)).drop("_bounds")


def derive_kpi_features(filled: DataFrame, rules: Rules, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Filled grid to the processed KPI table: flags, calendar, rolling, change and health columns."""
    metrics = present_metrics(filled, settings.metrics)
    flagged = breach_flags(filled, rules)
    timed = kpi_time_features(flagged, settings)
    changed = rate_of_change(timed, metrics)
    # The rolling columns come last, as Spark can't leave them out where only the others are read.
    rolled = rolling_stats(health_score(changed, rules), metrics, settings)
    later = changed.columns[len(timed.columns) :]
    return rolled.select(*timed.columns, *rolling_columns(metrics, settings), *later, "kpi_health_score")


# Reference statements (DuckDB) of the KPI cleaning chain, used to test the jobs.
# ``kpi_chain_sql()`` defines common table expressions: kpi_clean, kpi_grid,
# kpi_filled (forward fill), cat (one row of catalogue values per metric) and
# kpi_flags (filled rows with breach flags, calendar columns and health score).
def kpi_chain_sql(metrics=METRICS) -> str:
    from cellwatch.operators.alarms import WALLCLOCK_SQL

    ms = list(metrics)
    parse = WALLCLOCK_SQL.format(c='"timestamp"')
    clean_cols = ", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in ms)
    order = ", ".join(["technology NULLS LAST", "region NULLS LAST"] + [f"{m} NULLS LAST" for m in ms])
    grid_cols = ", ".join(f"p.{m}" for m in ms)
    ffill = ", ".join(f"coalesce({m}, last_value({m} IGNORE NULLS) OVER w, first_value({m} IGNORE NULLS) OVER w_all) AS {m}" for m in ms)
    cat_cols = []
    for m in ms:
        for c in ("threshold", "threshold_4g", "threshold_5g", "health_weight", "breach_direction", "higher_is_better"):
            cat_cols.append(f"max({c}) FILTER (WHERE metric = '{m}') AS {m}__{c}")
    cmp = "(CASE WHEN cat.{m}__breach_direction = 'below' THEN {v} < {t} ELSE {v} > {t} END)"
    flags = []
    for m in ms:
        generic = cmp.format(m=m, v=f"f.{m}", t=f"cat.{m}__threshold")
        t4 = cmp.format(m=m, v=f"f.{m}", t=f"cat.{m}__threshold_4g")
        t5 = cmp.format(m=m, v=f"f.{m}", t=f"cat.{m}__threshold_5g")
        flags.append(
            f"coalesce(CASE WHEN cat.{m}__threshold_4g IS NOT NULL OR cat.{m}__threshold_5g IS NOT NULL THEN "
            f"(CASE f.technology WHEN '4G' THEN {t4} WHEN '5G' THEN {t5} ELSE false END) ELSE {generic} END, false) AS {m}_breach"
        )
    bounds = ", ".join(f"min({m}) AS {m}__lo, max({m}) AS {m}__hi" for m in ms)
    terms = []
    for m in ms:
        scaled = f"(CASE WHEN b.{m}__hi = b.{m}__lo THEN 1.0 ELSE (x.{m} - b.{m}__lo) / (b.{m}__hi - b.{m}__lo) END)"
        scaled = f"(CASE WHEN cat.{m}__higher_is_better THEN {scaled} ELSE 1.0 - {scaled} END)"
        terms.append(f"{scaled} * cat.{m}__health_weight")
    weight = " + ".join(f"cat.{m}__health_weight" for m in ms)
    any_b = " OR ".join(f"{m}_breach" for m in ms)
    count_b = " + ".join(f"CAST({m}_breach AS INTEGER)" for m in ms)
    return f"""
kpi_clean AS (
  SELECT * FROM (SELECT {parse} AS ts, network_element_id, technology, region, {clean_cols} FROM kpi_samples) WHERE ts IS NOT NULL),
kpi_sited AS (SELECT * FROM kpi_clean WHERE network_element_id IS NOT NULL),
kpi_bounds AS (SELECT network_element_id, min(ts) AS first_ts, max(ts) AS last_ts FROM kpi_sited GROUP BY 1),
kpi_slots AS (
  SELECT network_element_id, unnest(generate_series(first_ts, last_ts, INTERVAL 15 MINUTE)) AS ts FROM kpi_bounds),
kpi_picked AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.network_element_id, s.ts ORDER BY {order}) AS rn
    FROM kpi_sited s JOIN kpi_bounds b ON b.network_element_id = s.network_element_id
    WHERE date_diff('microsecond', b.first_ts, s.ts) % 900000000 = 0) WHERE rn = 1),
kpi_grid AS (
  SELECT g.ts, g.network_element_id,
    last_value(p.technology IGNORE NULLS) OVER (PARTITION BY g.network_element_id ORDER BY g.ts ROWS UNBOUNDED PRECEDING) AS technology,
    last_value(p.region IGNORE NULLS) OVER (PARTITION BY g.network_element_id ORDER BY g.ts ROWS UNBOUNDED PRECEDING) AS region,
    {grid_cols}
  FROM kpi_slots g LEFT JOIN kpi_picked p ON p.network_element_id = g.network_element_id AND p.ts = g.ts),
kpi_filled AS (
  SELECT ts, network_element_id, technology, region, {ffill}
  FROM kpi_grid
  WINDOW w AS (PARTITION BY network_element_id ORDER BY ts ROWS UNBOUNDED PRECEDING),
         w_all AS (PARTITION BY network_element_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
cat AS (SELECT {", ".join(cat_cols)} FROM kpi_catalog),
kpi_bounds_all AS (SELECT {bounds} FROM kpi_filled),
kpi_scored AS (
  SELECT x.*, round_even(({" + ".join(terms)}) / ({weight}) * 100.0 * 100.0, 0) / 100.0 AS kpi_health_score
  FROM kpi_filled x CROSS JOIN kpi_bounds_all b CROSS JOIN cat),
kpi_flagged AS (
  SELECT f.*, {", ".join(flags)}
  FROM kpi_scored f CROSS JOIN cat),
kpi_flags AS (
  SELECT *, ({any_b}) AS any_breach, ({count_b}) AS critical_kpi_count,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek
  FROM kpi_flagged)
"""


def _exact_mean_r4_sql(m: str, w: str) -> str:
    """Window mean of ``m`` rounded half to even at 4 decimals, decided in integers.

    Values are taken at 9 decimals as integers, so a mean that falls exactly on a
    rounding tie is recognised as one instead of being decided by float noise.
    """
    s = f"sum(CAST(round({m} * 1e9) AS HUGEINT)) OVER {w}"
    d = f"(count({m}) OVER {w} * 100000)"
    q = f"({s} // {d} - CASE WHEN {s} % {d} < 0 THEN 1 ELSE 0 END)"
    r = f"({s} - {q} * {d})"
    step = f"CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} THEN abs({q} % 2) ELSE 0 END"
    return f"CASE WHEN count({m}) OVER {w} > 0 THEN CAST({q} + {step} AS DOUBLE) / 10000.0 END"


def _reference_sql() -> dict[str, str]:
    ms = list(METRICS)
    base = "ts AS \"timestamp\", network_element_id, technology, region, " + ", ".join(ms)
    chain = kpi_chain_sql()
    # Change from the previous grid row, and trailing rolling statistics.
    roc_select = (
        'SELECT network_element_id, ts AS "timestamp", '
        + ", ".join(
            f"round_even(({m} - lag({m}) OVER w) * 10000.0, 0) / 10000.0 AS {m}_delta" for m in ms
        )
        + ", "
        + ", ".join(
            f"round_even(((CASE WHEN lag({m}) OVER w <> 0 THEN {m} / lag({m}) OVER w END) - 1.0) * 100.0 * 100.0, 0) / 100.0 AS {m}_pct_chg"
            for m in ms
        )
        + " FROM kpi_filled WINDOW w AS (PARTITION BY network_element_id ORDER BY ts)"
    )
    roll_select = (
        'SELECT network_element_id, ts AS "timestamp", '
        + ", ".join(
            f"{_exact_mean_r4_sql(m, f'w{n}')} AS {m}_roll_{label}_mean, "
            f"round_even(stddev_samp({m}) OVER w{n} * 10000.0, 0) / 10000.0 AS {m}_roll_{label}_std"
            for m in ms
            for label, n in DEFAULT_SETTINGS.rolling_windows
        )
        + " FROM kpi_filled WINDOW "
        + ", ".join(
            f"w{n} AS (PARTITION BY network_element_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            for _, n in DEFAULT_SETTINGS.rolling_windows
        )
    )
    return {
        "kpi_clean_timestamps": "WITH " + chain + f"SELECT {base} FROM kpi_clean",
        "kpi_regular_grid": "WITH " + chain + f"SELECT {base} FROM kpi_grid",
        "impute_ffill": "WITH " + chain + f"SELECT {base} FROM kpi_filled",
        "impute_interpolate": "WITH "
        + chain
        + ", numbered AS (SELECT *, row_number() OVER (PARTITION BY network_element_id ORDER BY ts) AS pos FROM kpi_grid), "
        + "bounds AS (SELECT *, "
        + ", ".join(
            f"last_value({m} IGNORE NULLS) OVER up AS {m}__pv, "
            f"last_value(CASE WHEN {m} IS NOT NULL THEN pos END IGNORE NULLS) OVER up AS {m}__pp, "
            f"first_value({m} IGNORE NULLS) OVER down AS {m}__nv, "
            f"first_value(CASE WHEN {m} IS NOT NULL THEN pos END IGNORE NULLS) OVER down AS {m}__np"
            for m in ms
        )
        + " FROM numbered WINDOW up AS (PARTITION BY network_element_id ORDER BY ts ROWS UNBOUNDED PRECEDING), "
        + "down AS (PARTITION BY network_element_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) "
        + 'SELECT ts AS "timestamp", network_element_id, technology, region, '
        + ", ".join(
            f"coalesce({m}, CASE WHEN {m}__pv IS NOT NULL AND {m}__nv IS NOT NULL THEN "
            f"({m}__nv - {m}__pv) / ({m}__np - {m}__pp) * (pos - {m}__pp) + {m}__pv END, {m}__pv, {m}__nv) AS {m}"
            for m in ms
        )
        + " FROM bounds",
        "kpi_flag_missing": "WITH "
        + chain
        + f"SELECT {base}, "
        + ", ".join(f"{m} IS NULL AS {m}_missing" for m in ms)
        + " FROM kpi_grid",
        "kpi_breach_flags": "WITH "
        + chain
        + 'SELECT network_element_id, ts AS "timestamp", '
        + ", ".join(f"{m}_breach" for m in ms)
        + ", any_breach, critical_kpi_count FROM kpi_flags",
        "kpi_health_score": "WITH " + chain + 'SELECT network_element_id, ts AS "timestamp", kpi_health_score FROM kpi_flags',
        "kpi_time_features": "WITH "
        + chain
        + """SELECT network_element_id, ts AS "timestamp", CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS dayofweek,
       isodow(ts) - 1 >= 5 AS is_weekend, hour(ts) >= 8 AND hour(ts) < 22 AS is_peak_hour,
       CASE WHEN hour(ts) >= 8 AND hour(ts) < 22 THEN 'peak' ELSE 'off_peak' END AS time_slot FROM kpi_grid""",
        "kpi_rate_of_change": "WITH " + chain + roc_select,
        "kpi_rolling_stats": "WITH " + chain + roll_select,
        "kpi_preprocess": "WITH "
        + chain
        + ", rolled AS ("
        + roll_select
        + "), changed AS ("
        + roc_select
        + ') SELECT f.ts AS "timestamp", f.network_element_id, f.technology, f.region, '
        + ", ".join(f"f.{m}" for m in ms)
        + ", "
        + ", ".join(f"f.{m}_breach" for m in ms)
        + ", f.any_breach, f.critical_kpi_count, f.hour, f.dayofweek, f.dayofweek >= 5 AS is_weekend, "
        + "hour(f.ts) >= 8 AND hour(f.ts) < 22 AS is_peak_hour, "
        + "CASE WHEN hour(f.ts) >= 8 AND hour(f.ts) < 22 THEN 'peak' ELSE 'off_peak' END AS time_slot, "
        + ", ".join(
            f"r.{m}_roll_{label}_{stat}" for m in ms for label, _ in DEFAULT_SETTINGS.rolling_windows for stat in ("mean", "std")
        )
        + ", "
        + ", ".join(f"c.{m}_delta" for m in ms)
        + ", "
        + ", ".join(f"c.{m}_pct_chg" for m in ms)
        + ", f.kpi_health_score FROM kpi_flags f "
        + 'JOIN rolled r ON r.network_element_id = f.network_element_id AND r."timestamp" = f.ts '
        + 'JOIN changed c ON c.network_element_id = f.network_element_id AND c."timestamp" = f.ts',
    }


REFERENCE_SQL = _reference_sql()
