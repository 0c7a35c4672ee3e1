"""Sustained degradation: runs of consecutive breaching grid rows, and daily trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, Settings
from cellwatch.functions.catalog import Rules, direction_of, threshold_of
from cellwatch.functions.expressions import any_of, exact_mean, round_half_even
from cellwatch.operators.stats import equal_width_bins

SITE = "network_element_id"
TS = "timestamp"

EPISODE_COLUMNS = (
    "network_element_id",
    "metric",
    "start",
    "end",
    "duration_periods",
    "duration_hours",
    "worst_value",
    "mean_value",
    "threshold",
    "breach_direction",
)


def _stack_metrics(df: DataFrame, rules: Rules, fields: dict) -> DataFrame:
    """Turn per-metric columns into rows: one struct per metric, exploded."""
    structs = []
    for r in rules.kpi:
        if r.metric not in df.columns:
            continue
        parts = [F.lit(r.metric).alias("metric")]
        parts += [expr(r).alias(name) for name, expr in fields.items()]
        structs.append(F.struct(*parts))
    return F.explode(F.array(*structs))


def degradation_episodes(flagged: DataFrame, rules: Rules, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Maximal runs of at least ``min_consecutive`` adjacent breaching rows per site and metric.

    All metrics are handled in one pass: for each metric the running count of
    non-breaching rows is the run key (gaps and islands), computed by one
    window over the site's time order; breaching rows are then stacked into
    (metric, run) rows and grouped. The grouping reuses the window's site
    partitioning, so no further shuffle happens.
    """
    w = Window.partitionBy(SITE).orderBy(TS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    metrics = [r for r in rules.kpi if r.metric in flagged.columns]
    runs = {f"_run_{r.metric}": F.sum((~F.col(f"{r.metric}_breach")).cast("long")).over(w) for r in metrics}
    # Rows without any breach end runs but are in none, so they are not stacked.
    keyed = flagged.withColumns(runs).filter(any_of([F.col(f"{r.metric}_breach") for r in metrics]))
    stacked = keyed.select(
        SITE,
        TS,
        _stack_metrics(
            keyed,
            rules,
            {
                "breach": lambda r: F.col(f"{r.metric}_breach"),
                "value": lambda r: F.col(r.metric),
                "run": lambda r: F.col(f"_run_{r.metric}"),
            },
        ).alias("s"),
    ).select(SITE, TS, "s.*")
    grouped = (
        stacked.filter(F.col("breach"))
        .groupBy(SITE, "metric", "run")
        .agg(
            F.min(TS).alias("start"),
            F.max(TS).alias("end"),
            F.count(F.lit(1)).alias("duration_periods"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
            exact_mean("value", settings.mean_scale).alias("_mean"),
        )
        .filter(F.col("duration_periods") >= settings.min_consecutive)
    )
    direction = direction_of(rules, F.col("metric"))
    return grouped.select(
        SITE,
        "metric",
        "start",
        "end",
        "duration_periods",
        round_half_even(F.col("duration_periods") * F.lit(settings.granularity_minutes / 60.0), 2).alias(
            "duration_hours"
        ),
        round_half_even(F.when(direction == "below", F.col("_min")).otherwise(F.col("_max")), 4).alias("worst_value"),
        round_half_even(F.col("_mean"), 4).alias("mean_value"),
        threshold_of(rules, F.col("metric")).alias("threshold"),
        direction.alias("breach_direction"),
    )


def select_sites(df: DataFrame, sites=()) -> DataFrame:
    """Rows of the chosen sites; an empty choice keeps every row (null sites included)."""
    sites = list(sites or ())
    if not sites:
        return df
    return df.filter(F.col(SITE).isin(sites))


def degradation_stats(episodes: DataFrame, sites=()) -> DataFrame:
    """Episode count, sites affected, longest episode and most frequent metric for the chosen sites."""
    chosen = select_sites(episodes, sites)
    return chosen.agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.count_distinct(SITE).alias("n_sites"),
        F.max("duration_hours").alias("longest_hours"),
        F.mode("metric", deterministic=True).alias("top_metric"),
    )


def degradation_histogram(episodes: DataFrame, n_bins: int = 30) -> DataFrame:
    """Episode counts per metric in equal duration bins spanning all episodes."""
    return equal_width_bins(episodes, "duration_hours", n_bins, bound_keys=[], count_keys=["metric"])


def daily_kpi_trend(kpi: DataFrame, rules: Rules) -> DataFrame:
    """Daily mean and breach share per metric and technology, with a centred 7-row mean.

    All metrics are aggregated in one grouped pass per (technology, day) and then
    stacked into rows.
    """
    metrics = [r for r in rules.kpi if r.metric in kpi.columns]
    day = F.to_date(TS)
    aggs = []
    for r in metrics:
        aggs += [
            F.avg(r.metric).alias(f"_mean_{r.metric}"),
            F.avg(F.col(f"{r.metric}_breach").cast("double")).alias(f"_rate_{r.metric}"),
        ]
    daily = kpi.filter(F.col("technology").isNotNull()).groupBy("technology", day.alias("day")).agg(*aggs)
    stacked = daily.select(
        "technology",
        "day",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.metric).alias("metric"),
                        F.col(f"_mean_{r.metric}").alias("daily_mean"),
                        F.col(f"_rate_{r.metric}").alias("breach_rate"),
                    )
                    for r in metrics
                ]
            )
        ).alias("s"),
    ).select("s.metric", "technology", "day", "s.daily_mean", "s.breach_rate")
    w = Window.partitionBy("metric", "technology").orderBy("day").rowsBetween(-3, 3)
    return stacked.select(
        "metric",
        "technology",
        "day",
        "daily_mean",
        "breach_rate",
        F.avg("daily_mean").over(w).alias("rolling_7d_mean"),
        (F.col("breach_rate") > 0.5).alias("high_breach_day"),
    )


def daily_health_trend(kpi: DataFrame, good: float = 80.0, warning: float = 60.0) -> DataFrame:
    """Daily mean health per technology, its centred 7-row mean and a status against two levels."""
    daily = (
        kpi.filter(F.col("technology").isNotNull())
        .groupBy("technology", F.to_date(TS).alias("day"))
        .agg(F.avg("kpi_health_score").alias("daily_health"))
    )
    w = Window.partitionBy("technology").orderBy("day").rowsBetween(-3, 3)
    h = F.col("daily_health")
    status = F.when(h.isNull(), F.lit(None).cast("string")).when(h >= good, "good").when(h >= warning, "warning").otherwise("poor")
    return daily.select("technology", "day", "daily_health", F.avg(h).over(w).alias("rolling_7d"), status.alias("status"))


# Reference statement (DuckDB) of the episodes, used to test the job: gaps and
# islands per site and metric over the ``kpi_flags`` expression of the KPI chain.
def episodes_cte(min_consecutive: int = DEFAULT_SETTINGS.min_consecutive) -> str:
    """Common table expressions ending in ``episodes``, to follow the KPI chain's."""
    from cellwatch.config import METRICS

    longer = " UNION ALL ".join(
        f"SELECT network_element_id, ts, '{m}' AS metric, {m} AS value, {m}_breach AS breach FROM kpi_flags"
        for m in METRICS
    )
    mean = "CAST(sum(CAST(round(value * 1e9) AS HUGEINT)) AS DOUBLE) / (count(value) * 1e9)"
    return f""", long AS ({longer}),
runs AS (
  SELECT *, sum(CASE WHEN breach THEN 0 ELSE 1 END)
    OVER (PARTITION BY network_element_id, metric ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM long),
eps AS (
  SELECT network_element_id, metric, min(ts) AS start, max(ts) AS "end", count(*) AS duration_periods,
    min(value) AS lo, max(value) AS hi, {mean} AS mean_value
  FROM runs WHERE breach GROUP BY network_element_id, metric, run HAVING count(*) >= {int(min_consecutive)}),
episodes AS (
  SELECT e.network_element_id, e.metric, e.start, e."end", e.duration_periods,
    round_even(e.duration_periods * (15 / 60.0) * 100.0, 0) / 100.0 AS duration_hours,
    round_even((CASE WHEN c.breach_direction = 'below' THEN e.lo ELSE e.hi END) * 10000.0, 0) / 10000.0 AS worst_value,
    round_even(e.mean_value * 10000.0, 0) / 10000.0 AS mean_value,
    c.threshold, c.breach_direction
  FROM eps e JOIN kpi_catalog c ON c.metric = e.metric)
"""


def _reference_sql() -> dict[str, str]:
    from cellwatch.operators.kpi import kpi_chain_sql

    from cellwatch.config import METRICS

    daily = " UNION ALL ".join(
        f"""SELECT '{m}' AS metric, technology, CAST(ts AS DATE) AS day, avg({m}) AS daily_mean,
  CAST(count_if({m}_breach) AS DOUBLE) / count(*) AS breach_rate
FROM kpi_flags WHERE technology IS NOT NULL GROUP BY ALL"""
        for m in METRICS
    )
    return {
        "degradation_episodes": "WITH " + kpi_chain_sql() + episodes_cte() + "SELECT * FROM episodes",
        "daily_health_trend": "WITH "
        + kpi_chain_sql()
        + """, daily AS (
  SELECT technology, CAST(ts AS DATE) AS day, avg(kpi_health_score) AS daily_health
  FROM kpi_flags WHERE technology IS NOT NULL GROUP BY ALL)
SELECT technology, day, daily_health,
  avg(daily_health) OVER (PARTITION BY technology ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS rolling_7d,
  CASE WHEN daily_health >= 80 THEN 'good' WHEN daily_health >= 60 THEN 'warning'
       WHEN daily_health IS NOT NULL THEN 'poor' END AS status
FROM daily""",
        "degradation_stats": "WITH "
        + kpi_chain_sql()
        + episodes_cte()
        + """SELECT count(*) AS n_episodes, count(DISTINCT network_element_id) AS n_sites, max(duration_hours) AS longest_hours,
  (SELECT metric FROM episodes GROUP BY metric ORDER BY count(*) DESC, metric LIMIT 1) AS top_metric
FROM episodes""",
        "degradation_histogram": "WITH "
        + kpi_chain_sql()
        + episodes_cte()
        + """, b AS (SELECT min(duration_hours) AS lo, max(duration_hours) AS hi, (max(duration_hours) - min(duration_hours)) / 30.0 AS w
  FROM episodes),
placed AS (
  SELECT e.metric, b.lo AS mn, b.hi AS mx, b.w,
    CASE WHEN b.hi = b.lo THEN 0 ELSE list_max(list_filter(range(30), lambda i: e.duration_hours >= b.lo + i * b.w)) END AS bin
  FROM episodes e, b)
SELECT metric, CAST(bin AS INTEGER) AS bin,
  CASE WHEN mx = mn THEN mn ELSE mn + bin * w END AS lo,
  CASE WHEN mx = mn THEN mx WHEN bin = 29 THEN mx ELSE mn + (bin + 1) * w END AS hi,
  count(*) AS n
FROM placed GROUP BY ALL""",
        "daily_kpi_trend": "WITH "
        + kpi_chain_sql()
        + f""", daily AS ({daily})
SELECT metric, technology, day, daily_mean, breach_rate,
  avg(daily_mean) OVER (PARTITION BY metric, technology ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    AS rolling_7d_mean,
  breach_rate > 0.5 AS high_breach_day
FROM daily""",
    }


REFERENCE_SQL = _reference_sql()
