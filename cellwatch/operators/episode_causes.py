"""Degradation episodes and the alarms around them: likely causes, and incidents across metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, SEVERITY_ORDER, Settings
from cellwatch.functions.catalog import Rules
from cellwatch.functions.expressions import add_minutes, bucket_of, epoch_micros, minutes_between
from cellwatch.operators.correlation import alarm_episode_cooccurrence

SITE = "network_element_id"


def episode_causes(episodes: DataFrame, alarms: DataFrame, ranking: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For each episode, the alarm raised shortly before it whose type is the likeliest cause of its metric.

    Candidates are the site's alarms from ``lookback_hours`` before the start up to
    the start. The highest ``combined_score`` in ``ranking`` (all pairs of type and
    metric) wins; on a tie the latest raised, then the smallest type and alarm id.
    Episodes without a candidate stay, with a count of 0 and null columns.

    Alarms and episodes meet in time buckets as long as the lookback. As an episode
    fills at least an hour, an alarm meets only a few of them in its two buckets.
    """
    width = int(round(settings.lookback_hours * 60))
    eps = episodes.select(SITE, "metric", "start", "duration_hours")
    raised = alarms.filter(F.col(SITE).isNotNull()).select(
        SITE, bucket_of("timestamp", width).alias("_bucket"), "alarm_id", "alarm_type", F.col("timestamp").alias("raised")
    )
    own = bucket_of("start", width)
    asked = eps.select(SITE, "metric", "start", F.explode(F.array(own - 1, own)).alias("_bucket"))
    in_time = (F.col("raised") <= F.col("start")) & (F.col("raised") >= add_minutes("start", -float(width)))
    scores = ranking.select("alarm_type", F.col("kpi_metric").alias("metric"), "combined_score")
    # One score per alarm type and metric, so the candidates stay where they met.
    candidates = asked.join(raised, [SITE, "_bucket"]).filter(in_time).join(F.broadcast(scores), ["alarm_type", "metric"], "left")
    # The smallest of these wins; an unranked type comes last.
    place = F.struct(-F.coalesce("combined_score", F.lit(-1.0)), -epoch_micros("raised"), "alarm_type", "alarm_id")
    cause = F.min_by(F.struct("alarm_id", "alarm_type", "raised", "combined_score"), place)
    best = candidates.groupBy(SITE, "metric", "start").agg(F.count(F.lit(1)).alias("n_candidates"), cause.alias("_cause"))
    return eps.join(best, [SITE, "metric", "start"], "left").select(
        SITE,
        "metric",
        "start",
        "duration_hours",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        "_cause.alarm_id",
        "_cause.alarm_type",
        "_cause.raised",
        minutes_between("_cause.raised", "start").alias("minutes_before"),
        "_cause.combined_score",
    )


def site_incidents(episodes: DataFrame, alarms: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Episodes of all metrics on a site that overlap or touch, joined into incidents.

    An episode reaches one slot beyond its last row. ``first_metrics`` are those
    that degrade from the incident's start. Alarms count if raised on the site from
    ``lookback_hours`` before the start up to the end.
    """
    width = int(round(settings.lookback_hours * 60))
    # A site has few episodes: each fills an hour of one metric at least.
    before = Window.partitionBy(SITE).orderBy("start", "end", "metric")
    reached = F.max(add_minutes("end", settings.granularity_minutes)).over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = episodes.select(SITE, "metric", "start", "end").withColumn(
        "_opens", F.when(reached.isNull() | (F.col("start") > reached), F.col("start"))
    )
    joined = opened.withColumn("_start", F.max("_opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    incidents = joined.groupBy(SITE, F.col("_start").alias("start")).agg(
        F.max("end").alias("end"),
        F.count(F.lit(1)).alias("n_episodes"),
        F.array_sort(F.collect_set("metric")).alias("metrics"),
        F.array_sort(F.collect_set(F.when(F.col("start") == F.col("_start"), F.col("metric")))).alias("first_metrics"),
    )
    since = add_minutes("start", -float(width))
    buckets = F.explode(F.sequence(bucket_of(since, width), bucket_of("end", width))).alias("_bucket")
    raised = alarms.filter(F.col(SITE).isNotNull()).select(
        SITE, bucket_of("timestamp", width).alias("_bucket"), "alarm_id", "severity", F.col("timestamp").alias("_raised")
    )
    met = incidents.select(SITE, "start", "end", buckets).join(raised, [SITE, "_bucket"])
    met = met.filter((F.col("_raised") >= since) & (F.col("_raised") <= F.col("end")))
    levels = F.array(*map(F.lit, SEVERITY_ORDER))
    known = F.when(F.col("severity").isin(*SEVERITY_ORDER), F.array_position(levels, F.col("severity")))
    found = met.groupBy(SITE, "start").agg(F.count_distinct("alarm_id").alias("_n"), F.min(known).cast("int").alias("_level"))
    return incidents.join(found, [SITE, "start"], "left").select(
        *incidents.columns,
        F.coalesce("_n", F.lit(0)).alias("n_alarms"),
        F.try_element_at(levels, F.col("_level")).alias("worst_severity"),
    )


def causes_beyond_chance(kpi: DataFrame, episodes: DataFrame, alarms: DataFrame, rules: Rules, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Whether alarms of a type precede degradation more often than any other moment on the same sites.

    A type warns of a moment if one was raised on the site at most ``lookback_hours``
    before it. By chance an episode is warned of as often as its site's KPI rows are.
    Every alarm type has a row for every metric with episodes.

    ``kpi`` must lie on the regular grid: how many of its rows a warning covers then
    follows from its ends, without looking at the rows.
    """
    typed = alarms.filter(F.col(SITE).isNotNull() & F.col("alarm_type").isNotNull()).select(SITE, "alarm_type", "timestamp")
    sites = kpi.groupBy(SITE).agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    lookback = settings.lookback_hours * 60
    slot = lambda time: minutes_between("_first", time) / F.lit(float(settings.granularity_minutes))
    # All warnings last equally long, so one adds the slots after the end of the one before it. Without
    # flapping repeats a site's alarms fit in one task; the window and the join share their place.
    n_parts = int(kpi.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = Window.partitionBy(SITE, "alarm_type").orderBy("timestamp")
    warned = typed.repartition(n_parts, SITE).withColumn("_warned", add_minutes(F.lag("timestamp").over(before), lookback)).join(sites, SITE)
    since = F.greatest(F.ceil(slot(F.greatest("timestamp", "_first"))), F.floor(slot("_warned")) + 1)
    covered = F.floor(slot(F.least(add_minutes("timestamp", lookback), F.col("_last")))) - since + 1
    share = F.sum(F.greatest(covered, F.lit(0))) / F.first("_rows")
    chance = warned.groupBy(SITE, "alarm_type").agg(share.alias("p"))

    per_site = episodes.groupBy(SITE, "metric").agg(F.count(F.lit(1)).alias("n"))
    expected = per_site.join(chance, SITE).groupBy("alarm_type", "metric")
    expected = expected.agg(F.sum(F.col("n") * F.col("p")).alias("_by_chance"), F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("_spread"))
    found = alarm_episode_cooccurrence(episodes, alarms, rules, settings)
    found = found.select("alarm_type", F.col("kpi_metric").alias("metric"), F.col("cooccurrence_count").alias("_warned"))
    # One entry per metric, handed to each alarm type.
    totals = per_site.groupBy("metric").agg(F.sum("n").alias("n_episodes"))
    totals = totals.agg(F.collect_list(F.struct("metric", "n_episodes")).alias("m")).scalar()
    pairs = typed.select("alarm_type").distinct().withColumn("_m", totals).select("alarm_type", F.explode("_m").alias("_m")).select("alarm_type", "_m.*")
    whole = pairs.join(expected, ["alarm_type", "metric"], "left").join(found, ["alarm_type", "metric"], "left")
    whole = whole.fillna(0, ["_by_chance", "_spread", "_warned"])
    observed, usual = F.col("_warned") / F.col("n_episodes"), F.col("_by_chance") / F.col("n_episodes")
    return whole.select(
        "alarm_type",
        F.col("metric").alias("kpi_metric"),
        "n_episodes",
        observed.alias("observed_rate"),
        usual.alias("expected_rate"),
        F.try_divide(observed, usual).alias("lift"),
        F.try_divide(F.col("_warned") - F.col("_by_chance"), F.sqrt("_spread")).alias("z_score"),
    )
