"""The network's health week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.catalog import Rules
from cellwatch.functions.expressions import pct

SITE = "network_element_id"
WEEK = "week_start"


def weekly_health_history(flagged: DataFrame, episodes: DataFrame, alarms: DataFrame, rules: Rules) -> DataFrame:
    """One row per week, Monday to Sunday, from the first to the last with a KPI row or an alarm.

    Shares and counts come with their change from the week before. Weeks without KPI
    rows or alarms have counts of 0 and nulls for what can't be said. Names that tie
    are settled by the alphabet.
    """
    week = lambda time: F.to_date(F.date_trunc("week", F.col(time).cast("date"))).alias(WEEK)
    metrics = [r.metric for r in rules.kpi if r.metric in flagged.columns]
    rows = F.count(F.lit(1))
    sites = flagged.groupBy(week("timestamp"), SITE).agg(
        rows.alias("rows"),
        F.count_if("any_breach").alias("breaches"),
        F.sum("kpi_health_score").alias("health"),
        F.count("kpi_health_score").alias("scored"),
        *[F.count_if(f"{m}_breach").alias(m) for m in metrics],
    )
    # The smallest of these is the most frequent, then the first by name.
    most = F.least(*[F.when(F.sum(m) > 0, F.struct((-F.sum(m)).alias("n"), F.lit(m).alias("name"))) for m in metrics])
    worst = F.min(F.when(F.col("breaches") > 0, F.struct((-F.col("breaches") / F.col("rows")).alias("share"), F.col(SITE).alias("name"))))
    kpi = sites.groupBy(WEEK).agg(
        F.sum("rows").alias("kpi_rows"),
        pct(F.sum("breaches"), F.sum("rows")).alias("any_breach_pct"),
        F.try_divide(F.sum("health"), F.sum("scored")).alias("avg_health"),
        most["name"].alias("worst_metric"),
        worst["name"].alias("worst_site"),
    )
    begun = episodes.groupBy(week("start")).agg(rows.alias("n_episodes"), F.sum("duration_hours").alias("episode_hours"))
    types = alarms.groupBy(week("timestamp"), "alarm_type").agg(rows.alias("n"))
    top = F.min(F.when(F.col("alarm_type").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("alarm_type").alias("name"))))
    raised = types.groupBy(WEEK).agg(F.sum("n").alias("n_alarms"), top["name"].alias("top_alarm_type"))

    found = reduce(lambda a, b: a.join(b, WEEK, "full"), (kpi, begun, raised))
    span = found.agg(F.min(WEEK).alias("a"), F.max(WEEK).alias("b")).filter("a is not null")
    weeks = span.select(F.explode(F.sequence("a", "b", F.expr("interval 7 days"))).alias(WEEK))
    whole = weeks.join(found, WEEK, "left").fillna(0, ["kpi_rows", "n_episodes", "episode_hours", "n_alarms"])
    # One row per week.
    before = lambda c: F.lag(c).over(Window.orderBy(WEEK))
    return whole.select(
        WEEK,
        "kpi_rows",
        "any_breach_pct",
        "avg_health",
        "worst_metric",
        "worst_site",
        "n_episodes",
        "episode_hours",
        "n_alarms",
        "top_alarm_type",
        (F.col("any_breach_pct") - before("any_breach_pct")).alias("breach_pct_change"),
        (F.col("n_alarms") - before("n_alarms")).alias("alarm_change"),
    )
