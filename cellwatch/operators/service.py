"""Service seen site by site: monthly service levels, outages of the KPI feed, and congestion ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, Settings
from cellwatch.functions.catalog import Rules
from cellwatch.functions.expressions import add_minutes, minutes_between, pct

SITE = "network_element_id"
TS = "timestamp"
# Minutes within which an alarm must be cleared, by severity. A Critical one is late at its limit, the others beyond it.
CLEARING_LIMITS = {"Critical": 15.0, "Major": 60.0, "Minor": 240.0}


def service_levels(clean: DataFrame, alarms: DataFrame, rules: Rules) -> DataFrame:
    """Availability against its target and late clearings, per site and calendar month.

    Samples equal in all columns count once. Months with only samples or only alarms
    have a row, too: without samples both availabilities are null.
    """
    month = F.trunc(TS, "month").alias("month")
    value = F.col("availability_pct")
    met = F.count_if(value >= rules.rule("availability_pct").threshold)
    samples = clean.filter(F.col(SITE).isNotNull() & value.isNotNull()).dropDuplicates().groupBy(SITE, month)
    samples = samples.agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg(value).alias("mean_availability"), pct(met, F.count(F.lit(1))).alias("availability_met_pct")
    )
    duration = F.col("duration_minutes")
    limit = F.coalesce(*[F.when(F.col("severity") == s, F.lit(m)) for s, m in CLEARING_LIMITS.items()])
    late = (duration > limit) | ((F.col("severity") == "Critical") & (duration == limit))
    limited = alarms.filter(F.col(SITE).isNotNull() & duration.isNotNull() & limit.isNotNull()).groupBy(SITE, month)
    limited = limited.agg(
        F.count(F.lit(1)).alias("n_alarms"), F.count_if(late).alias("n_late"), F.sum(F.when(late, duration - limit)).alias("late_minutes")
    )
    return samples.join(limited, [SITE, "month"], "full").select(
        SITE,
        "month",
        F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        "mean_availability",
        "availability_met_pct",
        F.coalesce("n_alarms", F.lit(0)).alias("n_alarms"),
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
        F.coalesce("late_minutes", F.lit(0.0)).alias("late_minutes"),
    )


def silent_sites(clean: DataFrame, closed: DataFrame, min_gap_minutes: float = 60.0, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Times for which a site sent no KPI sample, with the Critical alarms open meanwhile.

    The feed ends with the latest sample of all sites; a site that stays silent until
    then has no ``next_sample``. An alarm without clear time counts as open for
    ``open_alarm_hours``.
    """
    times = clean.filter(F.col(SITE).isNotNull()).select(SITE, TS).distinct()
    feed = clean.filter(F.col(SITE).isNotNull()).agg(F.max(TS).alias("end")).scalar()
    following = times.withColumn("next_sample", F.lead(TS).over(Window.partitionBy(SITE).orderBy(TS)))
    gaps = following.withColumn("_end", F.coalesce("next_sample", feed)).withColumn("silent_minutes", minutes_between(TS, "_end"))
    gaps = gaps.filter((F.col("silent_minutes") >= min_gap_minutes) & (F.col("silent_minutes") > 0)).withColumnRenamed(TS, "last_sample")

    until = F.coalesce("cleared_timestamp", add_minutes(TS, settings.open_alarm_hours * 60))
    critical = closed.filter(F.col(SITE).isNotNull() & (F.col("severity") == "Critical"))
    critical = critical.select(SITE, "alarm_id", F.col(TS).alias("_raised"), until.alias("_until")).filter(F.col("_until") > F.col("_raised"))
    # Both sides meet on the days that they touch.
    days = lambda start, end: F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day")
    touched = gaps.select(SITE, "last_sample", "_end", days("last_sample", "_end"))
    met = touched.join(critical.select("*", days("_raised", "_until")), [SITE, "_day"])
    met = met.filter((F.col("_raised") < F.col("_end")) & (F.col("_until") > F.col("last_sample")))
    counts = met.groupBy(SITE, "last_sample").agg(F.count_distinct("alarm_id").alias("n"))
    return gaps.join(counts, [SITE, "last_sample"], "left").select(
        SITE, "last_sample", "next_sample", "silent_minutes", F.coalesce("n", F.lit(0)).alias("critical_alarms")
    )


def congestion_outlook(clean: DataFrame, rules: Rules) -> DataFrame:
    """Busy-hour load of each site, its growth, and the days left until it reaches the utilisation threshold.

    A day's load is the highest of its 24 hourly means; days with an hour missing
    don't count. The trend is a least-squares line over calendar days. ``days_left``
    is null where the load doesn't grow.
    """
    value = F.col("utilization_pct")
    used = clean.filter(F.col(SITE).isNotNull() & value.isNotNull()).dropDuplicates()
    hourly = used.groupBy(SITE, F.to_date(TS).alias("day"), F.hour(TS).alias("hour")).agg(F.avg(value).alias("mean"))
    daily = hourly.groupBy(SITE, "day").agg(F.max("mean").alias("load"), F.count(F.lit(1)).alias("hours")).filter("hours = 24")
    x = F.date_diff("day", F.lit("2000-01-01").cast("date")).cast("double")
    fitted = daily.withColumn("x", x).groupBy(SITE).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("day").alias("last_day"),
        (F.max("x") - F.avg("x")).alias("_ahead"),
        F.avg("load").alias("_mean"),
        F.coalesce(F.try_divide(F.covar_pop("x", "load"), F.var_pop("x")), F.lit(0.0)).alias("_slope"),
    )
    load, slope, limit = F.col("current_load"), F.col("_slope"), F.lit(rules.rule("utilization_pct").threshold)
    left = F.when(load >= limit, 0.0).when(slope > 0, F.try_divide(limit - load, slope))
    return fitted.withColumn("current_load", F.col("_mean") + slope * F.col("_ahead")).select(
        SITE, "n_days", "last_day", "current_load", (slope * 7).alias("weekly_growth"), left.alias("days_left")
    )
