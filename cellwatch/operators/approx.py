"""Approximate aggregates for very large alarm logs, with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SITE = "network_element_id"

# Rank error of percentile_approx is 1 / accuracy of the group size: 1e-4 here.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_duration_quantiles(alarms: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per site: exact count and approximate quartiles and 95th percentile of duration.

    Each group keeps a bounded quantile sketch, merged map-side, so a site with a
    third of all alarms costs no more memory than a quiet one.
    """
    q = F.percentile_approx("duration_minutes", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        alarms.filter(F.col(SITE).isNotNull() & F.col("duration_minutes").isNotNull())
        .groupBy(SITE)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            SITE,
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p95"),
        )
    )


def approx_sites_per_type(alarms: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (alarm type, raise day): estimated number of distinct sites (HyperLogLog++ sketch)."""
    return (
        alarms.filter(F.col(SITE).isNotNull() & F.col("alarm_type").isNotNull())
        .groupBy("alarm_type", F.to_date("timestamp").alias("day"))
        .agg(F.approx_count_distinct(SITE, rsd).alias("approx_sites"))
    )
