"""Forecast of KPI breaches within the next hour, learnt from the sites' own past."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.functions.catalog import KpiRule, Rules
from cellwatch.llm.storage import stored

SITE = "network_element_id"
TS = "timestamp"
# Grid rows that make up the next hour.
AHEAD = 4
# Trailing windows of the evidence, in grid rows.
PAST = (4, 24, 96)
LEARNT_SHARE = 0.8


def _margin(rule: KpiRule, value: Column) -> Column:
    """How far a value is on the wrong side of its threshold, in thresholds, from -1 to 1; 0 if missing."""
    threshold = F.lit(rule.threshold)
    for technology, own in rule.per_technology:
        if own is not None:
            threshold = F.when(F.col("technology") == technology, F.lit(own)).otherwise(threshold)
    beyond = (value - threshold) / F.greatest(F.abs(threshold), F.lit(1.0))
    beyond = -beyond if rule.direction == "below" else beyond
    return F.coalesce(F.greatest(F.least(beyond, F.lit(1.0)), F.lit(-1.0)), F.lit(0.0))


def with_evidence(flagged: DataFrame, rules: Rules) -> tuple[DataFrame, list[str]]:
    """Evidence about each grid row from itself and the site's earlier rows, and the names of its columns."""
    past = Window.partitionBy(SITE).orderBy(TS)
    present = [r for r in rules.kpi if r.metric in flagged.columns]
    evidence = {"_now": F.col("any_breach").cast("double"), "_many": F.col("critical_kpi_count").cast("double")}
    for rows in PAST:
        evidence[f"_share_{rows}"] = F.avg(F.col("any_breach").cast("double")).over(past.rowsBetween(1 - rows, 0))
    for r in present:
        evidence[f"_is_{r.metric}"] = F.col(f"{r.metric}_breach").cast("double")
        evidence[f"_near_{r.metric}"] = _margin(r, F.col(r.metric))
        evidence[f"_trend_{r.metric}"] = F.avg(_margin(r, F.col(r.metric))).over(past.rowsBetween(1 - PAST[0], 0))
    turn = (F.hour(TS) * 60 + F.minute(TS)) * (2 * math.pi / 1440)
    for k in (1, 2):
        evidence |= {f"_sin_{k}": F.sin(turn * k), f"_cos_{k}": F.cos(turn * k)}
    return flagged.withColumns(evidence), list(evidence)


def breach_forecast(flagged: DataFrame, rules: Rules) -> DataFrame:
    """Chance of any breach in a site's next four grid rows, for the last fifth of the time.

    A logistic regression is fitted on rows whose outcome was known at the cut
    between learning and forecasting. ``breached_next_hour`` is what came true, null
    where fewer than four rows follow. If all outcomes before the cut are alike, or
    there are none, their share (or 0) is the forecast.
    """
    facts = flagged.agg(F.min(TS).alias("start"), F.max(TS).alias("end")).first()
    schema = f"{SITE} string, {TS} timestamp_ntz, breached_next_hour boolean, probability double"
    if facts["start"] is None:
        return flagged.sparkSession.createDataFrame([], schema)
    cut = F.lit(facts["start"] + LEARNT_SHARE * (facts["end"] - facts["start"])).cast("timestamp_ntz")
    site = Window.partitionBy(SITE).orderBy(TS)
    known_at = F.lead(TS, AHEAD).over(site)
    outcome = F.when(known_at.isNotNull(), F.max("any_breach").over(site.rowsBetween(1, AHEAD)))
    seen, names = with_evidence(flagged, rules)
    seen = seen.select(SITE, TS, outcome.alias("breached_next_hour"), known_at.alias("_known_at"), *names)
    # Stored, as learning and forecasting go through the evidence several times.
    seen = stored(seen, "evidence")
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(seen).drop(*names)
    learnt = rows.filter(F.col("_known_at") <= cut).select("features", F.col("breached_next_hour").cast("double").alias("label"))
    asked = rows.filter(F.col(TS) > cut)
    share = learnt.agg(F.avg("label").alias("share")).first()["share"]
    if share in (None, 0.0, 1.0):
        return asked.select(SITE, TS, "breached_next_hour", F.lit(share or 0.0).alias("probability"))
    model = LogisticRegression(maxIter=60, regParam=1e-4).fit(learnt)
    chance = vector_to_array("probability")[1]
    return model.transform(asked).select(SITE, TS, "breached_next_hour", chance.alias("probability"))
