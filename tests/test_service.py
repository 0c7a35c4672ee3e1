"""Service levels, feed outages, congestion, incidents and site series on made-up rows, and time windows on all jobs."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from cellwatch.operators.episode_causes import causes_beyond_chance, site_incidents
from cellwatch.operators.history import weekly_health_history
from cellwatch.operators.service import congestion_outlook, service_levels, silent_sites
from cellwatch.plans import jobs

T0 = dt.datetime(2025, 3, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _alarms(spark, rows):
    schema = "alarm_id string, network_element_id string, timestamp timestamp_ntz, cleared_timestamp timestamp_ntz, severity string, duration_minutes double"
    made = [(f"A{n}", s, at(a), None if b is None else at(b), v, None if b is None else float(b - a)) for n, (s, a, b, v) in enumerate(rows)]
    return spark.createDataFrame(made, schema)


def test_outages_of_the_feed(spark):
    rows = [("S1", at(m)) for m in (600, 645, 705, 705)] + [("S2", at(500)), ("S3", at(750)), (None, at(9999))]
    samples = spark.createDataFrame(rows, "network_element_id string, timestamp timestamp_ntz")
    alarms = [("S1", 640, 645, "Critical"), ("S1", 640, 646, "Critical"), ("S1", 700, 1000, "Critical"), ("S1", 705, 900, "Critical")]
    alarms += [("S2", 300, None, "Critical"), ("S2", 200, None, "Critical"), ("S2", 510, 600, "Major"), ("S2", 600, 590, "Critical")]
    got = {tuple(r) for r in silent_sites(samples, _alarms(spark, alarms)).collect()}
    assert got == {("S1", at(645), at(705), 60.0, 2), ("S2", at(500), None, 250.0, 1)}


def test_touching_episodes_form_one_incident(spark):
    episodes = [("S1", "latency_ms", 600, 645), ("S1", "utilization_pct", 660, 720), ("S1", "rtwp_dbm", 600, 645), ("S1", "latency_ms", 750, 800)]
    schema = "network_element_id string, metric string, start timestamp_ntz, end timestamp_ntz"
    df = spark.createDataFrame([(s, m, at(a), at(b)) for s, m, a, b in episodes], schema)
    alarms = [("S1", 240, 300, "Minor"), ("S1", 239, 300, "Critical"), ("S1", 720, 800, "Major"), ("S1", 721, 800, "odd")]
    first, second = sorted(tuple(r) for r in site_incidents(df, _alarms(spark, alarms)).collect())
    assert first == ("S1", at(600), at(720), 3, ["latency_ms", "rtwp_dbm", "utilization_pct"], ["latency_ms", "rtwp_dbm"], 2, "Major")
    assert second == ("S1", at(750), at(800), 1, ["latency_ms"], ["latency_ms"], 2, "Major")


def test_incidents_hold_all_episodes(spark, odd):
    total = jobs.site_incidents(spark, odd).agg(F.sum("n_episodes")).first()[0]
    assert total == jobs.degradation_episodes(spark, odd).count()


def test_every_job_takes_a_time_window(spark, small):
    day = dt.date(2025, 3, 20)
    window = jobs.Period(small, day, day)
    raised = jobs.alarm_load_window(spark, small, day, day)
    assert raised.count() == jobs.alarm_clean_timestamps(spark, small).filter(F.to_date("timestamp") == F.lit(day)).count() > 0
    assert jobs.alarm_by_type(spark, window).agg(F.sum("count")).first()[0] == jobs.dedupe_flapping(spark, window).count() <= raised.count()
    grid = jobs.kpi_regular_grid(spark, window).agg(F.min("timestamp"), F.max("timestamp")).first()
    assert {t.date() for t in grid} == {day}
