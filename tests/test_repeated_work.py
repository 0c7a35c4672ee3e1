"""Jobs that build several results from one table do its shared steps once. All rows are made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from cellwatch.config import DEFAULT_SETTINGS
from cellwatch.operators.degradation import degradation_episodes
from cellwatch.operators.episode_causes import causes_beyond_chance
from cellwatch.plans import analysis, jobs

T0 = dt.datetime(2025, 3, 1)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grid_groups_samples_once(spark, small):
    # A partial and a final aggregate, and no second pair for the slots.
    assert plan_of(jobs.kpi_regular_grid(spark, small)).count("SortAggregate") == 2


def test_overlapping_warnings_count_once_without_joining_the_alarms(spark):
    data = [("S1", at(15 * k)) for k in range(40)]
    kpi = spark.createDataFrame(data, "network_element_id string, timestamp timestamp_ntz")
    episodes = spark.createDataFrame([("S1", "latency_ms", at(0))], "network_element_id string, metric string, start timestamp_ntz")
    # Two hours' warning from before the first row, twice at one time, overlapping, apart, and beyond the last row.
    raised = [-60, 0, 0, 50, 300, 580, 900]
    alarms = spark.createDataFrame([("S1", "A", at(m)) for m in raised], "network_element_id string, alarm_type string, timestamp timestamp_ntz")
    settings = dataclasses.replace(DEFAULT_SETTINGS, lookback_hours=2.0)
    rules = jobs_rules(spark)
    found = causes_beyond_chance(kpi, episodes, alarms, rules, settings)
    covered = sum(any(m <= 15 * k <= m + 120 for m in raised) for k in range(40))
    assert found.first().expected_rate == pytest.approx(covered / 40)
    assert "_bucket_carry" not in plan_of(found)


def jobs_rules(spark):
    from cellwatch.functions.catalog import load_rules

    kpi = "metric string, display_name string, threshold double, threshold_4g double, threshold_5g double, health_weight double, breach_direction string, higher_is_better boolean"
    row = ("latency_ms", "Latency", 50.0, None, None, 1.0, "above", False)
    return load_rules(spark.createDataFrame([row], kpi), spark.createDataFrame([("A", "Radio")], "alarm_type string, alarm_category string"), ("latency_ms",))


def test_profiles_read_tables_parsed_once(spark, small, monkeypatch):
    read = []
    profiles = analysis.run_profiling

    def noted(kpi, alarms, *rest):
        read.extend([*kpi.inputFiles(), *alarms.inputFiles()])
        return {"kpi_overview": profiles(kpi, alarms, *rest)["kpi_overview"]}

    monkeypatch.setattr(analysis, "run_profiling", noted)
    assert jobs.profiling_run(spark, small).count() == 1
    assert read and not any(small in file for file in read)
