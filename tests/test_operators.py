"""Operators on small hand-built tables, including the awkward cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellwatch.functions.catalog import load_rules
from cellwatch.operators.alarms import clean_alarm_timestamps, dedupe_flapping
from cellwatch.operators.degradation import degradation_episodes
from cellwatch.operators.kpi import rolling_stats
from cellwatch.sources.tables import ALARM_RAW_SCHEMA, read_table

T0 = dt.datetime(2025, 3, 1, 23, 50)


def _alarm(alarm_id, minutes, site="S1", alarm_type="Link Down"):
    ts = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return (alarm_id, ts, None, site, "4G", "North", alarm_type, "A1", "Major", 2, "Cleared", "x", 5.0)


def _rules(spark, folder):
    return load_rules(read_table(spark, folder, "kpi_catalog"), read_table(spark, folder, "alarm_catalog"))


def test_flap_chain_keeps_first_and_first_after_quiet_window(spark):
    rows = [
        _alarm("ALM1", 0),
        _alarm("ALM2", 8),
        _alarm("ALM3", 16),
        _alarm("ALM4", 26),
        _alarm("ALM4", 26),  # an exact repeat is a flap of its copy
        _alarm("ALM5", 8, alarm_type="Power Failure"),  # another type on the same site
        _alarm("ALM6", 0, site=None),  # no site: always kept, every copy
        _alarm("ALM6", 0, site=None),
        _alarm("ALM7", 35, alarm_type=None),
    ]
    clean = clean_alarm_timestamps(spark.createDataFrame(rows, ALARM_RAW_SCHEMA))
    kept = sorted(r.alarm_id for r in dedupe_flapping(clean).collect())
    assert kept == ["ALM1", "ALM4", "ALM5", "ALM6", "ALM6", "ALM7"]


def test_flap_window_is_strict_and_ties_order_by_alarm_id(spark):
    rows = [_alarm("ALM2", 0), _alarm("ALM1", 0), _alarm("ALM3", 10)]
    clean = clean_alarm_timestamps(spark.createDataFrame(rows, ALARM_RAW_SCHEMA))
    kept = sorted(r.alarm_id for r in dedupe_flapping(clean).collect())
    # ALM1 sorts first at the shared time; ALM3 comes exactly 10 minutes later and stays.
    assert kept == ["ALM1", "ALM3"]


def test_unparseable_raise_time_drops_the_row(spark):
    bad = list(_alarm("ALM9", 0))
    bad[1] = "N/A"
    zoned = list(_alarm("ALM8", 0))
    zoned[1] = zoned[1] + "+05:30"
    clean = clean_alarm_timestamps(spark.createDataFrame([tuple(bad), tuple(zoned)], ALARM_RAW_SCHEMA))
    got = clean.collect()
    assert [r.alarm_id for r in got] == ["ALM8"]
    assert got[0].timestamp == T0  # the zone suffix is ignored: wall-clock time


def test_rolling_window_of_four_over_one_to_five(spark):
    schema = "network_element_id string, timestamp timestamp_ntz, throughput_mbps double"
    rows = [("S1", T0 + dt.timedelta(minutes=15 * i), float(i + 1)) for i in range(5)]
    out = rolling_stats(spark.createDataFrame(rows, schema), ("throughput_mbps",)).orderBy("timestamp").collect()
    means = [r.throughput_mbps_roll_1h_mean for r in out]
    stds = [r.throughput_mbps_roll_1h_std for r in out]
    assert means == [1.0, 1.5, 2.0, 2.5, 3.5]
    assert stds[0] is None
    assert stds[1:] == [0.7071, 1.0, 1.291, 1.291]


def test_rolling_means_keep_huge_values(spark):
    schema = "network_element_id string, timestamp timestamp_ntz, latency_ms double"
    rows = [("S1", T0 + dt.timedelta(minutes=15 * i), v) for i, v in enumerate([1.0, 1e20, 3.0, 5.0, 7.0, 9.0])]
    out = rolling_stats(spark.createDataFrame(rows, schema), ("latency_ms",)).orderBy("timestamp").collect()
    assert [r.latency_ms_roll_1h_mean for r in out] == pytest.approx([1.0, 5e19, 1e20 / 3, 2.5e19, 2.5e19, 6.0])


def test_rolling_ignores_nulls_and_rounds_exact_ties_to_even(spark):
    schema = "network_element_id string, timestamp timestamp_ntz, latency_ms double"
    values = [None, 0.00005, 0.0, None]
    rows = [("S1", T0 + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    out = rolling_stats(spark.createDataFrame(rows, schema), ("latency_ms",)).orderBy("timestamp").collect()
    means = [r.latency_ms_roll_1h_mean for r in out]
    # 0.00005 sits exactly halfway; half to even gives 0.0000, and 0.000025 gives 0.0000.
    assert means == [None, 0.0, 0.0, 0.0]
    assert out[0].latency_ms_roll_1h_std is None and out[1].latency_ms_roll_1h_std is None


def test_degradation_runs_of_three_and_four(spark, small):
    rules = _rules(spark, small)
    flags = {f"{r.metric}_breach": F.lit(False) for r in rules.kpi if r.metric != "latency_ms"}
    schema = "network_element_id string, timestamp timestamp_ntz, technology string, latency_ms double"
    pattern = [True, True, True, False, True, True, True, True, False]
    rows = [("S1", T0 + dt.timedelta(minutes=15 * i), "4G", 200.0 if b else 10.0) for i, b in enumerate(pattern)]
    df = spark.createDataFrame(rows, schema)
    latency = next(r for r in rules.kpi if r.metric == "latency_ms")
    flagged = df.withColumns(flags).withColumn("latency_ms_breach", F.col("latency_ms") > F.lit(latency.threshold))
    for r in rules.kpi:
        if r.metric not in flagged.columns:
            flagged = flagged.withColumn(r.metric, F.lit(None).cast("double"))
    got = degradation_episodes(flagged, rules).collect()
    assert len(got) == 1
    ep = got[0]
    assert ep.metric == "latency_ms" and ep.duration_periods == 4 and ep.duration_hours == 1.0
    assert ep.start == T0 + dt.timedelta(minutes=60) and ep.end == ep.start + dt.timedelta(minutes=45)
    assert ep.worst_value == 200.0 and ep.mean_value == 200.0


@pytest.mark.parametrize("minutes", [0, 9])
def test_flap_within_window_across_midnight(spark, minutes):
    rows = [_alarm("ALM1", 5), _alarm("ALM2", 5 + minutes + 0.5)]
    clean = clean_alarm_timestamps(spark.createDataFrame(rows, ALARM_RAW_SCHEMA))
    assert [r.alarm_id for r in dedupe_flapping(clean).collect()] == ["ALM1"]


def test_density_matches_brute_force(spark, small):
    import numpy as np

    from cellwatch.config import METRICS
    from cellwatch.operators.kpi import clean_kpi_timestamps
    from cellwatch.operators.profiling import kpi_density

    clean = clean_kpi_timestamps(read_table(spark, small, "kpi_samples"))
    got = {(r.metric, r.point): (r.x, r.density) for r in kpi_density(clean).collect()}
    pdf = clean.select(*METRICS).toPandas()
    for m in METRICS:
        v = pdf[m].dropna().to_numpy(dtype=float)
        if len(np.unique(v)) < 2:
            assert not any(k[0] == m for k in got)
            continue
        n, a, b = len(v), v.min(), v.max()
        h = v.std(ddof=1) * n ** (-0.2)
        xs = np.linspace(a - (b - a) / 2, b + (b - a) / 2, 1000)
        want = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
        for i in (0, 1, 250, 499, 500, 998, 999):
            x, d = got[(m, i)]
            assert x == pytest.approx(xs[i], rel=1e-12, abs=1e-9)
            assert d == pytest.approx(want[i], rel=1e-9, abs=1e-15)
