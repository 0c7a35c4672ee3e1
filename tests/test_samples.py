"""Correlations, breach forecasts and the account of raw rows."""

from __future__ import annotations

import pandas as pd
import pytest

from cellwatch.config import METRICS
from cellwatch.operators.dependence import kpi_correlations
from cellwatch.operators.forecast import breach_forecast
from cellwatch.operators.kpi import breach_flags
from cellwatch.plans.reconciliation import reconcile


def test_correlations_of_few_or_constant_values(spark):
    schema = "latency_ms double, rtwp_dbm double, utilization_pct double, throughput_mbps double"
    rows = [(1.0, 10.0, 5.0, None), (2.0, 20.0, 5.0, None), (3.0, 90.0, 5.0, 1.0), (None, 1.0, 5.0, None)]
    got = {(r.metric_a, r.metric_b): r for r in kpi_correlations(spark.createDataFrame(rows, schema), METRICS).collect()}
    assert len(got) == 6
    assert got["latency_ms", "rtwp_dbm"].spearman == 1 and got["latency_ms", "rtwp_dbm"].pearson == pytest.approx(0.9177, abs=1e-4)
    assert (got["rtwp_dbm", "utilization_pct"].n_pairs, got["rtwp_dbm", "utilization_pct"].pearson) == (4, None)
    assert (got["latency_ms", "throughput_mbps"].n_pairs, got["latency_ms", "throughput_mbps"].spearman) == (1, None)
    empty = kpi_correlations(spark.createDataFrame([], schema), METRICS).collect()
    assert {(r.n_pairs, r.pearson) for r in empty} == {(0, None)}


def test_rejected_samples_of_a_made_up_site(spark, tmp_path):
    d = [("2025-03-01 00:00:00", "S"), ("2025-03-01 00:00:00Z", "S"), ("2025-03-01 00:00:00", "S"), ("2025-03-01 00:10:00", "S")]
    d += [("N/A", "S"), (None, None), ("2025-03-01 00:10:00", None), ("2025-03-01 00:15:00", "S")]
    samples = spark.createDataFrame(d, "timestamp string, network_element_id string")
    alarms = spark.createDataFrame([], "alarm_id string, timestamp string, network_element_id string, alarm_type string")
    got = {(r.source_table, r.outcome): (r.n_rows, r.share_pct) for r in reconcile(samples, alarms, str(tmp_path / "out")).collect()}
    counts = {o: n for (t, o), (n, _) in got.items() if t == "kpi_samples"}
    assert counts == {"bad_time": 2, "no_site": 1, "off_grid": 1, "superseded": 2, "kept": 2}
    assert {v for (t, _), v in got.items() if t == "alarm_log"} == {(0, None)}
