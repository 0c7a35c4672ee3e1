"""Values and catalogues far larger than usual."""

from __future__ import annotations

import datetime as dt
from cellwatch.operators.alarms import classify_alarms
from cellwatch.operators.kpi import rolling_stats
from cellwatch.sources.tables import read_table


def test_rolling_statistics_take_sentinel_values(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("s", start + dt.timedelta(minutes=15 * k), v) for k, v in enumerate([1.0, 2e9, 3.0])]
    df = spark.createDataFrame(rows, "network_element_id string, timestamp timestamp_ntz, latency_ms double")
    out = rolling_stats(df, ["latency_ms"]).orderBy("timestamp").toPandas()
    means = [c for c in out.columns if c.endswith("_mean")]
    assert out[means[0]].tolist()[:2] == [1.0, 1000000000.5]
