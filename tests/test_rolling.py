"""Rolling statistics against pandas, and how they are worked out."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from cellwatch.config import DEFAULT_SETTINGS
from cellwatch.operators.kpi import rolling_stats

KPI = "network_element_id string, timestamp timestamp_ntz, latency_ms double, rtwp_dbm double"


def test_windows_equal_those_of_pandas_and_are_not_reread_for_every_row(spark):
    pick = random.Random(1)
    start = dt.datetime(2025, 3, 3)
    rows = [
        (site, start + dt.timedelta(minutes=15 * k), pick.choice([None, pick.uniform(0, 1e3)]), pick.uniform(-1e8, 1e8))
        for site, length in (("a", 300), ("b", 96), ("c", 3))
        for k in range(length)
    ]
    pick.shuffle(rows)
    out = rolling_stats(spark.createDataFrame(rows, KPI).repartition(5), ["latency_ms", "rtwp_dbm"])
    assert "RowFrame, -" not in out._jdf.queryExecution().executedPlan().toString()
    got = out.toPandas().sort_values(["network_element_id", "timestamp"]).reset_index(drop=True)
    assert len(got) == len(rows)
    for metric in ("latency_ms", "rtwp_dbm"):
        for label, n in DEFAULT_SETTINGS.rolling_windows:
            windows = got.groupby("network_element_id")[metric].rolling(n, min_periods=1)
            for stat, expected in (("mean", windows.mean()), ("std", windows.std())):
                found = got[f"{metric}_roll_{label}_{stat}"]
                pd.testing.assert_series_equal(found, expected.reset_index(drop=True), check_names=False, atol=1e-4, rtol=1e-12)
