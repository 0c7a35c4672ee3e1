"""Database source: slice predicates and conforming results to the raw schemas."""

from __future__ import annotations

import datetime as dt

from cellwatch.sources.jdbc import conform_raw, time_slice_predicates
from cellwatch.sources.tables import SCHEMAS


def test_open_bounds_give_one_predicate():
    assert time_slice_predicates("timestamp", None, None, 8) == ["1 = 1"]
    assert time_slice_predicates("timestamp", "2025-01-01 00:00:00", None, 8) == [
        "\"timestamp\" >= '2025-01-01 00:00:00'"
    ]


def test_slices_cover_the_range_without_gaps_or_overlap():
    preds = time_slice_predicates("timestamp", "2025-01-01 00:00:00", "2025-01-03 00:00:00", 4)
    assert len(preds) == 4
    assert preds[0].startswith("\"timestamp\" >= '2025-01-01 00:00:00'")
    assert preds[-1].endswith("< '2025-01-03 00:00:00'")
    for a, b in zip(preds[:-1], preds[1:]):
        assert a.split("< ")[1] == b.split(">= ")[1].split(" AND")[0]


def test_conform_turns_timestamps_into_wallclock_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 8, 15), "ENB-1", 1.5)],
        "timestamp timestamp_ntz, network_element_id string, latency_ms double",
    )
    out = conform_raw(df, "kpi_samples")
    assert out.schema == SCHEMAS["kpi_samples"]
    row = out.collect()[0]
    assert row.timestamp == "2025-01-01 08:15:00" and row.latency_ms == 1.5 and row.region is None


def test_load_source_renames_and_windows_a_csv(spark, tmp_path):
    from cellwatch.sources.loader import load_source

    path = tmp_path / "kpi.csv"
    # Made-up samples for the test, with source column names that need mapping.
    path.write_text(
        "time,site,latency_ms\n"
        "2025-01-01 23:45:00,ENB-1,12.5\n"
        "2025-01-02 00:00:00+05:30,ENB-1,13.0\n"
        "2025-01-03 00:00:00,ENB-1,14.0\n"
    )
    df = load_source(
        spark, "kpi_samples", "csv", str(path), start="2025-01-02", end="2025-01-02",
        column_map={"timestamp": "time", "network_element_id": "site"},
    )
    rows = df.collect()
    assert df.schema == SCHEMAS["kpi_samples"]
    assert [(r.timestamp, r.network_element_id, r.latency_ms) for r in rows] == [
        ("2025-01-02 00:00:00+05:30", "ENB-1", 13.0)
    ]
