"""File and database sources: columns by name, unreadable values, date bounds, missing columns."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from cellwatch.plans import jobs
from cellwatch.sources import jdbc
from cellwatch.sources.loader import load_source
from cellwatch.sources.tables import SCHEMAS, read_alarm_csv, read_kpi_csv, read_table


def test_csv_columns_are_found_by_name_and_bad_numbers_are_null(spark, tmp_path):
    # Made-up samples for the test: columns out of order, one number that is none.
    path = tmp_path / "kpi_samples.csv"
    path.write_text("latency_ms,network_element_id,timestamp\n12.5,ENB-1,2025-01-01 00:00:00\nN/A,ENB-2,2025-01-01 00:15:00\n")
    want = [("2025-01-01 00:00:00", "ENB-1", 12.5, None), ("2025-01-01 00:15:00", "ENB-2", None, None)]
    frames = (
        read_kpi_csv(spark, str(path)),
        read_table(spark, str(tmp_path), "kpi_samples", "csv"),
        load_source(spark, "kpi_samples", "csv", str(path)),
    )
    for df in frames:
        assert df.schema == SCHEMAS["kpi_samples"]
        got = df.orderBy("timestamp").select("timestamp", "network_element_id", "latency_ms", "region").collect()
        assert [tuple(r) for r in got] == want


def test_alarm_csv_keeps_line_breaks_in_descriptions(spark, tmp_path):
    path = tmp_path / "alarms.csv"
    path.write_text('description,alarm_id\n"two\nlines, one ""field""",ALM1\n')
    row = read_alarm_csv(spark, str(path)).collect()[0]
    assert (row.alarm_id, row.description) == ("ALM1", 'two\nlines, one "field"')


def test_database_window_takes_dates_and_column_names(spark, monkeypatch):
    asked = {}

    def read(spark, url, table, name, start, end, slices, properties, column_map):
        asked.update(table=table, start=start, end=end, column_map=column_map)
        times = ["2025-01-01 23:59:59", "2025-01-02 00:00:00", "2025-01-02 23:59:59", "2025-01-03 00:00:00"]
        return jdbc.conform_raw(spark.createDataFrame([(t,) for t in times], "timestamp string"), name)

    monkeypatch.setattr(jdbc, "read_jdbc_table", read)
    names = {"timestamp": "time"}
    df = load_source(spark, "kpi_samples", "sql", "jdbc:none", start="2025-01-02", end="2025-01-02", column_map=names)
    assert [r.timestamp for r in df.collect()] == ["2025-01-02 00:00:00", "2025-01-02 23:59:59"]
    assert asked["start"] == dt.datetime(2025, 1, 2) and asked["end"] > dt.datetime(2025, 1, 3)
    assert asked["table"] == "kpi_samples" and asked["column_map"] == names


def test_alarm_preprocess_warns_about_a_missing_column(spark, small, tmp_path, caplog):
    for name in ("kpi_catalog", "alarm_catalog"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    read_table(spark, small, "alarm_log").drop("severity").write.parquet(f"{tmp_path}/alarm_log.parquet")
    with caplog.at_level(logging.WARNING):
        out = jobs.alarm_preprocess(spark, str(tmp_path))
    assert "severity" in caplog.text
    assert out.where(F.col("severity").isNotNull()).isEmpty() and not out.isEmpty()
