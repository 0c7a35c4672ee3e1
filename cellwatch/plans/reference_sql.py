"""Independent DuckDB statements of what some jobs return.

Each statement runs over the four input tables registered as views under their
own names (``kpi_samples``, ``alarm_log``, ``kpi_catalog``, ``alarm_catalog``).
They restate the job semantics in plain SQL and serve as tests of the Spark
jobs; the statements live beside the operators they check.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from cellwatch.operators import alarms, breaches, correlation, degradation, frequency, kpi, profiling, reports
    from cellwatch.plans import preprocess
    from cellwatch.streaming import alarms as stream_alarms
    from cellwatch.streaming import kpi as stream_kpi

    out: dict[str, str] = {}
    modules = (alarms, frequency, kpi, breaches, degradation, correlation, profiling, reports, preprocess)
    for module in (*modules, stream_alarms, stream_kpi):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
