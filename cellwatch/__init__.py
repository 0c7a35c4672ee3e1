"""cellwatch: mobile-network KPI and alarm analytics on Apache Spark.

The library turns raw per-site KPI samples and an element-manager alarm log into
cleaned tables, breach and degradation findings, alarm-volume summaries and a
ranked list of likely root causes. Every operator is a lazy DataFrame
transformation built from Spark's own functions, so the same code runs on a
laptop or a cluster.
"""

from cellwatch.config import Settings, DEFAULT_SETTINGS, METRICS, SEVERITY_ORDER

__all__ = ["Settings", "DEFAULT_SETTINGS", "METRICS", "SEVERITY_ORDER"]
