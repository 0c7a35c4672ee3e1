"""Settings shared by every job.

Per-metric rules (thresholds, directions, weights, labels) come from the
``kpi_catalog`` table and alarm categories from ``alarm_catalog``; see
:mod:`cellwatch.functions.catalog`. What stays here are the fixed parameters of
the analyses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The eight KPI metrics, in the column order of the KPI sample table.
METRICS: tuple[str, ...] = (
    "throughput_mbps",
    "availability_pct",
    "utilization_pct",
    "latency_ms",
    "rtwp_dbm",
    "handover_success_rate_pct",
    "call_drop_rate_pct",
    "rach_success_rate_pct",
)

# Severity levels from most to least severe; the position plus one is the rank.
SEVERITY_ORDER: tuple[str, ...] = ("Critical", "Major", "Minor", "Warning")

# Rank given to a severity outside SEVERITY_ORDER (or a missing one).
UNKNOWN_SEVERITY_RANK = 99

# Category of an alarm type that the catalogue does not list.
OTHER_CATEGORY = "Other"

KPI_COLUMNS: tuple[str, ...] = ("timestamp", "network_element_id", "technology", "region") + METRICS

ALARM_COLUMNS: tuple[str, ...] = (
    "alarm_id",
    "timestamp",
    "cleared_timestamp",
    "network_element_id",
    "technology",
    "region",
    "alarm_type",
    "alarm_code",
    "severity",
    "severity_rank",
    "status",
    "description",
    "duration_minutes",
)


@dataclass(frozen=True)
class Settings:
    """Parameters of the cleaning and analysis jobs, with their defaults."""

    granularity_minutes: int = 15
    # Trailing rolling windows, as (label, rows).
    rolling_windows: tuple[tuple[str, int], ...] = (("1h", 4), ("6h", 24), ("24h", 96))
    peak_start_hour: int = 8
    peak_end_hour: int = 22
    flap_window_minutes: float = 10.0
    missing_strategy: str = "ffill"
    # Shift boundaries: morning [6, 14), afternoon [14, 22), otherwise night.
    morning_start_hour: int = 6
    afternoon_start_hour: int = 14
    night_start_hour: int = 22
    min_consecutive: int = 4
    # Alarm presence: assumed length of a never-cleared alarm and the longest span expanded.
    open_alarm_hours: float = 4.0
    presence_cap_hours: float = 24.0
    max_lag_hours: float = 4.0
    lookback_hours: float = 6.0
    top_candidates: int = 15
    # Width of the time buckets that split one site's alarms across tasks when a
    # per-site ordering is needed, so that a storm-heavy site does not land in one task.
    order_bucket_minutes: int = 1440
    # Largest number of distinct alarm types that is expanded into per-type columns or rows.
    # Scale used for exact (decimal) sums behind rounded means.
    mean_scale: int = 9
    metrics: tuple[str, ...] = field(default=METRICS)

    @property
    def lag_steps(self) -> int:
        """Number of slots on each side of an alarm in a lag profile."""
        return int(self.max_lag_hours * 60 / self.granularity_minutes)

    @property
    def lag_tolerance_minutes(self) -> int:
        """Largest distance, in whole minutes, between a lag target and its KPI row."""
        return self.granularity_minutes // 2


DEFAULT_SETTINGS = Settings()
