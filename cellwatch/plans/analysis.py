"""Analysis, profiling and report jobs, each a set of named DataFrames over shared inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwatch.config import DEFAULT_SETTINGS, Settings
from cellwatch.functions.catalog import Rules
from cellwatch.operators import breaches, correlation, degradation, frequency, profiling, reports
from cellwatch.operators.alarms import active_alarms
from cellwatch.session import checkpoint_dir
from cellwatch.sources.reports import data_status, read_reports, write_reports


def run_analysis(kpi: DataFrame, alarms: DataFrame, rules: Rules, settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The thirteen report tables from processed KPI and alarm tables.

    The same settings (metrics, shortest episode) drive both kinds of
    root-cause evidence. What several tables are built from is worked out once
    and kept in the checkpoint folder.
    """
    checkpoint_dir(kpi.sparkSession)
    episodes = degradation.degradation_episodes(kpi, rules, settings).checkpoint()
    profiles = correlation.lag_profiles(kpi, alarms, rules, settings)
    lag = correlation.lag_summary(profiles, rules).checkpoint()
    coo = correlation.alarm_episode_cooccurrence(episodes, alarms, rules, settings).checkpoint()
    return {
        "breach_summary_per_metric": breaches.breach_by_metric(kpi, rules),
        "breach_summary_per_technology": breaches.breach_by_technology(kpi, rules),
        "breach_summary_per_site": breaches.breach_by_site(kpi, rules, settings),
        "breach_summary_temporal": breaches.breach_by_hour(kpi),
        "kpi_degradation_periods": episodes,
        "alarm_by_type": frequency.alarm_by_type(alarms, settings),
        "alarm_by_severity": frequency.alarm_by_severity(alarms, settings),
        "alarm_by_hour": frequency.alarm_by_hour(alarms),
        "alarm_by_ne": frequency.alarm_by_site(alarms, settings),
        "alarm_by_category": frequency.alarm_by_category(alarms, settings),
        "correlation_lag_summary": lag,
        "correlation_cooccurrence": coo,
        "correlation_root_cause_candidates": correlation.rank_root_causes(lag, coo, settings.top_candidates),
    }


def run_profiling(kpi_clean: DataFrame, alarm_clean: DataFrame, rules: Rules, settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Profiles of the loaded (parsed, not yet cleaned) KPI samples and alarm log."""
    types = correlation.alarm_type_array(alarm_clean).scalar()
    return {
        "kpi_overview": profiling.kpi_overview(kpi_clean),
        "alarm_overview": profiling.alarm_overview(alarm_clean),
        "null_profile": profiling.null_profile(kpi_clean, alarm_clean),
        "kpi_metric_stats": profiling.kpi_metric_stats(kpi_clean, rules),
        "value_counts": profiling.value_counts(kpi_clean, alarm_clean, rules),
        "alarm_duration_stats": profiling.alarm_duration_stats(alarm_clean),
        "kpi_histogram": profiling.kpi_histogram(kpi_clean, rules.metrics),
        "kpi_density": profiling.kpi_density(kpi_clean, rules.metrics),
        "kpi_box_stats": profiling.kpi_box_stats(kpi_clean, rules.metrics),
        "alarm_duration_box_stats": profiling.alarm_duration_box_stats(alarm_clean),
        "kpi_hourly_series": profiling.kpi_hourly_series(kpi_clean, rules),
        "kpi_hour_site_means": profiling.kpi_hour_site_means(kpi_clean),
        "alarm_temporal_counts": profiling.alarm_temporal_counts(alarm_clean),
        "alarm_type_site_counts": profiling.alarm_type_site_counts(alarm_clean, types),
        "infer_granularity": profiling.infer_granularity(kpi_clean),
        "active_alarms": active_alarms(alarm_clean),
    }


def health_report(stored: dict[str, DataFrame | None], rules: Rules) -> dict[str, DataFrame]:
    """The tables behind the network health workbook, from stored report tables.

    Tables whose inputs are missing are left out.
    """
    out: dict[str, DataFrame] = {}
    by_metric = stored.get("breach_summary_per_metric")
    by_site = stored.get("breach_summary_per_site")
    episodes = stored.get("kpi_degradation_periods")
    by_type = stored.get("alarm_by_type")
    alarm_sites = stored.get("alarm_by_ne")
    by_category = stored.get("alarm_by_category")
    ranked = stored.get("correlation_root_cause_candidates")
    if stored.get("alarm_by_severity") is not None:
        out["severity_summary"] = stored["alarm_by_severity"]
    if ranked is not None:
        out["root_cause_report"] = correlation.root_cause_report(ranked)
    if episodes is not None:
        out["degradation_report"] = reports.degradation_report(episodes)
    if by_site is not None:
        out["site_ranking_report"] = breaches.site_ranking_report(by_site, rules)
    if by_type is not None and alarm_sites is not None and by_category is not None:
        out["alarm_frequency_report"] = reports.alarm_frequency_report(by_type, alarm_sites, by_category)
    if by_metric is not None:
        out["metric_status_report"] = breaches.metric_status_report(by_metric)
    if all(t is not None for t in (by_metric, by_site, alarm_sites, by_type, ranked, episodes)):
        out["executive_highlights"] = reports.executive_highlights(by_metric, by_site, alarm_sites, by_type, ranked, episodes)
    return out


def write_and_report(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write named tables under ``folder`` and return their load status read back from storage."""
    write_reports(tables, folder)
    return data_status(spark, read_reports(spark, folder, names=tuple(tables)))
