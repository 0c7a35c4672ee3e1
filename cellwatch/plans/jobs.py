"""Ready-to-run jobs: each takes a Spark session and the folder holding the four input tables.

Every job reads ``kpi_samples``, ``alarm_log``, ``kpi_catalog`` and
``alarm_catalog`` from the folder (as Parquet) and returns one lazy DataFrame;
jobs that store tables write them under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.config import DEFAULT_SETTINGS, Settings
from cellwatch.operators import (
    alarm_patterns,
    alarms as al,
    approx,
    breaches,
    correlation as corr,
    degradation as deg,
    dependence,
    episode_causes as causes,
    forecast,
    service,
    frequency as freq,
    history,
    kpi as kp,
    profiling as prof,
    reports as rep,
)
from cellwatch.plans import analysis, preprocess, reconciliation
from cellwatch.plans.context import NetworkData
from cellwatch.session import run_folder
from cellwatch.sources.reports import read_reports
from cellwatch.sources.tables import REQUIRED_ALARM_COLUMNS, conform_columns, table_path

SITE = "network_element_id"


@dataclass(frozen=True)
class Period:
    """A folder of input tables and the time window of both raw tables that a job is to see.

    Every job but the streaming ones takes it in place of the folder. Both bounds are
    inclusive and optional; a date covers its whole day.
    """

    folder: str
    start: object = None
    end: object = None


def _period(folder: str | Period) -> Period:
    return folder if isinstance(folder, Period) else Period(folder)


def _data(spark: SparkSession, folder: str | Period, settings: Settings = DEFAULT_SETTINGS, **options) -> NetworkData:
    p = _period(folder)
    return NetworkData(spark, p.folder, settings, start=p.start, end=p.end, **options)


def _shared(spark: SparkSession, folder: str | Period, settings: Settings = DEFAULT_SETTINGS) -> NetworkData:
    """Inputs for jobs that read the cleaned tables in several branches: cleaned once, then stored."""
    return _data(spark, folder, settings, materialize=True)


# Alarm cleaning


def alarm_clean_timestamps(spark, folder):
    """Alarm log with parsed raise and clear times; rows with an unparseable raise time dropped."""
    return _data(spark, folder).alarm_clean


def alarm_load_window(spark, folder, start=None, end=None):
    """Parsed alarms raised within an optional inclusive time window."""
    return alarm_clean_timestamps(spark, Period(folder, start, end))


def alarm_close_active(spark, folder):
    """Still-active alarms cleared at the latest raise time, durations recomputed."""
    return _data(spark, folder).alarm_closed


def dedupe_flapping(spark, folder):
    """Closed alarms without the flapping repeats."""
    return _data(spark, folder).alarm_deduped


def flap_summary(spark, folder):
    """Number of flaps and the five alarm types that flap most."""
    return al.flap_summary(_data(spark, folder).alarm_closed)


def alarm_time_features(spark, folder):
    """Calendar and shift features of each kept alarm."""
    d = _data(spark, folder)
    return al.alarm_time_features(d.alarm_deduped, d.settings).select(
        "alarm_id", "timestamp", "hour", "dayofweek", "is_weekend", "day_type", "shift"
    )


def alarm_classify(spark, folder):
    """Category, severity rank and duration band of each kept alarm."""
    d = _data(spark, folder)
    return al.classify_alarms(d.alarm_deduped, d.rules).select("alarm_id", "alarm_category", "severity_rank", "duration_band")


def inter_alarm_gap(spark, folder):
    """Minutes since the site's previous kept alarm."""
    d = _data(spark, folder)
    return al.inter_alarm_gap(d.alarm_deduped, d.settings).select("alarm_id", "inter_alarm_gap_min")


def site_reliability(spark, folder):
    """Per-site MTBF and MTTR attached to each processed alarm."""
    return _data(spark, folder).alarms.select("alarm_id", SITE, "site_mtbf_hrs", "site_mttr_min")


def active_alarms(spark, folder):
    """Site and type of every alarm whose status is Active in the loaded log."""
    return al.active_alarms(_data(spark, folder).alarm_clean)


def alarm_preprocess(spark, folder):
    """The processed alarm table, stored and read back; columns that the log lacks are logged."""
    d = _data(spark, folder)
    # The declared schema fills absent columns with nulls, so the file's own schema is asked.
    conform_columns(spark.read.parquet(table_path(_period(folder).folder, "alarm_log")), None, REQUIRED_ALARM_COLUMNS, "alarm_log")
    path = run_folder(spark, "alarm_preprocess") + "/alarms"
    preprocess.write_processed(d.alarms, path)
    return spark.read.parquet(path)


def alarm_flap_chains(spark, folder, settings: Settings = DEFAULT_SETTINGS):
    """Chains of flapping repeats per site and type."""
    return alarm_patterns.flap_chains(_data(spark, folder, settings).alarm_closed, settings)


def site_critical_time(spark, folder):
    """Minutes per site and day with a Critical alarm open."""
    return alarm_patterns.critical_time(_data(spark, folder).alarm_closed)


def alarm_followups(spark, folder, window_minutes: float = 360.0):
    """Alarm types that tend to follow others on the same site."""
    return alarm_patterns.followups(_data(spark, folder).alarms, window_minutes)


# Alarm frequency


def alarm_by_type(spark, folder):
    """Alarm volume per type."""
    return freq.alarm_by_type(_data(spark, folder).alarms)


def alarm_by_severity(spark, folder):
    """Alarm volume per severity."""
    return freq.alarm_by_severity(_data(spark, folder).alarms)


def alarm_by_hour(spark, folder):
    """Alarm counts per raise hour and severity."""
    return freq.alarm_by_hour(_data(spark, folder).alarms)


def alarm_by_site(spark, folder):
    """The twenty noisiest sites."""
    return freq.alarm_by_site(_data(spark, folder).alarms)


def alarm_by_category(spark, folder):
    """Alarm volume per category."""
    return freq.alarm_by_category(_data(spark, folder).alarms)


def alarm_highlights(spark, folder):
    """Headline alarm facts."""
    return freq.alarm_highlights(_data(spark, folder).alarms)


def severity_hour_grid(spark, folder):
    """Counts per known severity and hour, zero-filled over 24 hours."""
    return freq.severity_hour_grid(_data(spark, folder).alarms)


def alarm_pareto(spark, folder):
    """Top fifteen alarm types with their cumulative share."""
    return freq.alarm_pareto(_data(spark, folder).alarms)


def site_filter(spark, folder, sites=()):
    """The noisiest-site table restricted to chosen sites (all when none are chosen)."""
    return rep.site_filter(freq.alarm_by_site(_data(spark, folder).alarms), sites).select(SITE, "total_alarms")


def approx_duration_quantiles(spark, folder):
    """Approximate duration quartiles and 95th percentile per site."""
    return approx.approx_duration_quantiles(_data(spark, folder).alarms)


def approx_sites_per_type(spark, folder):
    """Approximate distinct sites per alarm type and day."""
    return approx.approx_sites_per_type(_data(spark, folder).alarms)


# KPI cleaning


def kpi_clean_timestamps(spark, folder):
    """KPI samples with parsed times; unparseable rows dropped, NaN metrics as nulls."""
    return _data(spark, folder).kpi_clean


def kpi_load_window(spark, folder, start=None, end=None):
    """Parsed KPI samples within an optional inclusive time window."""
    return NetworkData(spark, folder, start=start, end=end).kpi_clean


def kpi_regular_grid(spark, folder):
    """Each site on a regular grid from its first to its last sample."""
    return _data(spark, folder).kpi_grid


def impute_ffill(spark, folder):
    """The grid with gaps filled forward (and leading gaps backward)."""
    return kp.impute_ffill(_data(spark, folder).kpi_grid)


def impute_interpolate(spark, folder):
    """The grid with gaps filled by linear interpolation over row position."""
    return kp.impute_interpolate(_data(spark, folder).kpi_grid)


def kpi_flag_missing(spark, folder):
    """The grid with a missing flag per metric."""
    return kp.flag_missing(_data(spark, folder).kpi_grid)


def kpi_breach_flags(spark, folder):
    """Breach flags per filled grid row."""
    d = _data(spark, folder)
    flagged = kp.breach_flags(d.kpi_filled, d.rules)
    return flagged.select(SITE, "timestamp", *[f"{m}_breach" for m in d.rules.metrics], "any_breach", "critical_kpi_count")


def kpi_time_features(spark, folder):
    """Calendar features per grid row."""
    d = _data(spark, folder)
    return kp.kpi_time_features(d.kpi_grid, d.settings).select(
        SITE, "timestamp", "hour", "dayofweek", "is_weekend", "is_peak_hour", "time_slot"
    )


def kpi_rolling_stats(spark, folder):
    """Trailing rolling means and standard deviations per filled grid row."""
    d = _data(spark, folder)
    rolled = kp.rolling_stats(d.kpi_filled, d.rules.metrics, d.settings)
    return rolled.select(SITE, "timestamp", *kp.rolling_columns(d.rules.metrics, d.settings))


def kpi_rate_of_change(spark, folder):
    """Absolute and percentage change from the previous grid row."""
    d = _data(spark, folder)
    changed = kp.rate_of_change(d.kpi_filled, d.rules.metrics)
    ms = d.rules.metrics
    return changed.select(SITE, "timestamp", *[f"{m}_delta" for m in ms], *[f"{m}_pct_chg" for m in ms])


def kpi_health_score(spark, folder):
    """Weighted 0-100 health score per filled grid row."""
    d = _data(spark, folder)
    return kp.health_score(d.kpi_filled, d.rules).select(SITE, "timestamp", "kpi_health_score")


def kpi_preprocess(spark, folder):
    """The processed KPI table (92 columns)."""
    return _data(spark, folder).kpi


def infer_granularity(spark, folder):
    """Sampling interval of the KPI feed and the expected rows per site."""
    return prof.infer_granularity(_data(spark, folder).kpi_clean)


# Breaches and degradation


def breach_by_metric(spark, folder):
    d = _data(spark, folder)
    return breaches.breach_by_metric(d.kpi_flags, d.rules)


def breach_by_technology(spark, folder):
    d = _data(spark, folder)
    return breaches.breach_by_technology(d.kpi_flags, d.rules)


def breach_by_site(spark, folder):
    d = _data(spark, folder)
    return breaches.breach_by_site(d.kpi_flags, d.rules, d.settings)


def breach_by_hour(spark, folder):
    return breaches.breach_by_hour(_data(spark, folder).kpi_flags)


def breach_highlights(spark, folder):
    d = _data(spark, folder)
    return breaches.breach_highlights(d.kpi_flags, d.rules, d.settings)


def breach_hot_hours(spark, folder):
    return breaches.breach_hot_hours(_data(spark, folder).kpi_flags)


def breach_forecast(spark, folder):
    """Chance that a site breaches a threshold within the next hour, learnt from earlier rows."""
    d = _shared(spark, folder)
    return forecast.breach_forecast(kp.breach_flags(d.kpi_filled, d.rules), d.rules)


def site_breach_matrix(spark, folder):
    d = _data(spark, folder)
    return breaches.site_breach_matrix(d.kpi_flags, d.rules)


def degradation_episodes(spark, folder):
    return _data(spark, folder).episodes


def degradation_stats(spark, folder, sites=()):
    return deg.degradation_stats(_data(spark, folder).episodes, sites)


def degradation_histogram(spark, folder):
    return deg.degradation_histogram(_data(spark, folder).episodes)


def daily_kpi_trend(spark, folder):
    d = _data(spark, folder)
    return deg.daily_kpi_trend(d.kpi_flags, d.rules)


def daily_health_trend(spark, folder):
    return deg.daily_health_trend(_data(spark, folder).kpi_flags)


def degradation_report(spark, folder, top_n: int = 40):
    return rep.degradation_report(_data(spark, folder).episodes, top_n)


def site_ranking_report(spark, folder):
    d = _data(spark, folder)
    return breaches.site_ranking_report(breaches.breach_by_site(d.kpi_flags, d.rules, d.settings), d.rules)


def metric_status_report(spark, folder):
    d = _data(spark, folder)
    return breaches.metric_status_report(breaches.breach_by_metric(d.kpi_flags, d.rules))


# Correlation


def alarm_interval_bins(spark, folder):
    return corr.alarm_interval_bins(_data(spark, folder).alarms)


def alarm_presence(spark, folder):
    d = _data(spark, folder)
    # Flap removal keeps each type's first alarm, so the parsed log names the same types.
    types = corr.alarm_type_array(d.alarm_clean).scalar()
    return corr.alarm_presence(d.kpi_filled, d.alarms, d.settings, types)


def lag_profiles(spark, folder):
    d = _data(spark, folder)
    return corr.lag_profiles(d.kpi_filled, d.alarms, d.rules, d.settings)


def _lag_summary(d: NetworkData) -> DataFrame:
    return corr.lag_summary(corr.lag_profiles(d.kpi_filled, d.alarms, d.rules, d.settings), d.rules)


def _cooccurrence(d: NetworkData) -> DataFrame:
    return corr.alarm_episode_cooccurrence(d.episodes, d.alarms, d.rules, d.settings)


def _ranking(d: NetworkData) -> DataFrame:
    return corr.rank_root_causes(_lag_summary(d), _cooccurrence(d), d.settings.top_candidates)


def lag_summary(spark, folder):
    return _lag_summary(_data(spark, folder))


def alarm_episode_cooccurrence(spark, folder):
    return _cooccurrence(_data(spark, folder))


def cooccurrence_matrix(spark, folder):
    d = _data(spark, folder)
    return corr.cooccurrence_matrix(_cooccurrence(d), d.rules)


def root_cause_ranking(spark, folder):
    return _ranking(_shared(spark, folder))


def episode_causes(spark, folder):
    """The preceding alarm that best explains each degradation episode."""
    d = _shared(spark, folder)
    ranking = corr.rank_root_causes(_lag_summary(d), _cooccurrence(d), top_n=None)
    return causes.episode_causes(d.episodes, d.alarms, ranking, d.settings)


def site_incidents(spark, folder):
    """Degradation episodes of all KPIs on a site joined into incidents."""
    d = _shared(spark, folder)
    return causes.site_incidents(d.episodes, d.alarms, d.settings)


def causes_beyond_chance(spark, folder):
    """Alarm types that precede degradation more often than chance has it."""
    d = _shared(spark, folder)
    return causes.causes_beyond_chance(d.kpi_filled, d.episodes, d.alarms, d.rules, d.settings)


def root_causes_by_category(spark, folder, types=(), metrics=()):
    """Root-cause candidates ranked within each alarm category."""
    d = _shared(spark, folder)
    return corr.root_causes_by_category(_lag_summary(d), _cooccurrence(d), d.rules, types, metrics)


def top_lag_curves(spark, folder):
    d = _shared(spark, folder)
    profiles = corr.lag_profiles(d.kpi_filled, d.alarms, d.rules, d.settings)
    return corr.top_lag_curves(corr.lag_summary(profiles, d.rules), profiles)


def root_cause_report(spark, folder):
    return corr.root_cause_report(_ranking(_shared(spark, folder)))


def root_cause_priority_map(spark, folder):
    return corr.root_cause_priority_map(_ranking(_shared(spark, folder)))


# Service per site


def service_level_report(spark, folder):
    """Availability and alarm clearing against their targets, per site and month."""
    d = _data(spark, folder)
    return service.service_levels(d.kpi_clean, d.alarms, d.rules)


def silent_sites(spark, folder, min_gap_minutes: float = 60.0):
    """Outages of the KPI feed per site."""
    d = _data(spark, folder)
    return service.silent_sites(d.kpi_clean, d.alarm_closed, min_gap_minutes, d.settings)


def congestion_outlook(spark, folder):
    """When each site's busy-hour load will reach the congestion limit."""
    d = _data(spark, folder)
    return service.congestion_outlook(d.kpi_clean, d.rules)


# Dashboard and report tables


def headline_cards(spark, folder, sites=()):
    d = _shared(spark, folder)
    return rep.headline_cards(
        breaches.breach_by_metric(d.kpi_flags, d.rules),
        _ranking(d),
        breaches.breach_by_site(d.kpi_flags, d.rules, d.settings),
        d.alarms,
        sites,
    )


def site_universe(spark, folder, sites=()):
    d = _shared(spark, folder)
    return rep.site_universe(
        breaches.breach_by_site(d.kpi_flags, d.rules, d.settings), freq.alarm_by_site(d.alarms), d.episodes, sites
    )


def alarm_frequency_report(spark, folder):
    d = _data(spark, folder)
    return rep.alarm_frequency_report(freq.alarm_by_type(d.alarms), freq.alarm_by_site(d.alarms), freq.alarm_by_category(d.alarms))


def weekly_health_history(spark, folder):
    """Breaches, health, episodes and alarms of every week, with the change from the week before."""
    d = _shared(spark, folder)
    return history.weekly_health_history(d.kpi_flags, d.episodes, d.alarms, d.rules)


def executive_highlights(spark, folder):
    d = _shared(spark, folder)
    return rep.executive_highlights(
        breaches.breach_by_metric(d.kpi_flags, d.rules),
        breaches.breach_by_site(d.kpi_flags, d.rules, d.settings),
        freq.alarm_by_site(d.alarms),
        freq.alarm_by_type(d.alarms),
        _ranking(d),
        d.episodes,
    )


# Profiling


def kpi_overview(spark, folder):
    return prof.kpi_overview(_data(spark, folder).kpi_clean)


def alarm_overview(spark, folder):
    return prof.alarm_overview(_data(spark, folder).alarm_clean)


def null_profile(spark, folder):
    d = _data(spark, folder)
    return prof.null_profile(d.kpi_clean, d.alarm_clean)


def kpi_metric_stats(spark, folder):
    d = _data(spark, folder)
    return prof.kpi_metric_stats(d.kpi_clean, d.rules)


def kpi_correlations(spark, folder):
    """Linear and rank correlation of every pair of KPI metrics."""
    d = _data(spark, folder)
    return dependence.kpi_correlations(d.kpi_clean, d.rules.metrics)


def value_counts(spark, folder):
    d = _data(spark, folder)
    return prof.value_counts(d.kpi_clean, d.alarm_clean, d.rules)


def alarm_duration_stats(spark, folder):
    return prof.alarm_duration_stats(_data(spark, folder).alarm_clean)


def kpi_histogram(spark, folder):
    d = _data(spark, folder)
    return prof.kpi_histogram(d.kpi_clean, d.rules.metrics)


def kpi_density(spark, folder):
    d = _data(spark, folder)
    return prof.kpi_density(d.kpi_clean, d.rules.metrics)


def kpi_box_stats(spark, folder):
    d = _data(spark, folder)
    return prof.kpi_box_stats(d.kpi_clean, d.rules.metrics)


def alarm_duration_box_stats(spark, folder):
    return prof.alarm_duration_box_stats(_data(spark, folder).alarms)


def kpi_hourly_series(spark, folder):
    d = _data(spark, folder)
    return prof.kpi_hourly_series(d.kpi_clean, d.rules)


def site_kpi_series(spark, folder, sites=(), metrics=()):
    """Samples of chosen sites as delivered, with threshold crossings."""
    d = _data(spark, folder)
    return prof.site_kpi_series(d.kpi_clean, d.rules, sites, metrics)


def kpi_hour_site_means(spark, folder):
    return prof.kpi_hour_site_means(_data(spark, folder).kpi_clean)


def alarm_temporal_counts(spark, folder):
    return prof.alarm_temporal_counts(_data(spark, folder).alarm_clean)


def alarm_type_site_counts(spark, folder):
    d = _data(spark, folder)
    return prof.alarm_type_site_counts(d.alarm_clean, corr.alarm_type_array(d.alarm_clean).scalar())


# Pipelines


def etl_summary(spark, folder):
    """One-row summary of the processed tables, computed directly (nothing stored)."""
    d = _data(spark, folder)
    return preprocess.etl_summary(d.kpi_flags, d.alarms, d.settings)


def etl_run(spark, folder, start=None, end=None):
    """Both preprocessing jobs to stored tables, then the summary over what was stored."""
    p = _period(folder)
    return preprocess.run_etl(spark, p.folder, run_folder(spark, "etl"), start=start or p.start, end=end or p.end)


def etl_reconciliation(spark, folder, output: str | None = None):
    """What became of every raw row; the rejected ones are written under ``output`` (by default a fresh folder)."""
    d = _data(spark, folder)
    return reconciliation.reconcile(d.kpi_raw, d.alarm_raw, output or run_folder(spark, "rejected"), d.settings)


def profiling_run(spark, folder):
    """All profiles of the loaded tables, stored; returns each stored table's row count."""
    d = _data(spark, folder)
    # Each profile reads a few columns of tables whose times are parsed once.
    parsed = run_folder(spark, "parsed")
    for name, table in (("kpi", d.kpi_clean), ("alarms", d.alarm_clean)):
        preprocess.write_processed(table, f"{parsed}/{name}")
    stored = preprocess.read_processed(spark, parsed)
    tables = analysis.run_profiling(stored["kpi"], stored["alarms"], d.rules, d.settings)
    return analysis.write_and_report(spark, tables, run_folder(spark, "profiling"))


def _stored_analysis(spark, folder) -> tuple[str, NetworkData]:
    d = _data(spark, folder)
    etl_folder = run_folder(spark, "etl")
    preprocess.run_etl(spark, d.folder, etl_folder, start=d.start, end=d.end).collect()
    stored = preprocess.read_processed(spark, etl_folder)
    tables = analysis.run_analysis(stored["kpi"], stored["alarms"], d.rules, d.settings)
    reports_folder = run_folder(spark, "reports")
    analysis.write_and_report(spark, tables, reports_folder).collect()
    return reports_folder, d


def analysis_run(spark, folder):
    """Preprocess, analyse and store the thirteen report tables; returns each table's row count."""
    reports_folder, _ = _stored_analysis(spark, folder)
    from cellwatch.sources.reports import REPORT_TABLES, data_status

    return data_status(spark, read_reports(spark, reports_folder, REPORT_TABLES))


def health_report(spark, folder):
    """The health workbook tables built from stored report tables; returns each table's row count."""
    reports_folder, d = _stored_analysis(spark, folder)
    stored = read_reports(spark, reports_folder)
    tables = analysis.health_report(stored, d.rules)
    return analysis.write_and_report(spark, tables, run_folder(spark, "health_report"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession", "Settings")]


# Streaming


def _stream_folders(spark, name: str, store: str | None) -> tuple[str, str]:
    """Output and checkpoint of a streaming job; a ``store`` used before is carried on from where it stopped."""
    base = store or run_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def alarm_stream_dedupe(spark, folder, store: str | None = None):
    """Flap removal run continuously over the alarm log; the kept rows once the log is drained."""
    from cellwatch.sources.tables import table_path
    from cellwatch.streaming import alarms as stream_alarms

    output, checkpoint = _stream_folders(spark, "alarm_stream_dedupe", store)
    stream_alarms.start_flap_removal(spark, table_path(folder, "alarm_log"), output, checkpoint)
    return stream_alarms.read_deduped(spark, output)


def kpi_breach_stream(spark, folder, store: str | None = None):
    """Breach counts per site and day kept current as KPI samples stream in."""
    from cellwatch.sources.tables import table_path
    from cellwatch.streaming import kpi as stream_kpi

    rules = _data(spark, folder).rules
    output, checkpoint = _stream_folders(spark, "kpi_breach_stream", store)
    stream_kpi.start_breach_counts(spark, table_path(folder, "kpi_samples"), output, checkpoint, rules)
    return stream_kpi.read_breach_counts(spark, output, rules)


def open_alarms_stream(spark, folder, store: str | None = None):
    """The set of open alarms kept current as alarm records stream in."""
    from cellwatch.sources.tables import table_path
    from cellwatch.streaming import alarms as stream_alarms

    output, checkpoint = _stream_folders(spark, "open_alarms_stream", store)
    stream_alarms.start_open_alarms(spark, table_path(folder, "alarm_log"), output, checkpoint)
    return stream_alarms.read_open_alarms(spark, output)


def live_breach_triage(spark, folder, store: str | None = None):
    """KPI breaches with the alarms open on their site, kept current as both tables stream in.

    A ``store`` used before is carried on from where it stopped.
    """
    from cellwatch.streaming import triage

    rules = _data(spark, folder).rules
    store = store or run_folder(spark, "live_breach_triage")
    triage.start_triage(spark, table_path(folder, "kpi_samples"), table_path(folder, "alarm_log"), store, rules)
    return triage.read_triage(spark, store)
