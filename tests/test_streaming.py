"""Streaming jobs: files arrive out of time order over two runs that share a checkpoint.

The result after both runs must equal the batch result on the whole input, so
late rows, repeats split across files and the restart are all exercised.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cellwatch.config import DEFAULT_SETTINGS
from cellwatch.functions.catalog import load_rules
from cellwatch.operators.alarms import clean_alarm_timestamps, dedupe_flapping
from cellwatch.operators.kpi import clean_kpi_timestamps
from cellwatch.sources.tables import read_table
from cellwatch.streaming import alarms as stream_alarms
from cellwatch.streaming import kpi as stream_kpi
from cellwatch.streaming import triage as stream_triage

PARTS = 4


def _split(source_file: str, folder: str, key: str) -> list[str]:
    """Write the table as PARTS files, each in reverse time order; return their paths."""
    table = pq.read_table(source_file)
    part = pa.array([sum((v or "").encode()) % PARTS for v in table.column(key).to_pylist()])
    paths = []
    for k in range(PARTS):
        chunk = table.filter(pc.equal(part, k)).sort_by([("timestamp", "descending")])
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _deliver(paths, landing, order):
    for k in order:
        os.link(paths[k], os.path.join(landing, os.path.basename(paths[k])))


@pytest.mark.parametrize("window", [10.0, 2000.0])
def test_flap_removal_stream_equals_batch(spark, odd, tmp_path, window):
    settings = replace(DEFAULT_SETTINGS, flap_window_minutes=window)
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = _split(f"{odd}/alarm_log.parquet", str(staged), "alarm_id")
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    _deliver(paths, str(landing), [3, 1])
    stream_alarms.start_flap_removal(spark, str(landing), store, checkpoint, settings, max_files_per_trigger=1)
    _deliver(paths, str(landing), [0, 2])
    stream_alarms.start_flap_removal(spark, str(landing), store, checkpoint, settings, max_files_per_trigger=1)

    got = Counter(r.alarm_id for r in stream_alarms.read_deduped(spark, store).collect())
    clean = clean_alarm_timestamps(read_table(spark, odd, "alarm_log"))
    want = Counter(r.alarm_id for r in dedupe_flapping(clean, settings).collect())
    assert got == want


def test_open_alarms_stream_equals_batch(spark, odd, tmp_path):
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = _split(f"{odd}/alarm_log.parquet", str(staged), "alarm_id")
    output, checkpoint = str(tmp_path / "open"), str(tmp_path / "checkpoint")

    _deliver(paths, str(landing), [2])
    stream_alarms.start_open_alarms(spark, str(landing), output, checkpoint, max_files_per_trigger=1)
    _deliver(paths, str(landing), [0, 3, 1])
    stream_alarms.start_open_alarms(spark, str(landing), output, checkpoint, max_files_per_trigger=1)

    got = sorted(tuple(r) for r in stream_alarms.read_open_alarms(spark, output).collect())
    clean = clean_alarm_timestamps(read_table(spark, odd, "alarm_log"))
    want = sorted(tuple(r) for r in stream_alarms.open_alarms(clean).collect())
    assert got == want
    assert len({r[0] for r in got}) == len(got)


WALLCLOCK = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$")


def _brute_force_breach_counts(samples_file: str, catalog_file: str) -> dict:
    """Breach counts per (site, day) computed row by row in pandas."""
    raw = pd.read_parquet(samples_file)
    catalog = pd.read_parquet(catalog_file)
    raw = raw.drop_duplicates()
    counts: dict = {}
    for row in raw.itertuples(index=False):
        text = row.timestamp
        m = WALLCLOCK.match(text) if isinstance(text, str) else None
        ts = pd.to_datetime(m.group(1), errors="coerce") if m else pd.NaT
        if pd.isna(ts) or row.network_element_id is None:
            continue
        flags = []
        for rule in catalog.itertuples(index=False):
            value = getattr(row, rule.metric)
            if value is None or pd.isna(value):
                flags.append(False)
                continue
            threshold = rule.threshold
            if not pd.isna(rule.threshold_4g) or not pd.isna(rule.threshold_5g):
                threshold = {"4G": rule.threshold_4g, "5G": rule.threshold_5g}.get(row.technology)
                if threshold is None or pd.isna(threshold):
                    flags.append(False)
                    continue
            flags.append(value < threshold if rule.breach_direction == "below" else value > threshold)
        key = (row.network_element_id, ts.date())
        acc = counts.setdefault(key, [0, 0] + [0] * len(flags))
        acc[0] += 1
        acc[1] += int(any(flags))
        for i, f in enumerate(flags):
            acc[2 + i] += int(f)
    order = list(catalog.metric)
    return {"metrics": order, "counts": counts}


def test_breach_count_stream_equals_brute_force(spark, odd, tmp_path):
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    paths = _split(f"{odd}/kpi_samples.parquet", str(staged), "network_element_id")
    rules = load_rules(read_table(spark, odd, "kpi_catalog"), read_table(spark, odd, "alarm_catalog"))
    store, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")

    _deliver(paths, str(landing), [1, 3])
    stream_kpi.start_breach_counts(spark, str(landing), store, checkpoint, rules, max_files_per_trigger=1)
    _deliver(paths, str(landing), [2, 0])
    stream_kpi.start_breach_counts(spark, str(landing), store, checkpoint, rules, max_files_per_trigger=1)

    got_df = stream_kpi.read_breach_counts(spark, store, rules)
    want = _brute_force_breach_counts(f"{odd}/kpi_samples.parquet", f"{odd}/kpi_catalog.parquet")
    columns = ["n_samples", "n_any_breach"] + [f"{m}_breaches" for m in want["metrics"]]
    got = {(r.network_element_id, r.day): [r[c] for c in columns] for r in got_df.collect()}
    assert got == want["counts"]


def _triage_by_hand(samples, alarms) -> dict:
    """Open alarms of every breach, found by comparing it with each alarm of its site."""
    by_site: dict = {}
    for a in {a.alarm_id: a for a in alarms}.values():
        by_site.setdefault(a.network_element_id, []).append(a)
    metrics: dict = {}
    for s in samples:
        metrics.setdefault((s.network_element_id, s.timestamp), set()).update(s.metrics)
    found = {}
    for (site, time), names in metrics.items():
        here = [a for a in by_site.get(site, []) if a.raised <= time and (a.until is None or time < a.until)]
        levels = {a.severity for a in here}
        worst = next((s for s in ("Critical", "Major", "Minor", "Warning") if s in levels), None)
        found[site, time] = (sorted(names), len(here), worst)
    return found


def test_triage_stream_equals_brute_force(spark, odd, tmp_path):
    folders = {}
    for name, key in (("alarm_log", "alarm_id"), ("kpi_samples", "network_element_id")):
        staged, landing = tmp_path / f"{name}-staged", tmp_path / name
        staged.mkdir()
        landing.mkdir()
        folders[name] = _split(f"{odd}/{name}.parquet", str(staged), key), str(landing)
    rules = load_rules(read_table(spark, odd, "kpi_catalog"), read_table(spark, odd, "alarm_catalog"))
    store = str(tmp_path / "store")
    # Alarms and samples arrive in different orders, with a stop in between.
    for order in ({"alarm_log": [3], "kpi_samples": [1, 0, 2]}, {"alarm_log": [0, 2, 1], "kpi_samples": [3]}):
        for name, parts in order.items():
            _deliver(folders[name][0], folders[name][1], parts)
        stream_triage.start_triage(spark, folders["kpi_samples"][1], folders["alarm_log"][1], store, rules, max_files_per_trigger=1)
    got = {
        (r.network_element_id, r.timestamp): (r.breached_metrics, r.open_alarms, r.worst_severity)
        for r in stream_triage.read_triage(spark, store).collect()
    }
    samples = stream_triage.breaching_samples(clean_kpi_timestamps(read_table(spark, odd, "kpi_samples")), rules).collect()
    alarms = stream_triage.open_times(clean_alarm_timestamps(read_table(spark, odd, "alarm_log"))).collect()
    assert got == _triage_by_hand(samples, alarms)
