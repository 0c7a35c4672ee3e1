"""Flapping chains, time under Critical alarms, cascades and episode causes on made-up alarms."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random
from collections import defaultdict

import pytest

from cellwatch.config import DEFAULT_SETTINGS
from cellwatch.operators.alarm_patterns import critical_time, flap_chains, followups
from cellwatch.operators.episode_causes import episode_causes
from cellwatch.plans import jobs

T0 = dt.datetime(2025, 3, 1)
# Short buckets, so that chains and stretches cross many of them.
SHORT = dataclasses.replace(DEFAULT_SETTINGS, order_bucket_minutes=30)
SCHEMA = "alarm_id string, network_element_id string, alarm_type string, timestamp timestamp_ntz, cleared_timestamp timestamp_ntz, severity string"


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _alarms(spark, rows):
    """(site, type, raised, cleared, severity) in minutes; equal rows get one alarm_id, as an exported repeat has."""
    ids = {row: f"A{n:05d}" for n, row in enumerate(dict.fromkeys(rows))}
    made = [(ids[r], r[0], r[1], at(r[2]), None if r[3] is None else at(r[3]), r[4]) for r in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(3)


@pytest.mark.parametrize("settings", [DEFAULT_SETTINGS, SHORT])
def test_chains_of_flapping_repeats(spark, settings):
    rows = [("S1", "A", m, None, "Major") for m in (0, 8, 16, 26, 30)]
    rows += [("S2", "A", 0, None, "Major"), ("S2", "A", 10, None, "Major")]  # exactly the window apart
    rows += [("S3", "A", 5, None, "Major")] * 2 + [(None, "A", 5, None, "Major")] * 2
    rows += [("S4", "A", 9 * k, None, "Minor") for k in range(20)]
    got = sorted(tuple(r) for r in flap_chains(_alarms(spark, rows), settings).collect())
    assert got == [
        ("S1", "A", at(0), at(16), 3),
        ("S1", "A", at(26), at(30), 2),
        ("S3", "A", at(5), at(5), 2),
        ("S4", "A", at(0), at(171), 20),
    ]


def test_chain_lengths_add_up_to_all_flaps(spark, odd):
    dropped = sum(r.chain_length - 1 for r in jobs.alarm_flap_chains(spark, odd).collect())
    assert dropped == jobs.flap_summary(spark, odd).first().total_flaps


def test_overlapping_critical_alarms_count_once(spark):
    rows = [("S1", "A", 1380, 1410, "Critical"), ("S1", "B", 1400, 1450, "Critical"), ("S1", "C", 1450, 1460, "Critical")]
    rows += [("S1", "A", 100, 200, "Major"), ("S1", "A", 300, None, "Critical"), ("S1", "A", 300, 200, "Critical")]
    got = sorted(tuple(r) for r in critical_time(_alarms(spark, rows * 2)).collect())
    assert got == [("S1", T0.date(), 60.0, 1), ("S1", at(1440).date(), 20.0, 1)]


@pytest.mark.parametrize("settings", [DEFAULT_SETTINGS, SHORT])
def test_critical_time_equals_counting_minutes(spark, settings):
    rng = random.Random(4)
    rows = []
    for site in ("S1", "S2", "S3"):
        for _ in range(60):
            start = rng.randint(0, 20_000)
            rows.append((site, "A", start, start + rng.choice([1, 5, 40, 300, 11_000 if site == "S3" else 7]), "Critical"))
    covered = defaultdict(set)
    for site, _, start, end, _ in rows:
        covered[site].update(range(start, end))
    want = defaultdict(lambda: [0, 0])
    for site, minutes in covered.items():
        for m in minutes:
            day = want[site, at(m).date()]
            day[0] += 1
            day[1] += m % 1440 == 0 or m - 1 not in minutes
    got = {(r.network_element_id, r.day): [r.critical_minutes, r.n_stretches] for r in critical_time(_alarms(spark, rows), settings).collect()}
    assert got == dict(want)


def test_followups_within_the_window(spark):
    rows = [("S", "A", 0, None, "Major"), ("S", "B", 0, None, "Major"), ("S", "B", 60, None, "Major"), ("S", "B", 361, None, "Major")]
    got = {(r.first_type, r.next_type): r for r in followups(_alarms(spark, rows)).collect()}
    assert got["A", "B"].n_followed == 1 and got["A", "B"].mean_delay_min == 60
    far = followups(_alarms(spark, [rows[0], rows[1], rows[3]])).collect()
    assert ("A", "B") not in {(r.first_type, r.next_type) for r in far}


@pytest.mark.parametrize("window", [7.0, 360.0])
def test_followups_equal_comparing_all_alarms(spark, window):
    rng = random.Random(5)
    rows = [(rng.choice(["hub", "hub", "hub", "S1", None]), rng.choice("ABCD"), rng.randint(0, 900), None, "Minor") for _ in range(400)]
    known = [r for r in rows if r[0]]
    firsts, delays, usual = defaultdict(int), defaultdict(list), defaultdict(int)
    for site, first, raised, *_ in known:
        firsts[first] += 1
        for following in "ABCD":
            later = [r[2] - raised for r in known if r[0] == site and r[1] == following and 0 < r[2] - raised <= window]
            if later:
                delays[first, following].append(min(later))
                usual[following] += 1
    got = {(r.first_type, r.next_type): r for r in followups(_alarms(spark, rows), window).collect()}
    assert got.keys() == delays.keys()
    for (first, following), found in delays.items():
        row, rate = got[first, following], len(found) / firsts[first]
        assert (row.n_first, row.n_followed) == (firsts[first], len(found))
        assert row.follow_rate == pytest.approx(rate)
        assert row.lift == pytest.approx(rate / (usual[following] / len(known)))
        assert row.mean_delay_min == pytest.approx(sum(found) / len(found))


def test_the_likeliest_preceding_alarm_explains_an_episode(spark):
    rows = [("S1", t, m, None, "Major") for t, m in (("A", 40), ("B", 100), ("B", 390), ("C", 390), ("A", 401), ("D", 399), ("A", 39))]
    episodes = [("S1", "latency_ms", at(400), 1.5), ("S1", "rtwp_dbm", at(400), 1.0), ("S2", "latency_ms", at(400), 2.0)]
    ranking = [("A", "latency_ms", 0.9), ("B", "latency_ms", 0.5), ("B", "rtwp_dbm", 0.7), ("C", "rtwp_dbm", 0.7)]
    got = episode_causes(
        spark.createDataFrame(episodes, "network_element_id string, metric string, start timestamp_ntz, duration_hours double"),
        _alarms(spark, rows),
        spark.createDataFrame(ranking, "alarm_type string, kpi_metric string, combined_score double"),
    )
    found = {(r.network_element_id, r.metric): r for r in got.collect()}
    a = found["S1", "latency_ms"]  # raised exactly six hours before still counts, a minute earlier doesn't
    assert (a.n_candidates, a.alarm_type, a.raised, a.minutes_before, a.combined_score) == (5, "A", at(40), 360.0, 0.9)
    b = found["S1", "rtwp_dbm"]  # equal scores and times: the smaller type
    assert (b.n_candidates, b.alarm_type, b.raised) == (5, "B", at(390))
    none = found["S2", "latency_ms"]
    assert (none.n_candidates, none.duration_hours, none.alarm_id, none.minutes_before) == (0, 2.0, None, None)


def test_every_episode_has_one_row(spark, odd):
    key = lambda r: (r.network_element_id, r.metric, r.start)
    got = [key(r) for r in jobs.episode_causes(spark, odd).collect()]
    assert sorted(got) == sorted(key(r) for r in jobs.degradation_episodes(spark, odd).collect())
