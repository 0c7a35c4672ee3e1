"""The regular grid and the granularity estimate on hand-built tables with repeated samples.

The rows are made up for the test: one site floods a single slot with copies
(some differing only in their values), another has an off-grid sample, a gap
and a null technology. Both operators are compared with plain-Python versions
of their stated rules.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cellwatch.config import DEFAULT_SETTINGS, METRICS
from cellwatch.operators.kpi import clean_kpi_timestamps, regular_grid
from cellwatch.operators.profiling import infer_granularity
from cellwatch.sources.tables import KPI_RAW_SCHEMA

T0 = dt.datetime(2025, 3, 1, 22, 0)
STEP = dt.timedelta(minutes=DEFAULT_SETTINGS.granularity_minutes)


def _sample(minutes, site, tech="4G", region="North", value=1.0):
    ts = (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    values = [value] + [float(i) for i in range(1, len(METRICS))]
    return (ts, site, tech, region, *values)


def _rows():
    rows = []
    # Site A: 40 copies of its first sample, with two distinct values among them.
    rows += [_sample(0, "A", value=5.0)] * 30 + [_sample(0, "A", value=3.0)] * 10
    rows += [_sample(15, "A", value=None)] * 5 + [_sample(15, "A", value=7.0)]
    rows += [_sample(60, "A", value=9.0)]  # slots 30 and 45 stay empty
    # Site B: an off-grid sample, a null technology carried from earlier, a null region.
    rows += [_sample(5, "B", value=2.0), _sample(20, "B", value=4.0), _sample(27, "B", value=6.0)]
    rows += [_sample(35, "B", tech=None, region=None, value=8.0)]
    rows += [_sample(0, None, value=1.0)]  # no site: dropped
    return rows


def _brute_grid(rows):
    """One row per site and slot from its first to its last sample, as documented by regular_grid."""
    parsed = [
        (dt.datetime.strptime(r[0], "%Y-%m-%d %H:%M:%S"), r[1], r[2], r[3], *r[4:]) for r in rows if r[1] is not None
    ]
    out = []
    for site in sorted({r[1] for r in parsed}):
        mine = [r for r in parsed if r[1] == site]
        first, last = min(r[0] for r in mine), max(r[0] for r in mine)
        tech = region = None
        t = first
        while t <= last:
            here = [r for r in mine if r[0] == t]

            def order(r):
                return tuple(part for v in r[2:] for part in (v is None, v if v is not None else 0))

            pick = min(here, key=order) if here else None
            values = list(pick[2:]) if pick else [None] * (2 + len(METRICS))
            tech = values[0] if values[0] is not None else tech
            region = values[1] if values[1] is not None else region
            out.append((t, site, tech, region, *values[2:]))
            t += STEP
    return sorted(out, key=lambda r: (r[1], r[0]))


def test_grid_keeps_one_sample_per_slot_under_many_copies(spark):
    rows = _rows()
    clean = clean_kpi_timestamps(spark.createDataFrame(rows, KPI_RAW_SCHEMA))
    got = sorted((tuple(r) for r in regular_grid(clean).collect()), key=lambda r: (r[1], r[0]))
    assert got == _brute_grid(rows)


def _brute_granularity(rows):
    times = {}
    for r in rows:
        if r[1] is not None:
            times.setdefault(r[1], []).append(dt.datetime.strptime(r[0], "%Y-%m-%d %H:%M:%S"))
    gaps = Counter()
    for ts in times.values():
        ts.sort()
        gaps.update(int((b - a).total_seconds() * 1_000_000) for a, b in zip(ts, ts[1:]))
    top = max(gaps.values())
    gap = min(g for g, n in gaps.items() if n == top)
    every = [dt.datetime.strptime(r[0], "%Y-%m-%d %H:%M:%S") for r in rows]
    span = int((max(every) - min(every)).total_seconds() * 1_000_000)
    return gap // 60_000_000, (span // gap + 1) if gap else None


def test_granularity_counts_repeats_as_zero_gaps(spark):
    rows = _rows()
    clean = clean_kpi_timestamps(spark.createDataFrame(rows, KPI_RAW_SCHEMA))
    got = infer_granularity(clean).collect()
    # Repeats outnumber every real gap here, so the mode is zero.
    assert tuple(got[0]) == _brute_granularity(rows)


def test_granularity_without_repeats(spark):
    rows = [_sample(m, "A") for m in (0, 15, 30, 60)] + [_sample(m, "B") for m in (0, 15, 45)]
    clean = clean_kpi_timestamps(spark.createDataFrame(rows, KPI_RAW_SCHEMA))
    got = infer_granularity(clean).collect()
    assert tuple(got[0]) == _brute_granularity(rows) == (15, 5)
