"""Gap repair: hand-computed cases and a brute-force model on random series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.readings import meters_frame, readings_frame, series
from wattlens.operators import gapfill
from wattlens.operators.readings import current_readings
from wattlens.plans.clean import clean_meter_readings
from wattlens.schema import MEASURES


def _filled_ap(spark, rows, intervals=None):
    meters = meters_frame(spark, intervals or {r["meter_id"]: 60 for r in rows})
    out = clean_meter_readings(readings_frame(spark, rows), meters).orderBy("meter_id", "reading_ts").collect()
    return [(r.meter_id, r.global_active_power) for r in out]


N = None
CASES = [
    ("interior", [1.0, N, N, 4.0], None, [1.0, 2.0, 3.0, 4.0]),
    ("uneven times", [0.0, N, 8.0], [0, 1, 4], [0.0, 2.0, 8.0]),
    ("exactly 15", [0.0] + [N] * 15 + [16.0], None, [float(i) for i in range(17)]),
    ("exactly 16", [0.0] + [N] * 16 + [17.0], None, [0.0] + [N] * 16 + [17.0]),
    ("leading", [N, N, 3.0], None, [N, N, 3.0]),
    ("trailing", [3.0, N, N], None, [3.0, 3.0, 3.0]),
    ("all missing", [N, N, N], None, [N, N, N]),
]


@pytest.mark.parametrize("name,values,minutes,expected", CASES, ids=[c[0] for c in CASES])
def test_hand_cases(spark, name, values, minutes, expected):
    got = [v for _, v in _filled_ap(spark, series(1, values, minutes))]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or math.isclose(g, e, abs_tol=1e-12), (got, expected)


def test_two_meters_do_not_share_neighbours(spark):
    rows = series(1, [1.0, N]) + series(2, [N, 9.0])
    assert _filled_ap(spark, rows) == [(1, 1.0), (1, 1.0), (2, None), (2, 9.0)]


def test_other_measures_follow_their_own_runs(spark):
    # sub_metering_1 is missing for 20 rows around a 1-row active power gap at row 10,
    # and at row 18 inside a second 1-row gap: the first is within 15 rows of its own
    # run start, the second is not.
    n = 30
    ap = [1.0] * n
    ap[10] = None
    ap[18] = None
    sub1 = [float(i) for i in range(n)]
    for i in range(2, 22):
        sub1[i] = None
    volt = [230.0] * n
    volt[5] = None  # present active power: stays NULL
    rows = series(1, ap, sub_metering_1=sub1, voltage=volt)
    meters = meters_frame(spark, {1: 60})
    out = clean_meter_readings(readings_frame(spark, rows), meters).orderBy("reading_ts").collect()
    assert out[10].global_active_power == 1.0 and out[10].was_filled
    assert math.isclose(out[10].sub_metering_1, 10.0)
    assert out[18].global_active_power == 1.0
    assert out[18].sub_metering_1 is None
    assert out[5].voltage is None
    assert out[3].sub_metering_1 is None


def _reference_fill(times, values_by_measure, masked=True, limit=15, max_gap=15):
    """Straightforward model of the repair rules over one meter's sorted rows."""
    n = len(times)
    ap = values_by_measure["global_active_power"]
    run = [None] * n
    i = 0
    while i < n:
        if ap[i] is None:
            j = i
            while j < n and ap[j] is None:
                j += 1
            for k in range(i, j):
                run[k] = j - i
            i = j
        else:
            i += 1
    out = {}
    for m, v in values_by_measure.items():
        res = list(v)
        for k in range(n):
            if v[k] is not None:
                continue
            if masked and not (ap[k] is None and run[k] <= max_gap):
                continue
            p = next((j for j in range(k - 1, -1, -1) if v[j] is not None), None)
            if p is None:
                continue
            pos = k - p
            if pos > limit:
                continue
            q = next((j for j in range(k + 1, n) if v[j] is not None), None)
            if q is None:
                res[k] = v[p]
            else:
                share = (times[k] - times[p]).total_seconds() / (times[q] - times[p]).total_seconds()
                res[k] = v[p] + (v[q] - v[p]) * share
        out[m] = res
    return out


def _random_series(rng, meter_id, n, step_minutes):
    """Readings every ``step_minutes`` over several days with NULL runs of 1 to 40 rows."""
    t = dt.datetime(2008, 1, 30, 20, 0)
    times, rows = [], []
    vals = {m: [] for m in MEASURES}
    nulls = {m: 0 for m in MEASURES}
    for _ in range(n):
        t += dt.timedelta(minutes=step_minutes * rng.choice([1, 1, 1, 2]))
        times.append(t)
        for m in MEASURES:
            if nulls[m] == 0 and rng.random() < 0.04:
                nulls[m] = rng.choice([1, 2, 5, 14, 15, 16, 17, 30, 40])
            if nulls[m] > 0:
                nulls[m] -= 1
                vals[m].append(None)
            else:
                vals[m].append(round(rng.uniform(0, 5), 3))
    for i in range(n):
        rows.append({"meter_id": meter_id, "reading_ts": times[i], **{m: vals[m][i] for m in MEASURES}})
    return times, vals, rows


@pytest.mark.parametrize("masked", [True, False])
def test_chunked_repair_matches_model(spark, masked):
    rng = random.Random(7)
    data = {mid: _random_series(rng, mid, 700, step) for mid, step in ((1, 10), (2, 30), (3, 1))}
    rows = [r for _, _, rs in data.values() for r in rs]
    frame = readings_frame(spark, rows)
    cur = current_readings(frame, keep_chunk=True)
    if masked:
        got = gapfill.fill_short_gaps(cur)
    else:
        got = gapfill.interpolate_time(cur)
    got_rows = got.orderBy("meter_id", "reading_ts").collect()
    expected_rows = []
    for mid in sorted(data):
        times, vals, _ = data[mid]
        filled = _reference_fill(times, vals, masked=masked)
        expected_rows += [(mid, times[i], {m: filled[m][i] for m in MEASURES}) for i in range(len(times))]
    assert len(got_rows) == len(expected_rows)
    for g, (mid, ts, exp) in zip(got_rows, expected_rows):
        assert (g.meter_id, g.reading_ts) == (mid, ts)
        for m in MEASURES:
            a, b = g[m], exp[m]
            assert (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9)), (
                mid,
                ts,
                m,
                a,
                b,
            )


def test_missing_runs_match_model(spark):
    rng = random.Random(11)
    times, vals, rows = _random_series(rng, 5, 900, 5)
    got = gapfill.missing_runs(current_readings(readings_frame(spark, rows), keep_chunk=True)).orderBy("run_start").collect()
    ap = vals["global_active_power"]
    runs, i = [], 0
    while i < len(ap):
        if ap[i] is None:
            j = i
            while j < len(ap) and ap[j] is None:
                j += 1
            runs.append((times[i], times[j - 1], j - i, j - i <= 15, j - i <= 15 and i > 0))
            i = j
        else:
            i += 1
    assert [(r.run_start, r.run_end, r.run_rows, r.eligible, r.filled) for r in got] == runs


def test_gap_lengths_count_rows_of_each_run(spark):
    rows = series(1, [1.0, N, N, 2.0, N, 3.0, N, N, N])
    got = gapfill.gap_lengths(current_readings(readings_frame(spark, rows), keep_chunk=True))
    assert [r.gap_rows for r in got.orderBy("reading_ts").collect()] == [None, 2, 2, None, 1, None, 3, 3, 3]


def test_runs_are_numbered_like_a_plain_loop(spark):
    draw = random.Random(8)
    rows, want = [], {}
    for meter, step, stay in ((1, 7, 0.6), (2, 240, 0.9), (3, 700, 0.3)):
        values = [draw.random() < 0.5]
        while len(values) < 400:
            values.append(values[-1] if draw.random() < stay else not values[-1])
        minutes, now = [], 0
        for _ in values:
            now += step * draw.choice([1, 1, 1, 9])  # some times are absent, now and then whole days
            minutes.append(now)
        made = series(meter, [1.0 if v else None for v in values], minutes)
        runs, start = 0, 0
        for i, v in enumerate(values):
            if i == 0 or v != values[i - 1]:
                runs, start = runs + 1, i
            end = next((k for k in range(i, len(values)) if values[k] != v), len(values))
            want[meter, made[i]["reading_ts"]] = (runs, None if v else end - start)
        rows += made
    draw.shuffle(rows)
    found = gapfill.label_runs(current_readings(readings_frame(spark, rows), keep_chunk=True)).collect()
    assert len(found) == len(want)
    assert {(r.meter_id, r.reading_ts): (r.gap_id, r.gap_rows) for r in found} == want


def test_neighbours_are_looked_up_for_missing_values_only(spark):
    rows = series(1, [float(i) for i in range(200)] + [N, N] + [5.0] * 200)
    current = current_readings(readings_frame(spark, rows), keep_chunk=True)
    missing = F.col("global_active_power").isNull()
    got = gapfill.attach_neighbours(current, ("global_active_power",), missing).orderBy("reading_ts").collect()
    assert [(r._g, r._prev_global_active_power.v, r._next_global_active_power.v) for r in got] == [(201, 199.0, 5.0), (202, 199.0, 5.0)]
