"""Forecasts, load shapes and regional peaks on made-up meters."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from tests.readings import meters_frame
from wattlens.operators.consumption import region_peak_demand
from wattlens.operators.forecast import next_week_forecast
from wattlens.operators.segments import load_shapes, segment_meters

MONDAY = dt.datetime(2008, 3, 3)


def _hourly(spark, meter_kwh: dict[int, np.ndarray]):
    """Clean readings of one hour each; ``nan`` is a missing one."""
    parts = []
    for meter, kw in meter_kwh.items():
        times = [MONDAY + dt.timedelta(hours=i) for i in range(len(kw))]
        parts.append(pd.DataFrame({"meter_id": meter, "t": [str(t) for t in times], "global_active_power": kw}))
    rows = spark.createDataFrame(pd.concat(parts), "meter_id long, t string, global_active_power double")
    return rows.selectExpr(
        "meter_id", "CAST(t AS timestamp_ntz) AS reading_ts", "nullif(global_active_power, double('NaN')) AS global_active_power"
    ).selectExpr("*", "global_active_power * 1000 AS total_wh")


def test_forecast_follows_level_and_weekends(spark):
    day = np.arange(28 * 24) // 24
    weekly = np.where(day % 7 >= 5, 2.0, 1.0)
    grown = weekly * np.where(day >= 21, 3, 1)
    covered = np.where(day >= 6, np.nan, 1.0)
    found = next_week_forecast(
        _hourly(spark, {1: weekly, 2: grown, 3: covered, 4: np.zeros(28 * 24), 5: np.ones(7 * 24 - 20)}),
        meters_frame(spark, dict.fromkeys(range(1, 6), 3600)),
    ).toPandas()
    kwh = {m: g.sort_values("day").forecast_kwh.tolist() for m, g in found.groupby("meter_id")}
    week = np.array([24.0] * 5 + [48.0] * 2)
    assert sorted(kwh) == [1, 2, 4]  # the others have six well-covered days
    assert np.allclose(kwh[1], week) and np.allclose(kwh[2], 3 * week) and kwh[4] == [0.0] * 7
    assert found[found.meter_id == 1].day.min() == dt.date(2008, 3, 31)


def test_segments_find_the_planted_shapes(spark):
    draw = np.random.default_rng(6)
    hours = np.arange(24)
    shapes = [1 + np.exp(-((hours - peak) ** 2) / 8) * 5 for peak in (3, 9, 15, 20)]
    use = {m: np.tile(shapes[m % 4] * draw.uniform(0.1, 9) + draw.normal(size=24) * 0.01, 2) for m in range(60)}
    use |= {100: np.ones(20), 101: np.zeros(24), 102: -np.ones(24)}
    found, centres = segment_meters(load_shapes(_hourly(spark, use)).checkpoint())
    segment = {r.meter_id: r.segment for r in found.collect()}
    assert len(segment) == 63 and segment[100] is segment[101] is segment[102] is None
    assert [len({segment[m] for m in range(60) if m % 4 == kind}) for kind in range(4)] == [1] * 4
    assert {segment[m] for m in range(60)} == {1, 2, 3, 4}
    own = np.array([use[m][:24] / use[m][:24].mean() for m in range(60)])
    for number in range(1, 5):
        assert np.allclose(centres[number - 1], own[[segment[m] == number for m in range(60)]].mean(axis=0))
    alike, _ = segment_meters(load_shapes(_hourly(spark, {1: np.ones(24), 2: np.ones(24)})).checkpoint())
    assert all(r.segment is not None for r in alike.collect())
    assert segment_meters(load_shapes(_hourly(spark, {1: np.zeros(24)})))[0].first().segment is None


def test_region_peak_is_the_earliest_hour_of_the_greatest_load(spark):
    meters = meters_frame(spark, {1: 3600, 2: 3600, 3: 3600}).selectExpr("* EXCEPT (region)", "IF(meter_id = 3, NULL, ' North') AS region")
    use = {1: np.array([1.0, 4.0, 2.0, 5.0, np.nan]), 2: np.array([1.0, 3.0, np.nan, 2.0, 6.0]), 3: np.array([0.0, 0.0])}
    rows = {r.region: r for r in region_peak_demand(_hourly(spark, use), meters).collect()}
    north, none = rows["north"], rows[None]
    assert (north.month, north.peak_hour, north.peak_kw, north.meters) == ("2008-03", MONDAY + dt.timedelta(hours=1), 7.0, 2)
    assert (north.own_peaks_kw, north.coincidence) == (11.0, 7 / 11)
    assert (none.peak_hour, none.peak_kw, none.coincidence) == (MONDAY, 0.0, None)
