"""A hand-priced week: bands, bills, savings, the report and the dashboard."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.readings import meters_frame, readings_frame
from wattlens.functions import in_band
from wattlens.operators import consumption, tariffs
from wattlens.plans.clean import clean_meter_readings

# Readings made up for the test, one minute each: 60 kW for one minute is 1 kWh; sub-meter 3 adds 0.5 kWh each.
WEEK = [
    (dt.datetime(2008, 3, 1, 5, 59), 60.0),  # Saturday, off-peak
    (dt.datetime(2008, 3, 1, 6, 0), 120.0),  # peak
    (dt.datetime(2008, 3, 1, 21, 59), 180.0),  # peak
    (dt.datetime(2008, 3, 1, 22, 0), 240.0),  # off-peak
    (dt.datetime(2008, 3, 3, 12, 0), 300.0),  # Monday, peak
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [{"meter_id": 1, "reading_ts": t, "global_active_power": kw, "sub_metering_3": 500.0} for t, kw in WEEK]
    return clean_meter_readings(readings_frame(spark, rows), meters_frame(spark, {1: 60})).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_day_type_and_band_shares(clean):
    avg = {r.day_type: r.avg_active_kw for r in consumption.day_type_average(clean).collect()}
    assert avg == {"weekend": 150.0, "weekday": 300.0}
    share = {r.is_peak: r.row_share for r in tariffs.peak_time_share(clean).collect()}
    assert math.isclose(share[True], 0.6) and math.isclose(share[False], 0.4)


def test_annual_bill(clean):
    b = one(tariffs.annual_bills(clean))
    assert (b.year, round(b.kwh, 9), round(b.peak_kwh, 9), round(b.offpeak_kwh, 9)) == (2008, 15.0, 10.0, 5.0)
    assert math.isclose(b.flat_bill_eur, 2.70) and math.isclose(b.tou_bill_eur, 2.60)
    assert math.isclose(b.tou_vs_flat_eur, -0.10)


def test_circuit_peak_share_and_scenarios(clean):
    share = tariffs.circuit_peak_share(clean)
    s = one(share)
    assert math.isclose(s.sub3_kwh, 2.5) and math.isclose(s.sub3_peak_kwh, 1.5) and math.isclose(s.peak_pct, 60.0)
    half = one(tariffs.load_shift_scenarios(share).where("shift_pct = 50"))
    assert math.isclose(half.kwh_shifted, 0.75) and math.isclose(half.savings_eur, 0.06)
    by_pct = {r.shift_pct: r.savings_eur for r in tariffs.load_shift_scenarios(share).collect()}
    assert sorted(by_pct) == [0, 10, 25, 50, 75, 100]
    for p, v in by_pct.items():
        assert math.isclose(v, by_pct[100] * p / 100, abs_tol=1e-12)


def test_peak_band_does_not_wrap(spark):
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    assert hours.where(in_band(F.col("h"), 22, 6)).count() == 0
    assert hours.where(in_band(F.col("h"), 0, 24)).count() == 24
    assert [r.h for r in hours.where(in_band(F.col("h"), 6, 22)).orderBy("h").collect()] == list(range(6, 22))


def test_band_split_and_peak_day(spark, clean):
    split = tariffs.split_peak_energy(clean).collect()
    for r in split:
        assert math.isclose(r.peak_kwh + r.offpeak_kwh, r.total_wh / 1000.0)
        assert (r.peak_kwh == 0.0) != r.is_peak
    daily = spark.createDataFrame(
        [(1, dt.date(2008, 3, 2), 5.0), (1, dt.date(2008, 3, 1), 5.0), (1, dt.date(2008, 3, 3), 1.0)],
        "meter_id long, day date, kwh double",
    )
    top = one(tariffs.peak_day(daily, ["meter_id"]))
    assert (top.peak_day, top.peak_day_kwh) == (dt.date(2008, 3, 1), 5.0)
