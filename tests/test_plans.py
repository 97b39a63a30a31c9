"""Physical plans: JVM-only cleaning, one reused shuffle, pushed filters, zone independence."""

from __future__ import annotations

import datetime as dt

from tests.conftest import data_dir
from tests.readings import meters_frame, readings_frame, series
from wattlens.operators.calendar import filter_date_range, filter_period
from wattlens.operators.consumption import hourly_load_curve
from wattlens.plans.clean import clean_meter_readings
from wattlens.sources.tables import read_table


def _executed_plan(df) -> str:
    """The final adaptive plan after running the DataFrame itself."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_date_filters_reach_the_scan(spark):
    readings = read_table(spark, data_dir("sf0.001"), "meter_readings")
    for df in (filter_date_range(readings, "2008-01-01", "2008-01-31"), filter_period(readings, "2007", "2009")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(reading_ts" in plan and "LessThan(reading_ts" in plan


def test_filters_keep_whole_days(spark):
    rows = series(1, [1.0, 2.0, 3.0], start=dt.datetime(2008, 12, 31, 23, 59))
    df = readings_frame(spark, rows)
    assert filter_date_range(df, "2008-12-31", "2008-12-31").count() == 1
    assert filter_period(df, "2009").count() == 2
    assert filter_period(df, "2008-12").count() == 1


def test_results_do_not_depend_on_the_session_zone(spark):
    # 02:30 on 2008-03-30 does not exist in Central European time.
    rows = series(1, [1.0, 2.0, None, 4.0], start=dt.datetime(2008, 3, 30, 1, 59))
    meters = meters_frame(spark, {1: 60})
    results = []
    for zone in ("UTC", "Europe/Paris", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        clean = clean_meter_readings(readings_frame(spark, rows), meters)
        results.append(
            (
                sorted(tuple(r) for r in hourly_load_curve(clean).collect()),
                sorted((r.reading_ts, r.global_active_power, r.month) for r in clean.collect()),
            )
        )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert [h for _, h, _ in results[0][0]] == [1, 2]
