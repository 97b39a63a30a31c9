"""Readings are computed once per job, however many figures are made from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.readings import meters_frame, readings_frame, series
from wattlens.operators.forecast import next_week_forecast
from wattlens.operators.readings import current_readings
from wattlens.operators.statistics import describe_exact
from wattlens.plans import stored
from wattlens.plans.incremental import merge_deliveries


@pytest.fixture
def counted(spark):
    """Makes a frame count how often a column's values are computed."""

    def count(df, column):
        times = spark.sparkContext.accumulator(0)

        def same(value):
            times.add(1)
            return value

        return df.withColumn(column, F.udf(same, df.schema[column].dataType)(column)), times

    return count


def test_values_are_described_from_one_computation(spark, counted):
    values, times = counted(spark.createDataFrame([(1, float(i)) for i in range(40)] + [(2, None)], "meter_id long, v double"), "v")
    assert {r.meter_id: r.p50 for r in describe_exact(values, "v").collect()} == {1: 19.5, 2: None}
    assert times.value == 41


def test_forecast_adds_up_readings_once(spark, counted):
    days = [dt.datetime(2008, 3, 1) + dt.timedelta(days=i) for i in range(9)]
    clean = spark.createDataFrame([(1, day, 1.0, 1000.0) for day in days], "meter_id long, reading_ts timestamp_ntz, global_active_power double, total_wh double")
    clean, times = counted(clean, "reading_ts")
    assert next_week_forecast(clean, meters_frame(spark, {1: 86_400})).count() == 7
    assert times.value == 9


def test_fleet_cleaning_parses_each_export_line_once(spark, counted, tmp_path, monkeypatch):
    root, read = data_dir("sf0.001"), stored.read_table
    lines, times = counted(read(spark, root, "export_lines"), "line")
    monkeypatch.setattr(stored, "read_table", lambda s, r, name: lines if name == "export_lines" else read(s, r, name))
    assert stored.clean_fleet_readings(spark, root, str(tmp_path)).count() > 0
    assert times.value == lines.count()


def test_merging_reads_deliveries_twice(spark, counted, tmp_path):
    deliveries, times = counted(readings_frame(spark, series(1, [1.0, None, 2.0])), "reading_ts")
    deliveries.where("reading_ts IS NOT NULL").write.format("noop").mode("overwrite").save()
    once = times.value
    merge_deliveries(spark, str(tmp_path), deliveries, meters_frame(spark, {1: 60}))
    # Once for the days they touch and once to store them.
    assert times.value - once == 2 * once


def test_current_readings_are_found_by_order_alone(spark, capsys):
    readings = readings_frame(spark, series(1, [1.0, None, 2.0]))
    current_readings(readings).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_more_columns_may_decide_between_deliveries(spark):
    rows = readings_frame(spark, series(1, [1.0, 2.0, 3.0], [0, 0, 1])).withColumn("first_hand", F.col("global_active_power") != 2.0)
    kept = current_readings(rows, prefer=("received_at", "first_hand")).orderBy("reading_ts").collect()
    assert [r.global_active_power for r in kept] == [1.0, 3.0]
