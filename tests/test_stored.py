"""Stored-table jobs, one-pass calendars, exact energy sums and interrupted partition swaps, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattlens.operators import consumption
from wattlens.operators.calendar import fill_calendar
from wattlens.plans import jobs, stored
from wattlens.plans.clean import read_clean_table
from wattlens.schema import MEASURES
from wattlens.sources import sinks


def test_energy_of_one_second_readings_is_summed_exactly(spark):
    """86,160 readings of 41.078 kW over a second each are 983.13347 kWh, which rounds to 983.133."""
    rows = spark.range(86_160).select(
        F.lit(1).alias("meter_id"),
        (F.lit("2008-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("reading_ts"),
        (F.lit(41.078) * 1 / 3.6).alias("total_wh"),
        F.lit("2008-01").alias("month"),
    )
    assert consumption.monthly_energy(rows, digits=3).first().total_kwh == 983.133


def test_calendar_fills_gaps_in_one_pass(spark):
    days = spark.createDataFrame([(1, "2008-02-27", 5), (1, "2008-03-01", 7), (2, "2008-01-01", 1)], "k int, day string, n int")
    filled = fill_calendar(days.withColumn("day", F.to_date("day")), ["k"], "day", "day", {"n": 0})
    assert sorted((r.k, str(r.day), r.n) for r in filled.collect()) == [
        (1, "2008-02-27", 5), (1, "2008-02-28", 0), (1, "2008-02-29", 0), (1, "2008-03-01", 7), (2, "2008-01-01", 1)
    ]
    months = spark.createDataFrame([(1, "2007-11", 5), (1, "2008-02", 7)], "k int, month string, n int")
    assert [r.month for r in fill_calendar(months, ["k"], "month", "month", {"n": 0}).orderBy("month").collect()] == [
        "2007-11", "2007-12", "2008-01", "2008-02"
    ]


def test_an_absurd_reading_does_not_stop_the_others(spark):
    rows = [(1, "2008-01-01 00:00:00", 1e13), (2, "2008-01-01 00:00:00", 0.0005), (2, "2008-01-01 00:30:00", 0.0025), (3, "2008-01-01 00:00:00", None)]
    clean = spark.createDataFrame(rows, "meter_id long, t string, global_active_power double").selectExpr(
        "*", "CAST(t AS timestamp_ntz) AS reading_ts", "global_active_power * 500 AS total_wh", "'2008-01' AS month"
    )
    curve = {r.meter_id: r.avg_active_kw for r in consumption.hourly_load_curve(clean).collect()}
    assert curve == {1: 1e13, 2: 0.002, 3: None}  # 0.0015 rounds to the even neighbour
    energy = {r.meter_id: r.total_kwh for r in consumption.monthly_energy(clean).collect()}
    assert energy == {1: 5e12, 2: 0.0, 3: None}


@pytest.mark.parametrize("job", [jobs.daily_energy, jobs.month_completeness, jobs.annual_bills, jobs.meter_peak_day])
def test_calendars_do_not_clean_the_feed_again(spark, job):
    def scans(query):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        return plan.count("meter_readings.parquet")

    assert scans(job) == scans(jobs.clean_meter_readings)


def test_an_interrupted_swap_is_completed_by_the_next_update(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "key int, value string, month string")
    upsert = lambda df: sinks.upsert_partitioned(spark, path, df, ["key"], ["month"])
    upsert(rows((1, "a", "2008-01"), (2, "b", "2008-01"), (9, "z", "2008-02")))

    def lose_partition(session, stage, target, partition_by):
        sinks.remove_own_folder(session, f"{target}/month=2008-01")
        raise RuntimeError("stopped between removing and replacing a month")

    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_move_in", lose_partition)
        with pytest.raises(RuntimeError):
            upsert(rows((3, "c", "2008-01")))
    for _ in range(2):
        upsert(rows((3, "d", "2008-01")))
        found = sorted((r.key, r.value) for r in spark.read.parquet(path).collect())
        assert found == [(1, "a"), (2, "b"), (3, "d"), (9, "z")]


def test_absent_readings_within_and_across_days(spark):
    times = ["2008-01-01 00:00:07", "2008-01-01 00:15:00", "2008-01-01 23:00:00", "2008-01-03 00:30:00", "2008-01-03 00:30:00"]
    readings = spark.createDataFrame([(1, t) for t in times], "meter_id int, t string").withColumn("reading_ts", F.col("t").cast("timestamp_ntz"))
    meters = spark.createDataFrame([(1, 900)], "meter_id int, interval_seconds int")
    rows = stored.find_absent(readings, meters).orderBy("first_absent").collect()
    at = lambda text: dt.datetime.fromisoformat(text)
    assert [(r.first_absent, r.last_absent, r.readings) for r in rows] == [
        (at("2008-01-01 00:30:00"), at("2008-01-01 22:45:00"), 90),
        (at("2008-01-01 23:15:00"), at("2008-01-03 00:15:00"), 101),
    ]


def test_repeated_export_lines_are_one_delivery(spark):
    values = ", ".join(f"{m} double" for m in MEASURES)
    line = lambda file, no, kw: (file, no, 1, "2008-01-01 00:00:00", kw, *[0.0] * 6)
    readings = spark.createDataFrame(
        [line(1, 1, 1.0), line(1, 2, 2.0), line(2, 1, 3.0), line(3, 1, 4.0)], f"file_id long, line_no int, meter_id long, t string, {values}"
    ).withColumn("reading_ts", F.col("t").cast("timestamp_ntz"))
    files = spark.createDataFrame([(1, "2008-02-01"), (2, "2008-02-01"), (3, "2008-03-01")], "file_id long, t string")
    made = stored.export_deliveries(readings, files.select("file_id", F.col("t").cast("timestamp_ntz").alias("received_at")))
    assert sorted((r.received_at.month, r.global_active_power) for r in made.collect()) == [(2, 3.0), (3, 4.0)]


def test_daily_outliers_stand_out_from_like_days(spark):
    # 60 days of 24 readings; one Wednesday uses ten times as much, and one day is too short to count.
    rows = spark.range(60 * 24).select(
        F.lit(1).alias("meter_id"),
        (F.lit("2008-01-01").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("reading_ts"),
        F.lit(1.0).alias("global_active_power"),
        (F.when(F.floor(F.col("id") / 24) == 8, 10_000.0).otherwise(1000.0 + F.floor(F.col("id") / 24) % 5)).alias("total_wh"),
    ).where("NOT (reading_ts >= '2008-01-20' AND reading_ts < '2008-01-20 12:00')")
    meters = spark.createDataFrame([(1, 3600)], "meter_id int, interval_seconds int")
    found = stored.daily_outliers(rows, meters).collect()
    assert [(str(r.day), r.day_type, r.kwh) for r in found] == [("2008-01-09", "weekday", 240.0)]


def test_dashboard_tables_hold_the_single_datasets(spark):
    root = data_dir("sf0.001")
    rows = stored.dashboard_tables(spark, root).toPandas()
    assert not rows.duplicated(["view_id", "dataset", "item", "measure"]).any()
    kpis = jobs.dashboard_kpis(spark, root).toPandas().set_index("view_id").total_kwh.sort_index()
    own = rows[(rows.dataset == "kpis") & (rows.measure == "total_kwh")].set_index("view_id").value.sort_index()
    assert own.index.equals(kpis.index)
    assert (own.fillna(-1) - kpis.fillna(-1)).abs().max() < 1e-6


def test_reruns_replace_their_tables(spark, tmp_path):
    root = data_dir("sf0.001")
    for _ in range(2):
        fleet = stored.clean_fleet_readings(spark, root, str(tmp_path / "fleet"))
        feed = stored.export_to_readings_feed(spark, root)
    keys = ["meter_id", "reading_ts"]
    exported = feed.select(*keys).unionByName(jobs.current_readings(spark, root).select(*keys)).distinct()
    assert fleet.count() == exported.count() == fleet.select(*keys).distinct().count()
    assert feed.count() == feed.select(*keys, "received_at").distinct().count()
    rejected = spark.read.parquet(str(tmp_path / "fleet" / "quarantine"))
    assert rejected.count() == jobs.ingest_rejected_lines(spark, root).count()
    # Meters without exports are cleaned as from the head-end feed alone.
    own = jobs.clean_meter_readings(spark, root).join(feed.select("meter_id").distinct(), "meter_id", "left_anti")
    assert own.exceptAll(fleet.select(*own.columns)).count() == 0


def test_analyses_run_again_from_the_stored_table(spark, tmp_path):
    root, place = data_dir("sf0.001"), str(tmp_path / "clean")
    first = {tuple(r) for r in stored.clean_table_reader(spark, root, place).collect()}
    assert first == {tuple(r) for r in stored.analyses(read_clean_table(spark, place)).collect()}
    curve = {(r.meter_id, f"{r.hour:02d}", r.avg_active_kw) for r in jobs.hourly_load_curve(spark, root).collect()}
    assert {(m, bucket, value) for m, name, bucket, value in first if name == "hourly_load_curve"} == curve
    assert {name for _, name, _, _ in first} == {"hourly_load_curve", "day_type_average", "monthly_energy", "circuit_totals"}
