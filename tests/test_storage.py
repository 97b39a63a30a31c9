"""Writers: month partitions, idempotent reruns and upserts, the incremental clean table."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tests.readings import meters_frame, readings_frame, series
from wattlens.operators.consumption import daily_energy
from wattlens.operators.quality import month_completeness
from wattlens.plans.clean import clean_meter_readings, read_clean_table, write_clean_table
from wattlens.plans import incremental
from wattlens.plans.incremental import merge_deliveries, read_clean, read_daily_energy, read_month_completeness
from wattlens.schema import MEASURES
from wattlens.sources import sinks
from wattlens.sources.sinks import upsert_partitioned


def _rows(n_days=3):
    """Half-hourly readings made up for the test, every eleventh without active power."""
    vals = [float(i % 7) if i % 11 else None for i in range(n_days * 48)]
    start = dt.datetime(2008, 1, 30, 0, 0)
    return series(1, vals, [30 * i for i in range(len(vals))], start=start, sub_metering_1=[1.0] * len(vals))


def test_clean_table_round_trip_and_rerun(spark, tmp_path):
    meters = meters_frame(spark, {1: 1800})
    clean = clean_meter_readings(readings_frame(spark, _rows()), meters)
    path = str(tmp_path / "clean")
    write_clean_table(clean, path)
    write_clean_table(clean, path)  # a rerun replaces its months, never duplicates
    assert sorted(p for p in os.listdir(path) if p.startswith("month=")) == ["month=2008-01", "month=2008-02"]
    stored = read_clean_table(spark, path)
    assert stored.count() == clean.count()
    assert_same_rows(stored.toPandas(), clean.toPandas(), ["meter_id", "reading_ts"])


def test_the_month_of_a_busy_meter_is_written_by_several_tasks(spark, tmp_path):
    meters = meters_frame(spark, {1: 1800})
    rows = [r for r in _rows(25) if r["reading_ts"].month == 2]
    # Small partitions are joined otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_clean_table(clean_meter_readings(readings_frame(spark, rows), meters), str(tmp_path / "clean"))
        incremental.upsert_current(spark, str(tmp_path), readings_frame(spark, rows))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for table in ("clean", "current"):
        assert len(list((tmp_path / table / "month=2008-02").glob("*.parquet"))) > 1


def test_new_tables_are_written_once(spark, tmp_path, monkeypatch):
    def copied(*_):
        raise AssertionError("nothing is replaced, so nothing need be staged")

    monkeypatch.setattr(sinks, "replace_partitions", copied)
    merge_deliveries(spark, str(tmp_path), readings_frame(spark, _rows()), meters_frame(spark, {1: 1800}))
    assert read_clean(spark, str(tmp_path)).count() == len(_rows())


def test_new_months_of_a_stored_table_are_written_once(spark, tmp_path, monkeypatch):
    meters = meters_frame(spark, {1: 1800})
    # January ends with all values present, so that it takes nothing from February.
    others = {m: [1.0] * 4 for m in MEASURES if m != "global_active_power"}
    january, february = (series(1, [1.0, None, 2.0, 3.0], start=dt.datetime(2008, month, 5), **others) for month in (1, 2))
    merge_deliveries(spark, str(tmp_path), readings_frame(spark, january), meters)

    def copied(*_, **__):
        raise AssertionError("nothing is replaced, so nothing need be staged")

    monkeypatch.setattr(sinks, "replace_partitions", copied)
    merge_deliveries(spark, str(tmp_path), readings_frame(spark, february), meters)
    _assert_tables_equal_rebuild(spark, str(tmp_path), readings_frame(spark, january + february), meters)


def test_stored_readings_know_where_values_begin_to_be_missing(spark, tmp_path):
    incremental.upsert_current(spark, str(tmp_path), readings_frame(spark, series(1, [1.0] * 20 + [None] + [2.0] * 20)))
    edges = spark.read.parquet(str(tmp_path / "current")).where("at_edge")
    assert sorted(r.day_row for r in edges.collect()) == [1, 20, 21, 22, 41]


def test_upsert_keeps_the_latest_delivery(spark, tmp_path):
    path = str(tmp_path / "current")
    old = spark.createDataFrame([(1, "a", 1, "2008-01"), (2, "b", 5, "2008-02")], "k long, v string, at long, month string")
    newer = spark.createDataFrame([(1, "c", 2, "2008-01"), (2, "stale", 4, "2008-02")], "k long, v string, at long, month string")
    upsert_partitioned(spark, path, old, keys=("k",), partition_by=("month",), prefer="at")
    upsert_partitioned(spark, path, newer, keys=("k",), partition_by=("month",), prefer="at")
    upsert_partitioned(spark, path, newer, keys=("k",), partition_by=("month",), prefer="at")
    got = {r.k: r.v for r in spark.read.parquet(path).collect()}
    assert got == {1: "c", 2: "b"}


def test_incremental_upsert_equals_rebuild(spark, tmp_path):
    meters = meters_frame(spark, {1: 1800})
    rows = _rows(4)
    early = dt.datetime(2011, 1, 1)
    late = dt.datetime(2011, 2, 1)
    base = [dict(r, received_at=early) for r in rows]
    # Later deliveries: a correction far from its neighbours' gap, a filled outage row,
    # a brand-new time and a correction that removes a value.
    fixes = [
        dict(rows[10], global_active_power=9.0, received_at=late),
        dict(rows[33], global_active_power=3.5, received_at=late),
        dict(rows[60], global_active_power=None, received_at=late),
        {"meter_id": 1, "reading_ts": rows[80]["reading_ts"] + dt.timedelta(minutes=7), "global_active_power": 2.0, "received_at": late},
    ]
    feed = readings_frame(spark, base + fixes)
    tables = str(tmp_path)
    merge_deliveries(spark, tables, feed.where(F.col("received_at") < late), meters)
    for _ in range(2):  # a second run changes nothing
        merge_deliveries(spark, tables, feed.where(F.col("received_at") >= late), meters)
    _assert_tables_equal_rebuild(spark, tables, feed, meters)


def _assert_tables_equal_rebuild(spark, tables, feed, meters):
    clean = sinks.reuse_point(clean_meter_readings(feed, meters))
    assert_same_rows(read_clean(spark, tables).toPandas(), clean.toPandas(), ["meter_id", "reading_ts"])
    assert_same_rows(read_daily_energy(spark, tables).toPandas(), daily_energy(clean).toPandas(), ["meter_id", "day"])
    months = read_month_completeness(spark, tables, meters).toPandas()
    assert_same_rows(months, month_completeness(clean, meters).toPandas(), ["meter_id", "month"])


def test_catalog_table_and_ad_hoc_sql(spark, tmp_path):
    from wattlens.sources.sinks import create_readings_table, write_table
    from wattlens.sources.tables import run_sql

    create_readings_table(spark, "readings_empty", location=str(tmp_path / "empty"))
    assert spark.table("readings_empty").count() == 0
    assert dict(spark.table("readings_empty").dtypes)["reading_ts"] == "timestamp_ntz"
    frame = readings_frame(spark, _rows(1))
    write_table(frame.drop("received_at"), "readings_copy")
    out = run_sql(spark, "SELECT count(*) AS n FROM r WHERE global_active_power IS NULL", r=spark.table("readings_copy"))
    assert out.first().n == sum(1 for r in _rows(1) if r["global_active_power"] is None)
    spark.sql("DROP TABLE IF EXISTS readings_empty")
    spark.sql("DROP TABLE IF EXISTS readings_copy")


def test_report_tables_are_written_under_their_month(spark, tmp_path):
    from tests.conftest import data_dir
    from wattlens.plans import jobs

    out = str(tmp_path / "reports")
    jobs.write_monthly_reports(spark, data_dir("sf0.001"), out)
    summary = spark.read.parquet(f"{out}/summary")
    expected = jobs.monthly_report(spark, data_dir("sf0.001"))
    assert summary.count() == expected.count()
    for name in ("summary", "daily", "hourly"):
        months = [p for p in os.listdir(f"{out}/{name}") if p.startswith("month=")]
        assert months or expected.count() == 0


def _long_series():
    """Two meters' random readings made up for the test, one with a week-long outage, and later corrections of some."""
    from tests.test_gap_repair import _random_series
    from wattlens.schema import MEASURES

    rng = random.Random(21)
    rows = []
    for mid, step in ((1, 10), (2, 30)):
        rows += _random_series(rng, mid, 900, step)[2]
    # Meter 2 has a week-long outage of every measure, so the neighbours of a late row there are far away.
    for r in rows:
        if r["meter_id"] == 2 and dt.datetime(2008, 2, 5) <= r["reading_ts"] < dt.datetime(2008, 2, 12):
            for m in MEASURES:
                r[m] = None
    early, late = dt.datetime(2011, 1, 1), dt.datetime(2011, 2, 1)
    base = [dict(r, received_at=early) for r in rows]
    picks = rng.sample(range(len(rows)), 25) + [i for i, r in enumerate(rows) if r["meter_id"] == 2][330:333]
    return base, [dict(rows[i], global_active_power=rng.choice([None, 1.25, 3.5]), received_at=late) for i in picks]


def test_incremental_upsert_with_neighbours_near_and_far(spark, tmp_path):
    base, fixes = _long_series()
    meters = meters_frame(spark, {1: 600, 2: 1800})
    tables = str(tmp_path)
    merge_deliveries(spark, tables, readings_frame(spark, base), meters)
    # One correction at a time at first, so that hardly any other day is touched.
    for batch in ([fixes[-1]], [fixes[0]], fixes[1:]):
        merge_deliveries(spark, tables, readings_frame(spark, batch), meters)
    _assert_tables_equal_rebuild(spark, tables, readings_frame(spark, base + fixes), meters)


def test_new_readings_read_only_their_own_months(spark, tmp_path, monkeypatch):
    start = dt.datetime(2008, 1, 1)
    rows = series(1, [1.0] * 300, [720 * i for i in range(300)], start=start)
    meters = meters_frame(spark, {1: 3600})
    tables = str(tmp_path)
    merge_deliveries(spark, tables, readings_frame(spark, rows), meters)
    newest = series(1, [2.0, None], [720 * 300, 720 * 301], start=start)
    read, list_months = [], incremental._months

    def noted(days):
        read.extend(list_months(days))
        return list_months(days)

    monkeypatch.setattr(incremental, "_months", noted)
    before = {p: os.stat(f"{tables}/clean/{p}").st_mtime_ns for p in os.listdir(f"{tables}/clean") if p.startswith("month=")}
    merge_deliveries(spark, tables, readings_frame(spark, newest), meters)
    assert set(read) == {"2008-05"}
    after = {p: os.stat(f"{tables}/clean/{p}").st_mtime_ns for p in before}
    assert [p for p in before if before[p] != after[p]] == ["month=2008-05"]
    days = spark.createDataFrame([(1, dt.date(2008, 5, 30))], f"meter_id long, {incremental.CHUNK} date")
    plan = incremental._current_days(spark, tables, days)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "= 2008-05)" in plan


@pytest.mark.parametrize("moment, table", [("before", 1), ("between", 0), ("between", 1), ("after", 2)])
def test_a_stopped_update_is_made_good(spark, tmp_path, monkeypatch, moment, table):
    first = series(1, [1.0, None, 3.0, 4.0], [0, 720, 1440, 2160], start=dt.datetime(2008, 1, 31))
    late = [dict(first[0], global_active_power=9.0, received_at=dt.datetime(2011, 3, 1))]
    meters = meters_frame(spark, {1: 1800})
    tables = str(tmp_path)
    merge_deliveries(spark, tables, readings_frame(spark, first), meters)
    move_in, swaps = sinks._move_in, []

    def stop(session, stage, target, partition_by):
        swaps.append(target)
        if len(swaps) <= table or moment == "after":
            move_in(session, stage, target, partition_by)
        if len(swaps) == table + 1:
            if moment == "between":
                sinks.remove_own_folder(session, f"{target}/month=2008-01")
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_move_in", stop)
        with pytest.raises(RuntimeError):
            merge_deliveries(spark, tables, readings_frame(spark, late), meters)
    merge_deliveries(spark, tables, readings_frame(spark, late), meters)
    _assert_tables_equal_rebuild(spark, tables, readings_frame(spark, first + late), meters)


def test_a_rebuild_is_not_undone_by_an_earlier_stopped_update(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "key int, value string, month string")
    upsert_partitioned(spark, path, rows((1, "a", "2008-01"), (2, "b", "2008-02")), ["key"], ["month"])

    def stop(*_):
        raise RuntimeError("stopped before the months were replaced")

    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "_move_in", stop)
        with pytest.raises(RuntimeError):
            upsert_partitioned(spark, path, rows((1, "old", "2008-01")), ["key"], ["month"])
    sinks.write_partitioned(rows((1, "new", "2008-01")), path, whole=True)
    upsert_partitioned(spark, path, rows((3, "c", "2008-03")), ["key"], ["month"])
    assert sorted((r.key, r.value) for r in spark.read.parquet(path).collect()) == [(1, "new"), (3, "c")]


def test_table_writers_replace_their_tables(spark, tmp_path):
    from tests.conftest import data_dir
    from wattlens.plans import jobs

    root = data_dir("sf0.001")
    out = str(tmp_path)
    for _ in range(2):  # a rerun replaces, never appends
        jobs.write_quality_log(spark, root, f"{out}/quality_log")
        jobs.write_annual_bills(spark, root, f"{out}/bills")
        jobs.write_export_ingest(spark, root, f"{out}/exports", f"{out}/quarantine")
        jobs.write_fleet_reports(spark, root, f"{out}/fleet")
    assert spark.read.parquet(f"{out}/quality_log").count() == jobs.quality_log(spark, root).count()
    assert spark.read.parquet(f"{out}/bills").count() == jobs.annual_bills(spark, root).count()
    assert spark.read.parquet(f"{out}/exports").count() == jobs.ingest_raw_exports(spark, root).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == jobs.ingest_rejected_lines(spark, root).count()
    expected = jobs.fleet_monthly_summary(spark, root)
    # No meter may have a complete month at this scale: then the folder holds no rows.
    summary = spark.read.schema(expected.schema).parquet(f"{out}/fleet/summary")
    assert summary.count() == expected.count()


def test_report_tables_as_csv(spark, tmp_path):
    from tests.conftest import data_dir
    from wattlens.plans import jobs

    out = str(tmp_path / "csv")
    jobs.write_monthly_reports(spark, data_dir("sf0.001"), out, fmt="csv")
    expected = jobs.monthly_report(spark, data_dir("sf0.001")).count()
    if expected:
        back = spark.read.option("header", True).csv(f"{out}/summary")
        assert back.count() == expected and "total_cost_eur" in back.columns
