"""Streaming feeds: restart from a checkpoint, late corrections, replayed batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tests.readings import meters_frame, readings_frame, series
from wattlens.operators.consumption import daily_energy
from wattlens.operators.quality import month_completeness
from wattlens.operators.readings import current_readings
from wattlens.plans.clean import clean_meter_readings
from wattlens.plans.incremental import merge_deliveries, read_clean, read_daily_energy, read_month_completeness
from wattlens.schema import  METER_READINGS
from wattlens.streaming import feeds

EARLY = dt.datetime(2011, 1, 1)
LATE = dt.datetime(2011, 3, 1)


def _deliveries():
    """Deliveries made up for the test: two meters over four days, then late rows (corrections, a filled gap, a new day)."""
    start = dt.datetime(2008, 1, 30, 22, 0)
    ap = [float(i % 5) + 0.5 if i % 9 else None for i in range(96)]
    first = series(1, ap, [60 * i for i in range(96)], start=start) + series(2, ap[:40], [30 * i for i in range(40)], start=start)
    first = [dict(r, received_at=EARLY) for r in first]
    late = [
        dict(first[9], global_active_power=7.0, received_at=LATE),
        dict(first[50], global_active_power=None, received_at=LATE),
        {"meter_id": 1, "reading_ts": start + dt.timedelta(days=6), "global_active_power": 1.0, "received_at": LATE},
        dict(first[100], global_active_power=2.5, received_at=LATE),
    ]
    return first, late


def _land(spark, rows, folder):
    readings_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(folder)


def _stream(spark, landing):
    return spark.readStream.schema(METER_READINGS).parquet(f"{landing}/*")


def test_current_readings_stream_restarts_from_its_checkpoint(spark, tmp_path):
    first, late = _deliveries()
    landing, tables, ckpt = (str(tmp_path / n) for n in ("landing", "tables", "checkpoint"))
    _land(spark, first, f"{landing}/a")
    feeds.start_current_readings(spark, _stream(spark, landing), tables, ckpt).awaitTermination()
    _land(spark, late, f"{landing}/b")
    feeds.start_current_readings(spark, _stream(spark, landing), tables, ckpt).awaitTermination()
    feeds.start_current_readings(spark, _stream(spark, landing), tables, ckpt).awaitTermination()
    expected = current_readings(readings_frame(spark, first + late)).toPandas()
    got = feeds.read_current_table(spark, tables).toPandas()
    assert_same_rows(got, expected, ["meter_id", "reading_ts"])


def test_rollups_follow_late_rows_and_survive_a_replayed_batch(spark, tmp_path):
    first, late = _deliveries()
    meters = meters_frame(spark, {1: 60, 2: 1800})
    landing, tables, ckpt = (str(tmp_path / n) for n in ("landing", "tables", "checkpoint"))
    for name, rows in (("a", first), ("b", late)):
        _land(spark, rows, f"{landing}/{name}")
        feeds.start_clean_rollups(spark, _stream(spark, landing), lambda: meters, tables, ckpt).awaitTermination()
    merge_deliveries(spark, tables, readings_frame(spark, late), meters)  # a replay changes nothing
    clean = clean_meter_readings(readings_frame(spark, first + late), meters)
    assert_same_rows(read_daily_energy(spark, tables).toPandas(), daily_energy(clean).toPandas(), ["meter_id", "day"])
    assert_same_rows(
        read_month_completeness(spark, tables, meters).toPandas(),
        month_completeness(clean, meters).toPandas(),
        ["meter_id", "month"],
    )
    stored = read_clean(spark, tables)
    assert_same_rows(stored.toPandas(), clean.toPandas(), ["meter_id", "reading_ts"])
    assert stored.where(F.col("meter_id") == 1).count() == 97
