"""Builders of small reading tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattlens.schema import MEASURES, METER_READINGS, METERS

T0 = dt.datetime(2008, 3, 1, 0, 0)


def readings_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as dicts with meter_id, reading_ts and any measures (others NULL)."""
    out = []
    for r in rows:
        out.append(
            (
                r["meter_id"],
                r["reading_ts"],
                *[r.get(m) for m in MEASURES],
                r.get("received_at", dt.datetime(2011, 1, 1)),
            )
        )
    return spark.createDataFrame(out, METER_READINGS)


def meters_frame(spark: SparkSession, intervals: dict[int, int]) -> DataFrame:
    rows = [
        (mid, f"SITE-{mid}", "household", sec, "TOU-STD", "north", dt.date(2007, 1, 1), None)
        for mid, sec in intervals.items()
    ]
    return spark.createDataFrame(rows, METERS)


def series(meter_id: int, values: list, minutes: list[int] | None = None, start: dt.datetime = T0, **other) -> list[dict]:
    """Active power ``values`` at ``start`` plus the given minutes (default 0, 1, 2, ...).

    Keyword lists give other measures per row; missing measures are NULL.
    """
    minutes = minutes if minutes is not None else list(range(len(values)))
    rows = []
    for i, (v, m) in enumerate(zip(values, minutes)):
        row = {"meter_id": meter_id, "reading_ts": start + dt.timedelta(minutes=m), "global_active_power": v}
        for name, vals in other.items():
            row[name] = vals[i]
        rows.append(row)
    return rows
