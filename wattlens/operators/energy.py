"""Derived energy and validation flags of the clean readings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.settings import VOLTAGE_MAX, VOLTAGE_MIN


def derive_energy(df: DataFrame, interval_seconds: Column | str | int = "interval_seconds") -> DataFrame:
    """Add ``total_wh``, ``submeter_sum_wh`` and ``unmetered_wh``.

    ``total_wh`` is the mean active power (kW) times the interval length:
    ``kW * seconds / 3.6`` Wh. The sub-meter sum adds the three circuits and the
    unmetered rest is the total minus that sum. NULL operands give NULL and
    negatives are kept.
    """
    secs = interval_seconds if isinstance(interval_seconds, Column) else (
        F.col(interval_seconds) if isinstance(interval_seconds, str) else F.lit(interval_seconds)
    )
    total = F.col("global_active_power") * secs.cast("double") / F.lit(3.6)
    subs = F.col("sub_metering_1") + F.col("sub_metering_2") + F.col("sub_metering_3")
    return df.withColumns({"total_wh": total, "submeter_sum_wh": subs}).withColumn(
        "unmetered_wh", F.col("total_wh") - F.col("submeter_sum_wh")
    )


def to_kwh(df: DataFrame) -> DataFrame:
    """Add kWh columns for the total, each circuit and the unmetered rest."""
    return df.withColumns(
        {
            "kwh": F.col("total_wh") / 1000.0,
            "sub1_kwh": F.col("sub_metering_1") / 1000.0,
            "sub2_kwh": F.col("sub_metering_2") / 1000.0,
            "sub3_kwh": F.col("sub_metering_3") / 1000.0,
            "unmetered_kwh": F.col("unmetered_wh") / 1000.0,
        }
    )


def flag_violations(df: DataFrame, v_min: float = VOLTAGE_MIN, v_max: float = VOLTAGE_MAX) -> DataFrame:
    """Physical range flags; a missing value is never a violation and no row is dropped."""
    v = F.col("voltage")
    return df.withColumns(
        {
            "voltage_violation": F.coalesce((v < v_min) | (v > v_max), F.lit(False)),
            "negative_power": F.coalesce(F.col("global_active_power") < 0, F.lit(False)),
            "negative_submeter": F.coalesce(
                (F.col("sub_metering_1") < 0) | (F.col("sub_metering_2") < 0) | (F.col("sub_metering_3") < 0),
                F.lit(False),
            ),
        }
    )


def flag_negative_unmetered(df: DataFrame) -> DataFrame:
    """Rows whose sub-meters add up to more than the total."""
    return df.withColumn("negative_unmetered", F.coalesce(F.col("unmetered_wh") < 0, F.lit(False)))
