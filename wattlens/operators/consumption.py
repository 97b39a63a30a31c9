"""Consumption profiles: load curves, energy by day and month, circuits, regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions import day_of, day_type, hour_of, is_weekend, month_key, normalize_region, ratio, sum0
from wattlens.functions.exact import KW_UNITS, WH_UNITS, exact_sum, exact_total, rounded_mean, rounded_total
from wattlens.operators.calendar import fill_calendar
from wattlens.schema import ACTIVE_POWER, CIRCUITS
from wattlens.sources.sinks import reuse_point


def _ap():
    return F.col(ACTIVE_POWER)


# The four-way split of a meter's energy: the three circuits and the unmetered rest.
FOUR_WAY = (*CIRCUITS, ("unmetered", "unmetered_wh"))


def _rollup_aggregates() -> dict[str, Column]:
    ap = _ap()
    return {
        "rows": F.count(F.lit(1)),
        "ap_sum": F.sum(ap),
        "ap_n": F.count(ap),
        "wh_sum": F.sum("total_wh"),
        "wh_n": F.count("total_wh"),
        "s1": F.sum("sub_metering_1"),
        "s2": F.sum("sub_metering_2"),
        "s3": F.sum("sub_metering_3"),
        "unmetered": F.sum("unmetered_wh"),
        "ap_units": exact_sum(ap, KW_UNITS),
        "wh_units": exact_sum("total_wh", WH_UNITS),
        "missing": F.count_if(ap.isNull()),
        "filled": F.count_if(F.col("was_filled")),
        "violations": F.count_if(F.col("voltage_violation") | F.col("negative_power") | F.col("negative_submeter")),
        "negative_unmetered": F.count_if(F.col("negative_unmetered")),
    }


# Rollup columns each family of figures reads.
REPORT_SUMS = ("rows", "ap_n", "ap_units", "wh_units")
DASHBOARD_SUMS = ("rows", "ap_sum", "ap_n", "wh_sum", "s1", "s2", "s3", "unmetered")
SCORECARD_SUMS = ("rows", "ap_n", "missing", "filled", "violations", "negative_unmetered")
BILL_SUMS = ("rows", "wh_sum", "s3")


def hourly_rollup(clean: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per meter, day and hour of day: row count and the sums every report needs.

    Columns: ``rows``, ``ap_sum``/``ap_n`` (non-null active power),
    ``wh_sum``/``wh_n`` (non-null ``total_wh``), ``s1``/``s2``/``s3``/``unmetered``
    sums of the circuits (NULL when a column has no value in the hour), exact
    fixed-point sums ``ap_units`` and ``wh_units`` for rounded figures, and the
    flag counts ``missing``, ``filled``, ``violations`` and ``negative_unmetered``.
    ``columns`` keeps only the named sums, so a job that stores its rollup
    cleans only the measures those sums need.

    The rollup shrinks minute data 60 times and second data 3,600 times; range,
    tariff, report and quality figures all work on it instead of the readings.
    """
    aggs = _rollup_aggregates()
    wanted = list(columns) if columns is not None else list(aggs)
    return clean.groupBy("meter_id", day_of("reading_ts").alias("day"), hour_of("reading_ts").alias("hour")).agg(
        *[aggs[c].alias(c) for c in wanted]
    )


def _day_units(clean: DataFrame, keys: Sequence[str], columns: Sequence[str], per_unit: int) -> DataFrame:
    """Per key and day: exact integer sums of ``columns`` (named ``_u_<column>``) and value counts."""
    aggs = []
    for c in columns:
        aggs += [exact_sum(c, per_unit).alias(f"_u_{c}"), F.count(c).alias(f"_n_{c}")]
    return clean.groupBy(*keys, day_of("reading_ts").alias("_day")).agg(*aggs)


def hourly_load_curve(clean: DataFrame, digits: int | None = 3) -> DataFrame:
    """Mean active power per meter and hour of day over all readings.

    Hours with rows but no value give NULL; hours without rows are absent.
    Means are over readings, never means of daily means.
    """
    if digits is None:
        return clean.groupBy("meter_id", hour_of("reading_ts").alias("hour")).agg(F.avg(_ap()).alias("avg_active_kw"))
    parts = clean.groupBy("meter_id", hour_of("reading_ts").alias("hour"), day_of("reading_ts").alias("_day")).agg(
        exact_sum(_ap(), KW_UNITS).alias("_u"), F.count(_ap()).alias("_n")
    )
    return parts.groupBy("meter_id", "hour").agg(
        rounded_mean(exact_total("_u"), F.sum("_n"), KW_UNITS, digits).alias("avg_active_kw")
    )


def day_type_average(clean: DataFrame, digits: int | None = 3) -> DataFrame:
    """Mean active power on weekdays and on weekends per meter."""
    if digits is None:
        return clean.groupBy("meter_id", day_type("reading_ts").alias("day_type")).agg(F.avg(_ap()).alias("avg_active_kw"))
    parts = clean.groupBy("meter_id", day_type("reading_ts").alias("day_type"), day_of("reading_ts").alias("_day")).agg(
        exact_sum(_ap(), KW_UNITS).alias("_u"), F.count(_ap()).alias("_n")
    )
    return parts.groupBy("meter_id", "day_type").agg(
        rounded_mean(exact_total("_u"), F.sum("_n"), KW_UNITS, digits).alias("avg_active_kw")
    )


def load_curve_by_day_type(clean: DataFrame) -> DataFrame:
    """Mean active power per meter and hour, weekdays and weekends side by side.

    Only readings with a value count; both columns always exist.
    """
    weekend = is_weekend("reading_ts")
    return (
        clean.where(_ap().isNotNull())
        .groupBy("meter_id", hour_of("reading_ts").alias("hour"))
        .agg(F.avg(F.when(~weekend, _ap())).alias("weekday_kw"), F.avg(F.when(weekend, _ap())).alias("weekend_kw"))
    )


def monthly_energy(clean: DataFrame, digits: int | None = 1) -> DataFrame:
    """Total energy per meter and month with rows; NULL when no reading had a value."""
    if digits is None:
        return clean.groupBy("meter_id", "month").agg((F.sum("total_wh") / 1000.0).alias("total_kwh"))
    days = _day_units(clean, ["meter_id", "month"], ["total_wh"], WH_UNITS)
    return days.groupBy("meter_id", "month").agg(_rounded_kwh("total_wh", digits).alias("total_kwh"))


def daily_energy(clean: DataFrame) -> DataFrame:
    """Energy per meter and calendar day, every day between the first and last reading."""
    per_day = clean.groupBy("meter_id", day_of("reading_ts").alias("day")).agg(
        (sum0("total_wh") / 1000.0).alias("kwh")
    )
    return fill_calendar(per_day, ["meter_id"], "day", "day", {"kwh": 0.0})


def circuit_totals(clean: DataFrame, digits: int | None = 1) -> DataFrame:
    """Energy of each circuit and of the unmetered rest over the whole period, in kWh."""
    names = {"kitchen": "kitchen_kwh", "laundry": "laundry_kwh", "water_heater_ac": "water_heater_ac_kwh", "unmetered": "unmetered_kwh"}
    if digits is None:
        return clean.groupBy("meter_id").agg(*[(F.sum(col) / 1000.0).alias(names[c]) for c, col in FOUR_WAY])
    days = _day_units(clean, ["meter_id"], [col for _, col in FOUR_WAY], WH_UNITS)
    return days.groupBy("meter_id").agg(*[_rounded_kwh(col, digits).alias(names[c]) for c, col in FOUR_WAY])


def _rounded_kwh(col: str, digits: int) -> Column:
    """kWh from per-day integer Wh sums, rounded half to even; NULL when the column had no value."""
    total = rounded_total(exact_total(f"_u_{col}"), WH_UNITS, 1 / 1000, digits)
    return F.when(F.sum(f"_n_{col}") > 0, total)


def four_way_shares(df: DataFrame, keys: list[str], sums: dict[str, str]) -> DataFrame:
    """Long form ``(circuit, kwh, pct)`` from per-key circuit sums in Wh.

    ``sums`` maps circuit name to the column holding its Wh sum (NULL when the
    circuit had no value). ``pct`` is the circuit's share of the four-way total,
    NULL when that total is 0.
    """
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("circuit"), (F.coalesce(F.col(c), F.lit(0.0)) / 1000.0).alias("kwh"))
            for name, c in sums.items()
        ]
    )
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) / 1000.0 for c in sums.values()), F.lit(0.0))
    return df.select(*keys, total.alias("_total"), F.inline(entries)).select(
        *keys, "circuit", "kwh", (F.lit(100.0) * ratio("kwh", "_total")).alias("pct")
    )


def circuit_shares(clean: DataFrame) -> DataFrame:
    """Each circuit's energy and its percentage of the four-way total, per meter."""
    sums = clean.groupBy("meter_id").agg(*[F.sum(col).alias(f"_{name}") for name, col in FOUR_WAY])
    return four_way_shares(sums, ["meter_id"], {name: f"_{name}" for name, _ in FOUR_WAY})


def meter_regions(meters: DataFrame) -> DataFrame:
    """``(meter_id, region)`` with the region normalised to a grouping key."""
    return meters.select("meter_id", normalize_region("region").alias("region"))


def region_hourly_load_curve(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Fleet load curve: per region and hour, the summed mean demand of its meters.

    Each meter's unrounded hourly mean is computed first (one row per meter and
    hour), so the join with the registry is between small tables.
    """
    curve = hourly_load_curve(clean, digits=None).where(F.col("avg_active_kw").isNotNull())
    return (
        curve.join(meter_regions(meters), "meter_id", "left")
        .groupBy("region", "hour")
        .agg(F.sum("avg_active_kw").alias("load_kw"), F.count(F.lit(1)).alias("meters"))
    )


def region_monthly_energy(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per region and month, total energy and the number of meters with rows."""
    per_meter = clean.groupBy("meter_id", "month").agg(sum0("total_wh").alias("_wh"))
    return (
        per_meter.join(meter_regions(meters), "meter_id", "left")
        .groupBy("region", "month")
        .agg((F.sum("_wh") / 1000.0).alias("kwh"), F.count(F.lit(1)).alias("meters"))
    )


def region_peak_demand(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Per region and month, the hour in which its meters together draw the most, and how far their own peaks coincide.

    A meter's demand is its mean power in an hour of a date. ``own_peaks_kw`` adds up each
    meter's greatest demand of the month, and ``coincidence`` is the common peak's share
    of it (null where that is 0). Of equal peaks, within 1e-9 kW, the earliest counts.
    """
    hourly = clean.groupBy("meter_id", day_of("reading_ts").alias("day"), hour_of("reading_ts").alias("hour")).agg(F.avg(ACTIVE_POWER).alias("kw"))
    demand = hourly.where("kw IS NOT NULL").withColumn("month", month_key("day")).join(meter_regions(meters), "meter_id", "left")
    demand = reuse_point(demand, "hourly-demand")
    own = demand.groupBy("region", "month", "meter_id").agg(F.max("kw").alias("kw"))
    peaks = own.groupBy("region", "month").agg(F.sum("kw").alias("own_peaks_kw"))
    load = demand.groupBy("region", "month", "day", "hour").agg(F.sum("kw").alias("load"), F.count(F.lit(1)).alias("meters"))
    greatest = load.groupBy("region", "month").agg(F.max("load").alias("peak_kw")).withColumnsRenamed({"region": "_region", "month": "_month"})
    same = F.col("region").eqNullSafe(F.col("_region")) & (F.col("month") == F.col("_month"))
    at_peak = load.join(greatest, same).where(F.col("load") >= F.col("peak_kw") - 1e-9)
    first = at_peak.groupBy("_region", "_month", "peak_kw").agg(F.min(F.struct("day", "hour", "meters")).alias("at"))
    start = F.col("at.day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at.hour"))
    return first.join(peaks, same).select(
        "region", "month", start.alias("peak_hour"), "peak_kw", F.col("at.meters").alias("meters"), "own_peaks_kw",
        ratio("peak_kw", "own_peaks_kw").alias("coincidence"),
    )
