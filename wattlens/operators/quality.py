"""Data-quality operators: missing data, repairs, violations, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import day_of, ratio
from wattlens.operators.calendar import fill_calendar
from wattlens.schema import ACTIVE_POWER, MEASURES
from wattlens.settings import COMPLETE_MONTH_DAYS

def _ap():
    return F.col(ACTIVE_POWER)

# Physical range checks of the clean table: (check name, flag column).
VIOLATION_CHECKS = (
    ("voltage_out_of_range", "voltage_violation"),
    ("negative_active_power", "negative_power"),
    ("negative_submetering", "negative_submeter"),
)


def _unpivot(df: DataFrame, ids: list[str], pairs: list[tuple[str, str]], name: str, value: str) -> DataFrame:
    """Long form of wide per-key counts: one row per (label, column) pair."""
    rows = F.array(*[F.struct(F.lit(label).alias(name), F.col(col).alias(value)) for label, col in pairs])
    return df.select(*ids, F.inline(rows))


def imputation_summary(clean: DataFrame) -> DataFrame:
    """Readings without active power per meter, before and after gap repair.

    One pass over the clean table: a row lacked active power before repair if it
    still lacks it or was filled.
    """
    return clean.groupBy("meter_id").agg(
        (F.count_if(_ap().isNull()) + F.count_if(F.col("was_filled"))).alias("missing_before"),
        F.count_if(_ap().isNull()).alias("missing_after"),
    )


def violation_counts(clean: DataFrame) -> DataFrame:
    """Rows breaking each physical range rule per meter, zero counts included."""
    wide = clean.groupBy("meter_id").agg(*[F.count_if(F.col(flag)).alias(flag) for _, flag in VIOLATION_CHECKS])
    return _unpivot(wide, ["meter_id"], list(VIOLATION_CHECKS), "check", "rows")


def reconciliation_summary(clean: DataFrame) -> DataFrame:
    """Rows whose sub-meters exceed the total, as a count and a share of all rows."""
    return clean.groupBy("meter_id").agg(
        F.count_if(F.col("negative_unmetered")).alias("negative_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("negative_pct", F.lit(100.0) * ratio("negative_rows", "total_rows"))


def missing_value_profile(current: DataFrame) -> DataFrame:
    """Per meter and measure, readings with a missing value and their share."""
    wide = current.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES]
    )
    long = _unpivot(wide, ["meter_id", "_rows"], [(m, m) for m in MEASURES], "column", "missing_rows")
    return long.select(
        "meter_id", "column", "missing_rows", (F.lit(100.0) * ratio("missing_rows", "_rows")).alias("missing_pct")
    )


def daily_missing(current: DataFrame) -> DataFrame:
    """Readings without active power per meter and day, every day of the span present."""
    per_day = current.groupBy("meter_id", day_of("reading_ts").alias("day")).agg(
        F.count_if(_ap().isNull()).alias("missing")
    )
    return fill_calendar(per_day, ["meter_id"], "day", "day", {"missing": F.lit(0).cast("long")})


def worst_missing_days(daily: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` days with the most missing readings per meter; ties go to the earlier day."""
    w = Window.partitionBy("meter_id").orderBy(F.col("missing").desc(), F.col("day").asc())
    return (
        daily.where(F.col("missing") > 0)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("meter_id", "day", "missing", "rank")
    )


def month_completeness(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Days' worth of non-missing readings per meter and month, every month of the span present.

    ``days_of_data = readings * interval_seconds / 86400``: what counts is the
    amount of data, not the number of distinct dates.
    """
    return months_of_data(clean.groupBy("meter_id", "month").agg(F.count(ACTIVE_POWER).alias("readings")), meters)


def months_of_data(per_month: DataFrame, meters: DataFrame) -> DataFrame:
    """``month_completeness`` from the number of readings of each meter and month that has any."""
    filled = fill_calendar(per_month, ["meter_id"], "month", "month", {"readings": F.lit(0).cast("long")})
    intervals = meters.select("meter_id", "interval_seconds")
    return filled.join(intervals, "meter_id", "left").select(
        "meter_id",
        "month",
        "readings",
        (F.col("readings") * F.col("interval_seconds").cast("double") / F.lit(86400.0)).alias("days_of_data"),
    )


def latest_complete_month(completeness: DataFrame, min_days: float = COMPLETE_MONTH_DAYS) -> DataFrame:
    """The latest month with at least ``min_days`` days' worth of readings, per meter."""
    return (
        completeness.where(F.col("days_of_data") >= min_days)
        .groupBy("meter_id")
        .agg(F.max("month").alias("month"))
    )


def submeter_coverage(clean: DataFrame) -> DataFrame:
    """Share of total energy the sub-meters capture, and the unmetered complement.

    Each sum skips its own NULLs; both shares are NULL when the total is 0 or absent.
    """
    covered = F.lit(100.0) * ratio(F.sum("submeter_sum_wh"), F.sum("total_wh"))
    return clean.groupBy("meter_id").agg(covered.alias("covered_pct")).withColumn(
        "unmetered_pct", F.lit(100.0) - F.col("covered_pct")
    )


# The data-quality log: issue, the flags or measure it counts, and the decision taken.
QUALITY_DECISIONS = (
    ("missing readings", "interpolate gaps of at most 15 rows; leave longer gaps missing"),
    ("impossible values", "flag, do not drop"),
    ("sub-metering reconciliation", "flag, do not drop"),
)


def quality_log(clean: DataFrame) -> DataFrame:
    """Three log rows per meter with counts, shares and the decision taken.

    Missing readings are counted before repair; impossible values are rows with
    any range flag; reconciliation counts rows whose sub-meters exceed the total.
    """
    counts = clean.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.count_if(_ap().isNull()) + F.count_if(F.col("was_filled"))).alias("_missing"),
        F.count_if(F.col("voltage_violation") | F.col("negative_power") | F.col("negative_submeter")).alias("_impossible"),
        F.count_if(F.col("negative_unmetered")).alias("_reconciliation"),
    )
    entries = F.array(
        *[
            F.struct(F.lit(issue).alias("issue"), F.col(col).alias("affected_rows"), F.lit(decision).alias("decision"))
            for (issue, decision), col in zip(QUALITY_DECISIONS, ("_missing", "_impossible", "_reconciliation"))
        ]
    )
    return counts.select("meter_id", "_rows", F.inline(entries)).select(
        "meter_id",
        "issue",
        "affected_rows",
        (F.lit(100.0) * ratio("affected_rows", "_rows")).alias("affected_pct"),
        "decision",
    )


def meter_quality_scorecard(
    rollup: DataFrame, delivery_audit: DataFrame, completeness: DataFrame, min_days: float = COMPLETE_MONTH_DAYS
) -> DataFrame:
    """One scorecard row per meter: missing data, repairs, violations, reconciliation,
    corrections and complete months.

    Counts come from the hourly rollup of the clean readings
    (``consumption.hourly_rollup``), corrections from the delivery audit and
    complete months from month completeness; all are per-meter tables, so the
    joins are between small tables.
    """
    per_meter = rollup.groupBy("meter_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("missing") + F.sum("filled")).alias("missing_before"),
        F.sum("missing").alias("missing_after"),
        F.sum("violations").alias("violation_rows"),
        F.sum("negative_unmetered").alias("negative_unmetered_rows"),
    )
    complete = completeness.groupBy("meter_id").agg(
        F.count_if(F.col("days_of_data") >= min_days).alias("complete_months")
    )
    return (
        per_meter.join(delivery_audit.select("meter_id", "corrected_times"), "meter_id", "left")
        .join(complete, "meter_id", "left")
        .select(
            "meter_id",
            F.col("rows").cast("long").alias("rows"),
            F.col("missing_before").cast("long").alias("missing_before"),
            F.col("missing_after").cast("long").alias("missing_after"),
            F.col("violation_rows").cast("long").alias("violation_rows"),
            F.col("negative_unmetered_rows").cast("long").alias("negative_unmetered_rows"),
            F.coalesce("corrected_times", F.lit(0).cast("long")).alias("corrected_times"),
            F.coalesce("complete_months", F.lit(0).cast("long")).alias("complete_months"),
            (F.lit(100.0) * ratio("missing_before", "rows")).alias("missing_pct"),
        )
    )
