"""End-to-end jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``meter_readings``, ``meters``, ``tariffs``, ``export_files``, ``export_lines``,
``report_requests``, ``dashboard_views`` as Parquet) and returns a lazy
DataFrame. Jobs that read the clean readings rebuild them from the head-end feed
in the same plan; ``build_clean_table`` stores them once for repeated analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.operators import consumption, dashboards, gapfill, quality, readings, reports, statistics, tariffs
from wattlens.plans.clean import clean_meter_readings as _clean_from
from wattlens.plans.clean import write_clean_table
from wattlens.schema import MEASURES
from wattlens.sources.exports import ingest_export_lines, load_log
from wattlens.sources.sinks import reuse_point, write_partitioned
from wattlens.sources.tables import read_table


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _clean(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> DataFrame:
    """Clean readings of all meters, or of those in ``wanted``; meters do not depend on each other."""
    feed = _read(spark, root, "meter_readings")
    if wanted is not None:
        feed = feed.join(wanted.select("meter_id").distinct(), "meter_id", "left_semi")
    return _clean_from(feed, _read(spark, root, "meters"))


def _current(spark: SparkSession, root: str, keep_chunk: bool = False) -> DataFrame:
    return readings.current_readings(_read(spark, root, "meter_readings"), keep_chunk=keep_chunk)


# --- feed and cleaning ---------------------------------------------------------


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per meter and time: latest delivery wins, NaN is NULL."""
    return _current(spark, root)


def clean_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """The clean readings table: gap-repaired, validated, with derived energy and month."""
    return _clean(spark, root)


def build_clean_table(spark: SparkSession, root: str, out: str) -> None:
    """Compute and store the clean readings table under ``out``, partitioned by month."""
    write_clean_table(_clean(spark, root), out)


def missing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every run of readings without active power per meter, its length and whether repair fills it."""
    return gapfill.missing_runs(_current(spark, root, keep_chunk=True))


def label_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every current reading with the number of its run of present or missing readings, and the length of missing ones."""
    return gapfill.label_runs(_current(spark, root, keep_chunk=True)).select("meter_id", "reading_ts", "gap_id", "gap_rows")


def time_weighted_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Each measure interpolated on its own within the first 15 rows of each missing run."""
    cur = _current(spark, root, keep_chunk=True)
    return gapfill.interpolate_time(cur).select("meter_id", "reading_ts", *MEASURES)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries and corrected readings per meter in the head-end feed."""
    return readings.duplicate_audit(_read(spark, root, "meter_readings"))


def sanity_check(spark: SparkSession, root: str) -> DataFrame:
    """Post-load checks per meter: row count, time span, readings without active power."""
    return readings.sanity_check(_read(spark, root, "meter_readings"))


def readings_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five current readings of each meter."""
    return readings.readings_preview(_current(spark, root))


# --- data quality ----------------------------------------------------------------


def imputation_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.imputation_summary(_clean(spark, root))


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.violation_counts(_clean(spark, root))


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconciliation_summary(_clean(spark, root))


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_value_profile(_current(spark, root))


def daily_missing_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.daily_missing(_current(spark, root))


def worst_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return quality.worst_missing_days(quality.daily_missing(_current(spark, root)))


def unmetered_describe(spark: SparkSession, root: str) -> DataFrame:
    return statistics.describe_exact(_clean(spark, root), "unmetered_wh")


def unmetered_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return statistics.approx_quartiles(_clean(spark, root), "unmetered_wh", rank_error=0.001)


def submeter_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.submeter_coverage(_clean(spark, root))


def quality_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_log(_clean(spark, root))


def month_completeness(spark: SparkSession, root: str) -> DataFrame:
    return quality.month_completeness(_clean(spark, root), _read(spark, root, "meters"))


def latest_complete_month(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_complete_month(quality.month_completeness(_clean(spark, root), _read(spark, root, "meters")))


def _rollup(spark: SparkSession, root: str, columns, wanted: DataFrame | None = None) -> DataFrame:
    """The hourly rollup of the clean readings with the given sums, stored once for several branches."""
    return reuse_point(consumption.hourly_rollup(_clean(spark, root, wanted), columns))


def meter_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    rollup = _rollup(spark, root, consumption.SCORECARD_SUMS)
    audit = readings.duplicate_audit(_read(spark, root, "meter_readings"))
    completeness = reports.completeness_from_rollup(rollup, _read(spark, root, "meters"))
    return quality.meter_quality_scorecard(rollup, audit, completeness)


# --- consumption ------------------------------------------------------------------


def hourly_load_curve(spark: SparkSession, root: str) -> DataFrame:
    return consumption.hourly_load_curve(_clean(spark, root))


def day_type_average(spark: SparkSession, root: str) -> DataFrame:
    return consumption.day_type_average(_clean(spark, root))


def load_curve_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    return consumption.load_curve_by_day_type(_clean(spark, root))


def monthly_energy(spark: SparkSession, root: str) -> DataFrame:
    return consumption.monthly_energy(_clean(spark, root))


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return consumption.daily_energy(_clean(spark, root))


def circuit_totals(spark: SparkSession, root: str) -> DataFrame:
    return consumption.circuit_totals(_clean(spark, root))


def circuit_shares(spark: SparkSession, root: str) -> DataFrame:
    return consumption.circuit_shares(_clean(spark, root))


def region_hourly_load_curve(spark: SparkSession, root: str) -> DataFrame:
    return consumption.region_hourly_load_curve(_clean(spark, root), _read(spark, root, "meters"))


def region_monthly_energy(spark: SparkSession, root: str) -> DataFrame:
    return consumption.region_monthly_energy(_clean(spark, root), _read(spark, root, "meters"))


# --- tariffs ----------------------------------------------------------------------


def peak_time_share(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.peak_time_share(_clean(spark, root))


def annual_bills(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.annual_bills(_clean(spark, root))


def circuit_peak_share(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.circuit_peak_share(_clean(spark, root))


def load_shift_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.load_shift_scenarios(tariffs.circuit_peak_share(_clean(spark, root)))


def savings_by_year(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.savings_by_year(tariffs.circuit_peak_share(_clean(spark, root)))


def shiftable_load_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.shiftable_load_by_circuit(_clean(spark, root))


def tou_after_load_shift(spark: SparkSession, root: str) -> DataFrame:
    rollup = _rollup(spark, root, consumption.BILL_SUMS)
    return tariffs.tou_after_load_shift(
        tariffs.annual_bills_from_rollup(rollup), tariffs.circuit_peak_share_from_rollup(rollup)
    )


def fleet_tariff_bills(spark: SparkSession, root: str) -> DataFrame:
    return tariffs.fleet_tariff_bills(_clean(spark, root), _read(spark, root, "meters"), _read(spark, root, "tariffs"))


def fleet_tou_savings_top(spark: SparkSession, root: str) -> DataFrame:
    energy = tariffs.fleet_tariff_energy(_clean(spark, root), _read(spark, root, "meters"), _read(spark, root, "tariffs"))
    return tariffs.fleet_tou_savings_top(energy)


def tariff_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Every meter's bills under every tariff, to find the contract worth switching to."""
    return tariffs.tariff_comparison(_clean(spark, root), _read(spark, root, "meters"), _read(spark, root, "tariffs"))


def revenue_statement(spark: SparkSession, root: str) -> DataFrame:
    """The fleet's energy and bills per year, region and tariff, with subtotals and a grand total."""
    return tariffs.revenue_statement(fleet_tariff_bills(spark, root), consumption.meter_regions(_read(spark, root, "meters")))


def daily_band_energy(spark: SparkSession, root: str) -> DataFrame:
    """Per meter and day with rows, energy in the standard peak (06-22) and off-peak bands, unrounded."""
    return tariffs.daily_band_energy(_clean(spark, root))


def meter_peak_day(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, the day with the most energy over the whole period; the earliest day wins a tie."""
    return tariffs.peak_day(consumption.daily_energy(_clean(spark, root)), ["meter_id"])


# --- monthly reports ---------------------------------------------------------------


def _report_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    requests = _read(spark, root, "report_requests")
    rollup = _rollup(spark, root, consumption.REPORT_SUMS, requests)
    latest = reports.latest_complete_from_rollup(rollup, _read(spark, root, "meters"))
    resolved = reports.resolve_requests(requests, latest)
    return rollup, resolved


def _report_daily(spark: SparkSession, root: str) -> DataFrame:
    rollup, resolved = _report_inputs(spark, root)
    return reports.daily_breakdown(rollup, resolved)


def daily_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return _report_daily(spark, root).select("request_id", "meter_id", "day", "total_kwh", "peak_kwh", "offpeak_kwh")


def daily_cost(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_cost(_report_daily(spark, root)).select("request_id", "day", "cost_eur")


def daily_with_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_with_totals(_report_daily(spark, root))


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_report_daily(spark, root))


def monthly_report_hourly(spark: SparkSession, root: str) -> DataFrame:
    rollup, resolved = _report_inputs(spark, root)
    return reports.report_hourly(rollup, resolved)


def fleet_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report summary of every meter's latest complete month at the default rates."""
    rollup = _rollup(spark, root, consumption.REPORT_SUMS)
    latest = reports.latest_complete_from_rollup(rollup, _read(spark, root, "meters"))
    implicit = latest.select(
        F.col("meter_id").alias("request_id"), "meter_id", F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("double").alias("peak_rate"), F.lit(None).cast("double").alias("offpeak_rate"),
    )
    resolved = reports.resolve_requests(implicit, latest)
    daily = reports.daily_breakdown(rollup, resolved)
    return reports.monthly_summary(daily, keys=("meter_id",))


def _write_by_month(spark: SparkSession, tables: dict[str, DataFrame], out: str, key: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write tables with a ``month`` column under ``out``, and return them as stored."""
    stored = {}
    for name, df in tables.items():
        path = f"{out.rstrip('/')}/{name}"
        write_partitioned(df, path, partition_by=("month",), cluster_by=("month", key), fmt=fmt)
        stored[name] = spark.read.schema(df.schema).option("header", True).format(fmt).load(path).select(*df.columns)
    return stored


def write_monthly_reports(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Store the summary, daily and hourly tables of every report request under ``out``, and return them.

    Each table is partitioned by month and written with dynamic partition
    overwrite, so re-running a month replaces just that month. Requests that
    resolve to nothing write nothing.
    """
    rollup, resolved = _report_inputs(spark, root)
    daily = reports.daily_breakdown(rollup, resolved)
    hourly = reports.report_hourly(rollup, resolved).join(resolved.select("request_id", "month"), "request_id")
    tables = {
        "summary": reports.monthly_summary(daily),
        "daily": reports.daily_with_totals(daily).join(resolved.select("request_id", "month"), "request_id"),
        "hourly": hourly,
    }
    return _write_by_month(spark, tables, out, "request_id", fmt)


def write_fleet_reports(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Store the summary, daily and hourly tables of every meter's latest complete month, and return them."""
    rollup = _rollup(spark, root, consumption.REPORT_SUMS)
    latest = reports.latest_complete_from_rollup(rollup, _read(spark, root, "meters"))
    implicit = latest.select(
        F.col("meter_id").alias("request_id"), "meter_id", F.lit(None).cast("string").alias("month"),
        F.lit(None).cast("double").alias("peak_rate"), F.lit(None).cast("double").alias("offpeak_rate"),
    )
    resolved = reports.resolve_requests(implicit, latest)
    daily = reports.daily_breakdown(rollup, resolved)
    months = resolved.select("request_id", "month")
    tables = {
        "summary": reports.monthly_summary(daily, keys=("meter_id",)),
        "daily": reports.daily_with_totals(daily).join(months, "request_id").withColumnRenamed("request_id", "meter_id"),
        "hourly": reports.report_hourly(rollup, resolved).join(months, "request_id").withColumnRenamed("request_id", "meter_id"),
    }
    return _write_by_month(spark, tables, out, "meter_id")


def write_quality_log(spark: SparkSession, root: str, out: str) -> None:
    """Store the data-quality log as a Parquet table."""
    quality.quality_log(_clean(spark, root)).write.mode("overwrite").parquet(out)


def write_annual_bills(spark: SparkSession, root: str, out: str) -> None:
    """Store the annual bill table as a Parquet table."""
    tariffs.annual_bills(_clean(spark, root)).write.mode("overwrite").parquet(out)


def write_export_ingest(spark: SparkSession, root: str, readings_out: str, quarantine_out: str) -> None:
    """Replace the typed readings table and the quarantine table from the stored export lines."""
    readings_, rejected = ingest_export_lines(_read(spark, root, "export_lines"), _read(spark, root, "export_files"))
    readings_.write.mode("overwrite").parquet(readings_out)
    rejected.write.mode("overwrite").parquet(quarantine_out)


# --- dashboards --------------------------------------------------------------------


def _selection(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    views = _read(spark, root, "dashboard_views")
    rollup = _rollup(spark, root, consumption.DASHBOARD_SUMS, views)
    return dashboards.select_views(rollup, views), views


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    selection, views = _selection(spark, root)
    return dashboards.dashboard_kpis(selection, views)


def dashboard_daily_energy(spark: SparkSession, root: str) -> DataFrame:
    selection, _ = _selection(spark, root)
    return dashboards.dashboard_daily_energy(selection)


def dashboard_load_curve(spark: SparkSession, root: str) -> DataFrame:
    selection, _ = _selection(spark, root)
    return dashboards.dashboard_load_curve(selection)


def dashboard_circuit_shares(spark: SparkSession, root: str) -> DataFrame:
    selection, views = _selection(spark, root)
    return dashboards.dashboard_circuit_shares(selection, views)


def dashboard_day_type_curve(spark: SparkSession, root: str) -> DataFrame:
    selection, _ = _selection(spark, root)
    return dashboards.dashboard_day_type_curve(selection)


# --- raw exports --------------------------------------------------------------------


def ingest_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings parsed from the stored raw export lines."""
    readings_, _ = ingest_export_lines(_read(spark, root, "export_lines"), _read(spark, root, "export_files"))
    return readings_


def ingest_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines the ingest rejects, with the reason, for quarantine."""
    _, rejected = ingest_export_lines(_read(spark, root, "export_lines"), _read(spark, root, "export_files"))
    return rejected


def export_load_log(spark: SparkSession, root: str) -> DataFrame:
    """What each export file brought when it was loaded."""
    return load_log(_read(spark, root, "export_lines"), _read(spark, root, "export_files"))
