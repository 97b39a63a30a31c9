"""Jobs that store tables and answer from them, so that the feed is cleaned once.

Each stores its tables under ``folder`` and returns its result from there. Without
``folder`` they go to the place that ``wattlens.sources.sinks.table_folder`` names, which is
the same in every run, so a rerun replaces them. Each job has a place of its own: no job
replaces a table while another reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlens.functions import day_of, day_type, sum0
from wattlens.operators import consumption, dashboards, forecast, segments
from wattlens.operators import load_duration as duration
from wattlens.operators.readings import spread
from wattlens.plans import jobs
from wattlens.plans.clean import clean_meter_readings, read_clean_table, write_clean_table
from wattlens.schema import ACTIVE_POWER, MEASURES
from wattlens.sources.exports import ingest_export_lines, parse_lines, split_parsed, with_meter
from wattlens.sources.sinks import reuse_point, table_folder
from wattlens.sources.tables import read_table

FEED_KEY = ["meter_id", "reading_ts", "received_at"]
#: Share of a day that must have readings, and the score from which a day stands out.
FULL_DAY_SECONDS, OUTLIER_SCORE = 77_760, 3.5


def _melt(df: DataFrame, keys: list[Column], values: list[str]) -> DataFrame:
    """One row per value column, as ``measure`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])
    return df.select(*keys, F.inline(pairs))


def _keep(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and read it from there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the clean readings by month."""
    path = folder or table_folder(spark, root, "clean")
    jobs.build_clean_table(spark, root, path)
    return read_clean_table(spark, path)


def clean_table_reader(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the clean readings by month, then run load curve, day types, months and circuits on them.

    To run the analyses again without cleaning the feed, give the stored table to ``analyses``.
    """
    return analyses(clean_table(spark, root, folder or table_folder(spark, root, "clean-analyses")))


def annual_bills(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the annual bills of every meter."""
    return _keep(jobs.annual_bills(spark, root), folder or table_folder(spark, root, "annual-bills"))


def quality_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the data-quality log of every meter."""
    return _keep(jobs.quality_log(spark, root), folder or table_folder(spark, root, "quality-log"))


def export_load_log(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store what each export file brought when it was loaded."""
    return _keep(jobs.export_load_log(spark, root), folder or table_folder(spark, root, "export-load-log"))


def ingest_raw_exports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the readings of raw exports, and beside them the lines that do not parse."""
    path = folder or table_folder(spark, root, "exports")
    _keep(jobs.ingest_rejected_lines(spark, root), f"{path}/quarantine")
    return _keep(jobs.ingest_raw_exports(spark, root), f"{path}/readings")


def monthly_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store summary, daily and hourly tables of every report request under their month; returns the summary."""
    return jobs.write_monthly_reports(spark, root, folder or table_folder(spark, root, "reports"))["summary"]


def fleet_monthly_summary(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the same tables for every meter's latest complete month; returns the summary."""
    return jobs.write_fleet_reports(spark, root, folder or table_folder(spark, root, "fleet-reports"))["summary"]


def analyses(clean: DataFrame) -> DataFrame:
    """The four standing analyses of clean readings in one table: meter, analysis, bucket, value."""
    parts = [
        ("hourly_load_curve", consumption.hourly_load_curve(clean), F.format_string("%02d", "hour"), "avg_active_kw"),
        ("day_type_average", consumption.day_type_average(clean), F.col("day_type"), "avg_active_kw"),
        ("monthly_energy", consumption.monthly_energy(clean), F.col("month"), "total_kwh"),
    ]
    rows = [
        df.select("meter_id", F.lit(name).alias("analysis"), bucket.alias("bucket"), F.col(value).alias("value"))
        for name, df, bucket, value in parts
    ]
    totals = consumption.circuit_totals(clean)
    circuits = _melt(totals, [F.col("meter_id"), F.lit("circuit_totals").alias("analysis")], totals.columns[1:])
    rows.append(circuits.withColumn("measure", F.regexp_replace("measure", "_kwh$", "")).withColumnRenamed("measure", "bucket"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the five dashboard datasets of all saved views from one selection, and list their values.

    Only meters with a view are cleaned.
    """
    views = read_table(spark, root, "dashboard_views")
    feed = read_table(spark, root, "meter_readings").join(views.select("meter_id").distinct(), "meter_id", "left_semi")
    clean = clean_meter_readings(feed, read_table(spark, root, "meters"))
    rollup = consumption.hourly_rollup(clean, consumption.DASHBOARD_SUMS)
    selection = reuse_point(dashboards.select_views(rollup, views), "dashboard-selection")
    hour, none = F.format_string("%02d", "hour"), F.lit(None).cast("string")
    datasets = {
        "kpis": (dashboards.dashboard_kpis(selection, views), none),
        "daily_energy": (dashboards.dashboard_daily_energy(selection), F.col("day").cast("string")),
        "load_curve": (dashboards.dashboard_load_curve(selection), hour),
        "circuit_shares": (dashboards.dashboard_circuit_shares(selection, views), F.col("circuit")),
        "day_type_curve": (dashboards.dashboard_day_type_curve(selection), hour),
    }
    out = None
    for name, (df, item) in datasets.items():
        table = reuse_point(df, f"dashboard-{name}")
        values = [c for c in df.columns if c not in ("view_id", "day", "hour", "circuit", "peak_day")]
        if name == "kpis":
            table = table.withColumn("_day", F.col("peak_day").cast("string"))
        rows = _melt(table, [F.col("view_id"), F.lit(name).alias("dataset"), item.alias("item"), *([F.col("_day")] if name == "kpis" else [])], values)
        if name == "kpis":
            rows = rows.withColumn("item", F.when(F.col("measure") == "peak_day_kwh", F.col("_day"))).drop("_day")
        out = rows if out is None else out.unionByName(rows)
    return out


def export_deliveries(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Ingested export readings in the form of head-end deliveries, received when their file was.

    Repeated lines count once; of rows that differ only in measures the last line of the last file stands.
    """
    dated = readings.join(files.select("file_id", "received_at"), "file_id")
    last = F.max_by(F.struct(*MEASURES), F.struct("file_id", "line_no")).alias("_row")
    return dated.groupBy(*FEED_KEY).agg(last).select("meter_id", "reading_ts", "_row.*", "received_at")


def export_to_readings_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the deliveries that raw exports hold, once each, and return them."""
    files = read_table(spark, root, "export_files")
    readings, _ = ingest_export_lines(read_table(spark, root, "export_lines"), files)
    return _keep(export_deliveries(readings, files), folder or table_folder(spark, root, "export-deliveries"))


def clean_fleet_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean head-end deliveries and raw exports together into one table by month.

    Export lines that do not parse are stored beside it. A delivery that both
    sources hold counts as the head-end sent it.
    """
    files = read_table(spark, root, "export_files")
    # Each line is parsed once; only rejected ones are needed as they came.
    parsed = parse_lines(with_meter(read_table(spark, root, "export_lines"), files))
    as_sent = F.when(F.col("_status") == "rejected", F.col("line"))
    readings, rejected = split_parsed(reuse_point(parsed.withColumn("line", as_sent), "parsed-lines"))
    place = folder or table_folder(spark, root, "clean-fleet")
    _keep(rejected, f"{place}/quarantine")
    feed = read_table(spark, root, "meter_readings").withColumn("from_head_end", F.lit(True))
    both = feed.unionByName(export_deliveries(readings, files).withColumn("from_head_end", F.lit(False)))
    path = f"{place}/readings"
    clean = clean_meter_readings(both, read_table(spark, root, "meters"), prefer=("received_at", "from_head_end"))
    write_clean_table(clean, path)
    return read_clean_table(spark, path)


def load_duration(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store a sketch of every meter's month, and answer months, years and whole series from the sketches."""
    clean = clean_meter_readings(read_table(spark, root, "meter_readings"), read_table(spark, root, "meters"))
    return duration.load_duration(_keep(duration.monthly_sketches(clean), folder or table_folder(spark, root, "load-sketches")))


def region_peak_demand(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Peak hours of every region and month over the readings of the whole fleet, exports included."""
    fleet = clean_fleet_readings(spark, root, folder or table_folder(spark, root, "fleet-demand"))
    return consumption.region_peak_demand(fleet, read_table(spark, root, "meters"))


def next_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily energy of every meter in the week after its last reading."""
    meters = read_table(spark, root, "meters")
    return forecast.next_week_forecast(clean_meter_readings(read_table(spark, root, "meter_readings"), meters), meters)


def load_profile_segments(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Group all meters into four daily load shapes; the mean shapes are stored as ``segment``, ``hour``, ``share``."""
    clean = clean_meter_readings(read_table(spark, root, "meter_readings"), read_table(spark, root, "meters"))
    found, centres = segments.segment_meters(reuse_point(segments.load_shapes(clean), "load-shapes"))
    rows = [(i + 1, hour, float(share)) for i, centre in enumerate(centres) for hour, share in enumerate(centre)]
    _keep(spark.createDataFrame(rows, "segment int, hour int, share double"), folder or table_folder(spark, root, "segment-profiles"))
    return found


def absent_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per meter, the stretches of due readings for which no row was delivered."""
    return find_absent(read_table(spark, root, "meter_readings"), read_table(spark, root, "meters"))


def find_absent(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """``meter_id``, ``first_absent``, ``last_absent`` and ``readings`` of each run of due times without a row.

    Readings are due at every multiple of the meter's interval. Neighbours are found
    within each day; a run that crosses days lies between two days' outer readings,
    so no meter's series is ordered in one task.
    """
    step = F.col("interval_seconds").cast("long")
    clock = F.hour("reading_ts") * 3600 + F.minute("reading_ts") * 60 + F.second("reading_ts")
    seconds = F.datediff(day_of("reading_ts"), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + clock
    due = (
        readings.select("meter_id", "reading_ts")
        .join(meters.where("interval_seconds >= 1").select("meter_id", "interval_seconds"), "meter_id")
        .select("meter_id", step.alias("step"), (seconds - F.pmod(seconds, step)).alias("due"))
        .withColumn("day", F.floor(F.col("due") / 86400))
    )
    due = spread(due, "meter_id", "day")
    within = Window.partitionBy("meter_id", "day").orderBy("due")
    inner = due.select("meter_id", "step", "due", F.lead("due").over(within).alias("next"))
    days = due.groupBy("meter_id", "day").agg(F.min("due").alias("low"), F.max("due").alias("due"), F.first("step").alias("step"))
    across = Window.partitionBy("meter_id").orderBy("day")
    outer = days.select("meter_id", "step", "due", F.lead("low").over(across).alias("next"))

    def moment(second: Column) -> Column:
        parts = [F.floor(second / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(second, F.lit(86400)).cast("decimal(18,6)")]
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(*parts)

    gaps = inner.unionByName(outer).where("next - due > step")
    return gaps.select(
        "meter_id",
        moment(F.col("due") + F.col("step")).alias("first_absent"),
        moment(F.col("next") - F.col("step")).alias("last_absent"),
        ((F.col("next") - F.col("due")) / F.col("step") - 1).cast("long").alias("readings"),
    )


def meter_daily_profile_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Days whose energy is far from the meter's own weekday or weekend norm."""
    meters = read_table(spark, root, "meters")
    return daily_outliers(clean_meter_readings(read_table(spark, root, "meter_readings"), meters), meters)


def daily_outliers(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Days with a robust score above ``OUTLIER_SCORE``, by the median and the median deviation of like days."""
    days = clean.groupBy("meter_id", day_of("reading_ts").alias("day")).agg(
        (sum0("total_wh") / 1000.0).alias("kwh"), F.count(ACTIVE_POWER).alias("n")
    )
    full = days.join(meters.select("meter_id", "interval_seconds"), "meter_id").where(
        F.col("n") * F.col("interval_seconds") >= FULL_DAY_SECONDS
    )
    alike = Window.partitionBy("meter_id", "day_type")
    normal = full.withColumn("day_type", day_type("day")).withColumn("norm_kwh", F.median("kwh").over(alike))
    away = F.col("kwh") - F.col("norm_kwh")
    spread = normal.withColumn("spread", F.median(F.abs(away)).over(alike))
    score = F.when(F.col("spread") >= 1e-6, F.lit(0.6745) * away / F.col("spread"))
    scored = spread.withColumn("score", score)
    far = F.when(F.col("score").isNull(), F.abs(away) > 1e-6).otherwise(F.abs("score") > OUTLIER_SCORE)
    return scored.where(far).select("meter_id", "day", "day_type", "kwh", "norm_kwh", "score")
