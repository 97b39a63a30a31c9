"""Incremental maintenance of the clean readings and the tables kept beside them.

New deliveries (late rows and corrections) change the clean values of more rows than
their own: interpolation neighbours and run lengths reach across gaps of any length.
What one day needs to know of all others is little, though: of each measure the nearest
values outside the day and how many rows away they are. The day table therefore keeps a
summary of every meter and day, its row count and the first and last value of each
measure. After new deliveries, the neighbours of every day are looked up in the
summaries as they were and as they are now. A day is cleaned again if it has new rows, or
if it begins or ends with a missing value whose neighbour changed; nothing else is read.

Three tables lie under one folder, each partitioned by month:

- ``current``: one current reading per meter and time, values as delivered; ``day_row`` numbers
  a day's readings and ``at_edge`` marks those that gap repair looks at, so that cleaning need not order the others;
- ``clean``: the clean readings;
- ``days``: per meter and day the summary, the energy and the number of readings.

Tables whose ``current`` lacks these two columns must be built anew before merging into them.

Only the months of changed days are read and rewritten. Merging the same deliveries
again changes nothing, so a job that was stopped anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.functions import day_of, month_key, nan_to_null, sum0
from wattlens.operators.calendar import fill_calendar
from wattlens.operators.gapfill import day_carries, day_summaries, mark_edges
from wattlens.operators.quality import months_of_data
from wattlens.operators.readings import CHUNK
from wattlens.plans.clean import by_day, clean_current, read_clean_table
from wattlens.schema import ACTIVE_POWER, CURRENT_COLUMNS, MEASURES, METER_READINGS
from wattlens.settings import MAX_GAP_ROWS
from wattlens.sources.sinks import open_table, reuse_point, rewrite_partitions, upsert_partitioned

_VALUE = T.StructType().add("i", T.LongType()).add("t", T.TimestampNTZType()).add("v", T.DoubleType())
CURRENT_TABLE = T.StructType(
    [
        *METER_READINGS.fields,
        T.StructField("day_row", T.LongType()),
        T.StructField("at_edge", T.BooleanType()),
        T.StructField("month", T.StringType()),
    ]
)
SUMMARY = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField(CHUNK, T.DateType()),
        T.StructField("_rows", T.LongType()),
        *[T.StructField(f"_{end}_{m}", _VALUE) for end in ("first", "last") for m in MEASURES],
    ]
)
DAY_TABLE = T.StructType(
    [
        *[T.StructField(f.name.lstrip("_"), f.dataType) for f in SUMMARY.fields],
        T.StructField("kwh", T.DoubleType()),
        T.StructField("readings", T.LongType()),
        T.StructField("month", T.StringType()),
    ]
)


def table_path(tables: str, name: str) -> str:
    """Where the table ``current``, ``clean`` or ``days`` lies under ``tables``."""
    return f"{tables.rstrip('/')}/{name}"


def _months(days: DataFrame) -> list[str]:
    """The months of some days: a short list, which lets scans skip all other months."""
    return sorted(row[0] for row in days.select(month_key(CHUNK)).distinct().collect())


def upsert_current(spark: SparkSession, tables: str, deliveries: DataFrame, months: list[str] | None = None) -> None:
    """Merge head-end deliveries into the ``current`` table; the latest delivery of a reading stands whole.

    ``months`` are those of the deliveries, where they are known.
    """
    rows = deliveries.select("meter_id", "reading_ts", *[nan_to_null(m).alias(m) for m in MEASURES], "received_at")

    def marked(merged: DataFrame, day: list[str]) -> DataFrame:
        edges = mark_edges(merged, MEASURES, F.col(ACTIVE_POWER).isNull(), day)
        return edges.withColumnsRenamed({"_i": "day_row", "_edge": "at_edge"})

    upsert_partitioned(
        spark,
        table_path(tables, "current"),
        rows.withColumn("month", month_key("reading_ts")),
        keys=("meter_id", "reading_ts"),
        partition_by=("month",),
        prefer="received_at",
        cluster_by=by_day(),
        complete=marked,
        touched=None if months is None else [(month,) for month in months],
    )


def _on_days(rows: DataFrame, days: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the given meters and days, or all others with ``left_anti``; ``rows`` has the month and the chunk column.

    The days of a meter's month are the bits of one number, so few rows are joined however many readings there are.
    """
    bit = F.expr(f"shiftleft(1, dayofmonth({CHUNK}))")
    months = days.groupBy(F.col("meter_id").alias("_meter"), month_key(CHUNK).alias("_month")).agg(F.bit_or(bit).alias("_days"))
    same = (F.col("meter_id") == F.col("_meter")) & (F.col("month") == F.col("_month"))
    return rows.join(months, same & (F.col("_days").bitwiseAND(bit) != 0), how)


def _current_days(spark: SparkSession, tables: str, days: DataFrame) -> DataFrame:
    """Current readings of the given meters and days, with the chunk column."""
    current = open_table(spark, table_path(tables, "current"), CURRENT_TABLE, ("month",))
    rows = current.where(F.col("month").isin(_months(days))).withColumn(CHUNK, day_of("reading_ts"))
    return _on_days(rows, days).select(CHUNK, *CURRENT_COLUMNS, "day_row", "at_edge")


def _edges(current: DataFrame) -> DataFrame:
    return current.where("at_edge").select(CHUNK, *CURRENT_COLUMNS, F.col("day_row").alias("_i"))


def _clean_days(spark: SparkSession, tables: str, days: DataFrame, meters: DataFrame) -> DataFrame:
    """Clean readings of the given days, which carry what they need to know of others."""
    current = _current_days(spark, tables, days)
    return clean_current(current.select(CHUNK, *CURRENT_COLUMNS), meters, carries=days, edges=_edges(current))


def _reach(m: str) -> list[Column]:
    """What the clean values of a day's missing ``m`` take from other days: nothing unless the day begins or ends with one.

    Values further away than gap repair looks are alike.
    """
    offset, first, last = F.col("_offset"), F.col(f"_first_{m}")["g"], F.col(f"_last_{m}")["g"]
    before, after = F.col(f"_cin_{m}"), F.col(f"_cout_{m}")
    rows_before = F.least(offset - F.coalesce(before["g"], F.lit(0)), F.lit(MAX_GAP_ROWS + 1))
    rows_after = F.least(F.coalesce(after["g"], F.col("_total") + 1) - offset - F.col("_rows"), F.lit(MAX_GAP_ROWS + 2))
    return [
        F.when(F.coalesce(first, offset + F.col("_rows") + 1) > offset + 1, F.struct(rows_before, before["t"], before["v"])),
        F.when(F.coalesce(last, offset) < offset + F.col("_rows"), F.struct(rows_after, after["t"], after["v"])),
    ]


def _with_reach(summaries: DataFrame) -> DataFrame:
    parts = [part for m in MEASURES for part in _reach(m)]
    return day_carries(summaries).withColumn("_reach", F.struct(*[part.alias(f"r{i}") for i, part in enumerate(parts)]))


def merge_deliveries(spark: SparkSession, tables: str, deliveries: DataFrame, meters: DataFrame) -> None:
    """Merge new head-end deliveries into the tables under ``tables``, creating them at first.

    Afterwards they hold what cleaning all deliveries at once gives.
    """
    deliveries = deliveries.where(F.col("meter_id").isNotNull() & F.col("reading_ts").isNotNull())
    touched = reuse_point(deliveries.select("meter_id", day_of("reading_ts").alias(CHUNK)).distinct(), "touched-days")
    upsert_current(spark, tables, deliveries, _months(touched))

    stored = open_table(spark, table_path(tables, "days"), DAY_TABLE, ("month",))
    stored = stored.join(touched.select("meter_id").distinct(), "meter_id", "left_semi")
    known = stored.select(*[F.col(f.name.lstrip("_")).alias(f.name) for f in SUMMARY.fields])
    fresh = day_summaries(_edges(_current_days(spark, tables, touched))).select(*SUMMARY.names)
    # Stored because the day table is replaced below, and read for both the lookup and the new day rows.
    summaries = reuse_point(known.join(touched, ["meter_id", CHUNK], "left_anti").unionByName(fresh), "day-summaries")

    earlier = _with_reach(known).select("meter_id", CHUNK, F.col("_reach").alias("_earlier"))
    marked = touched.withColumn("_touched", F.lit(True))
    now = _with_reach(summaries).join(earlier, ["meter_id", CHUNK], "left").join(marked, ["meter_id", CHUNK], "left")
    changed = reuse_point(now.where(F.col("_touched") | ~F.col("_reach").eqNullSafe(F.col("_earlier"))).drop("_reach", "_earlier"), "changed-days")

    schema = _clean_days(spark, tables, changed, meters).schema

    def cleaned(among: Column, stored: DataFrame | None) -> DataFrame:
        clean = _clean_days(spark, tables, changed.withColumn("month", month_key(CHUNK)).where(among).drop("month"), meters)
        if stored is None:
            return clean
        others = _on_days(stored.withColumn(CHUNK, day_of("reading_ts")), changed, "left_anti").drop(CHUNK)
        return clean.unionByName(others)

    # Readings lie by day already, so they are cleaned where they are read.
    path, months = table_path(tables, "clean"), _months(changed)
    rewrite_partitions(spark, path, schema, ("month",), [(m,) for m in months], cleaned, ("meter_id", "reading_ts"))
    # Summaries go last: until they are replaced, a repeated merge still sees which days change.
    clean = open_table(spark, path, schema, ("month",)).where(F.col("month").isin(months)).withColumn(CHUNK, day_of("reading_ts"))
    figures = _on_days(clean, changed).groupBy("meter_id", CHUNK).agg(
        (sum0("total_wh") / 1000.0).alias("kwh"), F.count(ACTIVE_POWER).alias("readings")
    )
    days = summaries.join(figures, ["meter_id", CHUNK]).withColumn("month", month_key(CHUNK)).toDF(*DAY_TABLE.names)
    # Stored, so that the clean readings are added up once.
    days = reuse_point(days, "changed-day-rows")
    upsert_partitioned(spark, table_path(tables, "days"), days, keys=("meter_id", CHUNK), partition_by=("month",))


def read_clean(spark: SparkSession, tables: str) -> DataFrame:
    """The maintained clean readings."""
    return read_clean_table(spark, table_path(tables, "clean"))


def read_daily_energy(spark: SparkSession, tables: str) -> DataFrame:
    """Energy per meter and day, days without rows between the first and the last one included."""
    days = spark.read.schema(DAY_TABLE).parquet(table_path(tables, "days"))
    return fill_calendar(days.select("meter_id", F.col(CHUNK).alias("day"), "kwh"), ["meter_id"], "day", "day", {"kwh": 0.0})


def read_month_completeness(spark: SparkSession, tables: str, meters: DataFrame) -> DataFrame:
    """Readings and days' worth of them per meter and month, months without rows included."""
    days = spark.read.schema(DAY_TABLE).parquet(table_path(tables, "days"))
    return months_of_data(days.groupBy("meter_id", "month").agg(F.sum("readings").alias("readings")), meters)
