"""Table schemas and column names."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measures of a reading, in export-file order.
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
ACTIVE_POWER = "global_active_power"

# Sub-metered circuits: (name, column).
CIRCUITS = (
    ("kitchen", "sub_metering_1"),
    ("laundry", "sub_metering_2"),
    ("water_heater_ac", "sub_metering_3"),
)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


_MEASURE_FIELDS = tuple((m, T.DoubleType()) for m in MEASURES)

METER_READINGS = _fields(
    ("meter_id", T.LongType()),
    ("reading_ts", T.TimestampNTZType()),
    *_MEASURE_FIELDS,
    ("received_at", T.TimestampNTZType()),
)

METERS = _fields(
    ("meter_id", T.LongType()),
    ("site_code", T.StringType()),
    ("meter_kind", T.StringType()),
    ("interval_seconds", T.IntegerType()),
    ("tariff_code", T.StringType()),
    ("region", T.StringType()),
    ("installed_on", T.DateType()),
    ("notes", T.StringType()),
)

TARIFFS = _fields(
    ("tariff_code", T.StringType()),
    ("peak_rate", T.DoubleType()),
    ("offpeak_rate", T.DoubleType()),
    ("flat_rate", T.DoubleType()),
    ("peak_start_hour", T.IntegerType()),
    ("peak_end_hour", T.IntegerType()),
    ("currency", T.StringType()),
    ("label", T.StringType()),
)

EXPORT_FILES = _fields(
    ("file_id", T.LongType()),
    ("meter_id", T.LongType()),
    ("file_name", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)

EXPORT_LINES = _fields(
    ("file_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

REPORT_REQUESTS = _fields(
    ("request_id", T.LongType()),
    ("meter_id", T.LongType()),
    ("month", T.StringType()),
    ("peak_rate", T.DoubleType()),
    ("offpeak_rate", T.DoubleType()),
    ("requested_at", T.TimestampNTZType()),
)

DASHBOARD_VIEWS = _fields(
    ("view_id", T.LongType()),
    ("meter_id", T.LongType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("peak_rate", T.DoubleType()),
    ("offpeak_rate", T.DoubleType()),
    ("peak_start_hour", T.IntegerType()),
    ("peak_end_hour", T.IntegerType()),
)

TABLES = {
    "meter_readings": METER_READINGS,
    "meters": METERS,
    "tariffs": TARIFFS,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "report_requests": REPORT_REQUESTS,
    "dashboard_views": DASHBOARD_VIEWS,
}

# Columns of the current (de-duplicated) readings.
CURRENT_COLUMNS = ("meter_id", "reading_ts", *MEASURES, "received_at")

# Columns of the clean readings table, in stored order.
CLEAN_COLUMNS = (
    "meter_id",
    "reading_ts",
    *MEASURES,
    "total_wh",
    "submeter_sum_wh",
    "unmetered_wh",
    "voltage_violation",
    "negative_power",
    "negative_submeter",
    "negative_unmetered",
    "was_filled",
    "month",
)

# Columns of typed readings parsed from export files.
EXPORT_READING_COLUMNS = ("file_id", "line_no", "meter_id", "reading_ts", *MEASURES)
