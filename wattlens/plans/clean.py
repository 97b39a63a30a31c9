"""The clean readings table: de-duplicate, repair short gaps, validate, derive energy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlens.functions import day_of, month_key
from wattlens.operators.energy import derive_energy, flag_negative_unmetered, flag_violations
from wattlens.operators.gapfill import fill_short_gaps
from wattlens.operators.readings import CHUNK, current_readings
from wattlens.schema import CLEAN_COLUMNS
from wattlens.settings import MAX_GAP_ROWS
from wattlens.sources.sinks import write_partitioned


def meter_intervals(meters: DataFrame) -> DataFrame:
    """``(meter_id, interval_seconds)`` of the registry."""
    return meters.select("meter_id", "interval_seconds")


def clean_current(
    current: DataFrame,
    meters: DataFrame,
    max_gap: int = MAX_GAP_ROWS,
    keep_chunk: bool = False,
    carries: DataFrame | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Clean rows from current readings that carry the chunk column.

    Gap repair runs first, then validation and the derived energy, so repaired
    values are validated and priced like measured ones. One row per input row.
    With ``carries`` (see ``attach_neighbours``, also for ``edges``) only some days of a series are given.
    """
    filled = fill_short_gaps(current, max_gap=max_gap, carries=carries, edges=edges)
    with_interval = filled.join(meter_intervals(meters), "meter_id", "left")
    clean = flag_negative_unmetered(flag_violations(derive_energy(with_interval)))
    clean = clean.withColumn("month", month_key("reading_ts"))
    cols = (*CLEAN_COLUMNS, CHUNK) if keep_chunk else CLEAN_COLUMNS
    return clean.select(*cols)


def clean_meter_readings(
    readings: DataFrame, meters: DataFrame, max_gap: int = MAX_GAP_ROWS, prefer: Sequence[str] = ("received_at",)
) -> DataFrame:
    """The clean readings table from the raw head-end feed.

    Repeated deliveries and corrections resolve to one current reading per meter
    and time; short gaps are repaired; voltage, power, sub-meter and
    reconciliation flags are kept as columns; ``total_wh``, ``submeter_sum_wh``,
    ``unmetered_wh`` and the ``month`` partition key are added. No row is dropped.
    ``prefer`` as in ``current_readings``.
    """
    return clean_current(current_readings(readings, keep_chunk=True, prefer=prefer), meters, max_gap)


def by_day() -> tuple[str | Column, ...]:
    """How stored readings are distributed over writing tasks; a busy meter's month is too much for one."""
    return "month", "meter_id", day_of("reading_ts")


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Store the clean table partitioned by month, files sorted by meter and time.

    Replaces the whole table, months without rows and unfinished updates included, so
    a rerun after a stop leaves nothing of the first try and rows are stored once.
    """
    write_partitioned(
        clean.select(*CLEAN_COLUMNS),
        path,
        partition_by=("month",),
        cluster_by=by_day(),
        sort_within=("meter_id", "reading_ts"),
        whole=True,
    )


def read_clean_table(spark, path: str) -> DataFrame:
    """Scan a stored clean table; filters on ``month`` prune partitions."""
    df = spark.read.parquet(path)
    return df.select(*CLEAN_COLUMNS).withColumn("reading_ts", F.col("reading_ts").cast("timestamp_ntz"))
