"""Head-end feed operators: current readings, delivery audit, post-load checks."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import day_of, nan_to_null
from wattlens.schema import ACTIVE_POWER, CURRENT_COLUMNS, MEASURES

# Column that chunks a meter's series for all per-meter, time-ordered work.
CHUNK = "chunk_day"
# Never used (reading_ts is never NULL); makes the chunk column non-nullable.
_EPOCH_DAY = datetime.date(1970, 1, 1)


def spread(readings: DataFrame, *keys: str) -> DataFrame:
    """Distribute readings by ``keys`` over as many tasks as ``spark.sql.shuffle.partitions`` says.

    Left to itself, Spark joins shuffle partitions up to a compressed size. Times and
    meters compress so well that one task would then sort tens of millions of rows.
    """
    return readings.repartition(int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def current_readings(readings: DataFrame, keep_chunk: bool = False, prefer: Sequence[str] = ("received_at",)) -> DataFrame:
    """One current reading per ``(meter_id, reading_ts)``.

    The row with the latest ``received_at`` wins whole, even where it holds NULL
    in a measure an earlier delivery had; exact repeats collapse. NaN measures
    become NULL. ``prefer`` may name more columns that decide between deliveries.

    Rows are hash-distributed by ``(meter_id, day)`` before the de-duplication, so
    one busy meter spreads over as many tasks as it has days, and the gap repair
    that follows reuses this distribution and its order. With ``keep_chunk`` the
    day column stays on the output for that purpose.
    """
    # The key columns are never NULL in the feed; saying so lets Spark plan both
    # branches of the gap repair identically and reuse one shuffle.
    keyed = readings.where(F.col("meter_id").isNotNull() & F.col("reading_ts").isNotNull())
    chunked = keyed.withColumn(CHUNK, F.coalesce(day_of("reading_ts"), F.lit(_EPOCH_DAY)))
    # In this order, a time's last delivery is the one before another time.
    deliveries = Window.partitionBy("meter_id", CHUNK).orderBy("reading_ts", *prefer)
    ordered = spread(chunked, "meter_id", CHUNK).withColumn("_next", F.lead("reading_ts").over(deliveries))
    current = ordered.where(~F.col("_next").eqNullSafe(F.col("reading_ts"))).withColumns({m: nan_to_null(m) for m in MEASURES})
    cols = (CHUNK, *CURRENT_COLUMNS) if keep_chunk else CURRENT_COLUMNS
    return current.select(*cols)


def duplicate_audit(readings: DataFrame) -> DataFrame:
    """Per meter: stored rows, distinct times, exact repeats and corrected times.

    ``repeated_rows`` is stored rows minus distinct ``(reading_ts, received_at)``
    pairs; ``corrected_times`` counts times delivered at two or more distinct
    ``received_at``. Both levels of aggregation use one distribution by meter and time.
    """
    timed = spread(readings.select("meter_id", "reading_ts", "received_at"), "meter_id", "reading_ts")
    per_delivery = timed.groupBy("meter_id", "reading_ts", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    per_time = per_delivery.groupBy("meter_id", "reading_ts").agg(
        F.sum("copies").alias("stored"), F.count(F.lit(1)).alias("deliveries")
    )
    return per_time.groupBy("meter_id").agg(
        F.sum("stored").cast("long").alias("stored_rows"),
        F.count(F.lit(1)).alias("distinct_times"),
        (F.sum("stored") - F.sum("deliveries")).cast("long").alias("repeated_rows"),
        F.count_if(F.col("deliveries") >= 2).alias("corrected_times"),
    )


def sanity_check(readings: DataFrame) -> DataFrame:
    """Post-load checks over the stored rows as they are, in one pass.

    Row count, first and last reading time, and rows without active power
    (NULL or NaN). Repeats and corrections each count.
    """
    ap = F.col(ACTIVE_POWER)
    return readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("reading_ts").alias("first_ts"),
        F.max("reading_ts").alias("last_ts"),
        F.count_if(ap.isNull() | F.isnan(ap)).alias("missing_active_power"),
    )


def readings_preview(current: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest current readings of each meter.

    Spark plans this as a per-partition group limit before the window, so only
    ``n`` rows per meter and task cross the shuffle.
    """
    w = Window.partitionBy("meter_id").orderBy("reading_ts")
    return current.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
