"""Calendar buckets with every bucket present between a key's first and last one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import month_key


def fill_calendar(
    agg: DataFrame,
    keys: Sequence[str],
    bucket: str,
    step: str,
    defaults: Mapping[str, Column | float | int],
) -> DataFrame:
    """Add the empty buckets between each key's first and last bucket.

    ``agg`` has one row per key and non-empty bucket. ``step`` is ``"day"`` (a
    ``DATE`` bucket), ``"month"`` (a ``yyyy-MM`` string) or ``"year"`` (an
    integer). Missing buckets get ``defaults``. The generated calendar has one row
    per key and bucket, so its size follows the span of the series, not the
    number of readings.
    """
    # Each row also stands for the empty buckets up to its successor, so the input is read once.
    successor = Window.partitionBy(*keys).orderBy(bucket)
    here, after = F.col(bucket), F.lead(bucket).over(successor)
    label = F.col("_bucket")
    if step == "day":
        series = F.sequence(here, F.coalesce(F.date_sub(after, 1), here), F.expr("INTERVAL 1 DAY"))
    elif step == "month":
        here, after = (F.to_date(F.concat(month, F.lit("-01"))) for month in (here, after))
        series = F.sequence(here, F.coalesce(F.add_months(after, -1), here), F.expr("INTERVAL 1 MONTH"))
        label = month_key(label)
    elif step == "year":
        series = F.sequence(here, F.coalesce(after - 1, here))
    else:
        raise ValueError(f"unknown calendar step {step!r}")
    spread = agg.withColumn("_series", series).select("*", F.posexplode("_series").alias("_place", "_bucket"))
    fills = {c: v if isinstance(v, Column) else F.lit(v) for c, v in defaults.items()}
    own = F.col("_place") == 0
    values = {c: F.coalesce(F.when(own, F.col(c)), fills[c]) if c in fills else F.when(own, F.col(c)) for c in agg.columns}
    values |= {c: F.col(c) for c in keys} | {bucket: label}
    return spread.select(*[values[c].alias(c) for c in agg.columns])


def filter_date_range(df: DataFrame, start, end, ts: str = "reading_ts") -> DataFrame:
    """Rows whose day lies in ``start..end``, both included, as a half-open time range.

    A range on the timestamp itself (rather than a function of it) reaches the
    Parquet scan as a pushed filter.
    """
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))


def filter_period(df: DataFrame, first: str, last: str | None = None, ts: str = "reading_ts") -> DataFrame:
    """Rows in a year (``"2008"``), a month (``"2008-03"``) or an inclusive span of either.

    ``filter_period(df, "2007", "2009")`` keeps 2007 through 2009.
    """
    def bounds(text: str):
        parts = [int(p) for p in text.split("-")]
        if len(parts) == 1:
            return (parts[0], 1), (parts[0] + 1, 1)
        y, m = parts
        return (y, m), ((y + 1, 1) if m == 12 else (y, m + 1))

    (y0, m0), _ = bounds(first)
    _, (y1, m1) = bounds(last or first)
    lo = F.make_timestamp_ntz(F.lit(y0), F.lit(m0), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(y1), F.lit(m1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.where((F.col(ts) >= lo) & (F.col(ts) < hi))
