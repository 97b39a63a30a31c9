"""Scalar and aggregate column expressions.

Readings carry wall-clock ``TIMESTAMP_NTZ`` values. Every calendar helper here
works on that value directly (``hour``, ``to_date``, interval arithmetic), so no
result depends on the session time zone.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimals, halves to even, on the binary value.

    ``rint`` rounds the scaled double half-to-even, which is what NumPy's
    ``round`` does; Spark's ``round`` and ``bround`` work on the shortest decimal
    string instead and can differ on values just below a tie.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def sum0(c: ColumnOrName) -> Column:
    """Sum of the non-null values, 0.0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so comparisons treat it as missing."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, exact to the microsecond."""
    return (_col(later) - _col(earlier)).cast("decimal(24,6)").cast("double")


def hour_of(ts: ColumnOrName) -> Column:
    """Hour of day, 0 to 23, of a wall-clock timestamp."""
    return F.hour(_col(ts)).cast("int")


def day_of(ts: ColumnOrName) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def month_key(ts_or_date: ColumnOrName) -> Column:
    """Calendar month as ``yyyy-MM``."""
    c = _col(ts_or_date)
    year, month = F.year(c), F.month(c)
    # Formatting by pattern takes longer than all else that is computed for a reading.
    usual = F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    return F.when(year.between(1000, 9999), usual).otherwise(F.format_string("%04d-%02d", year, month))


def year_of(ts: ColumnOrName) -> Column:
    return F.year(_col(ts)).cast("int")


def is_weekend(ts_or_date: ColumnOrName) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(ts_or_date)).isin(1, 7)


def day_type(ts_or_date: ColumnOrName) -> Column:
    """``'weekend'`` for Saturday and Sunday, ``'weekday'`` otherwise."""
    return F.when(is_weekend(ts_or_date), F.lit("weekend")).otherwise(F.lit("weekday"))


def in_band(hour: ColumnOrName, start: ColumnOrName | int, end: ColumnOrName | int) -> Column:
    """``start <= hour < end``; the band never wraps, so ``start >= end`` is empty."""
    h = _col(hour)
    s = start if isinstance(start, Column) else (F.col(start) if isinstance(start, str) else F.lit(start))
    e = end if isinstance(end, Column) else (F.col(end) if isinstance(end, str) else F.lit(end))
    return (h >= s) & (h < e)


def normalize_tariff_code(c: ColumnOrName) -> Column:
    """Contracted tariff code, trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


@pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def normalize_region(c: ColumnOrName) -> Column:
    """Region key: trimmed, Unicode NFC and lower-cased; NULL stays NULL.

    Spark SQL has no Unicode normalisation function, so NFC runs as an
    Arrow-batched pandas UDF. It is only ever applied to the meter registry, a
    dimension table, never to readings.
    """
    return F.lower(_nfc(F.trim(_col(c))))
