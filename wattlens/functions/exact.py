"""Order-independent sums and half-even rounding in fixed point.

A floating-point sum depends on the order of its terms, so a total that is
exactly a rounding halfway point (common with decimal meter data) can land on
either side of it. Values are scaled to integer units (microkilowatt-seconds,
nano-kilowatts) and summed as integers, which is exact and order-independent;
the rounded result is then an exact half-to-even division.

Usual values are summed as 64-bit longs inside bounded groups (an hour or a day of
one meter: at most 86,400 readings, far from overflow); totals over longer
spans add those day sums as decimals (``exact_total``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer units per unit of the measured value.
# Millionths of a kilowatt-second: a reading's power times its interval is a whole number of
# them, while watt-hours (a third of a tenth) would be rounded in every row.
WH_UNITS = 3_600_000
KW_UNITS = 10**9  # nano-kilowatts per kW


#: Values below this many units are added as longs: even a day of one-second readings then stays in range.
_USUAL = 1e14


def exact_sum(c: Column | str, per_unit: int) -> Column:
    """Exact sum in integer units over a bounded group, as a decimal; NULL when there is no value.

    Values far beyond any meter's range are added as decimals, so that one absurd
    reading does not stop a job.
    """
    scaled = F.rint((F.col(c) if isinstance(c, str) else c) * F.lit(float(per_unit)))
    usual = F.abs(scaled) < _USUAL
    common = F.sum(F.when(usual, scaled.cast("long"))).cast("decimal(38,0)")
    rare = F.sum(F.when(~usual, scaled.try_cast("decimal(38,0)")))
    return F.coalesce(common + rare, common, rare)


def exact_total(partial_sums: Column | str) -> Column:
    """Exact total of per-group integer sums over any number of groups (a decimal aggregate)."""
    col = F.col(partial_sums) if isinstance(partial_sums, str) else partial_sums
    return F.sum(col.cast("decimal(38,0)"))


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even, for decimal or integral operands, ``den > 0``."""
    a = F.abs(num).cast("decimal(30,0)")
    d = den.cast("decimal(20,0)")
    q = F.floor(a / d).cast("decimal(30,0)")
    # a / d is a rounded decimal division; correct q so that 0 <= a - q * d < d.
    q = F.when(q * d > a, q - 1).when((q + 1) * d <= a, q + 1).otherwise(q)
    twice_rest = (a - q * d) * 2
    up = (twice_rest > d) | ((twice_rest == d) & (F.pmod(q, F.lit(2)) == 1))
    return F.signum(num).cast("decimal(1,0)") * (q + F.when(up, 1).otherwise(0))


def rounded_total(sum_units: Column, per_unit: int, scale: float, digits: int) -> Column:
    """A sum kept in integer units, converted by ``scale`` and rounded half to even.

    The value is ``sum_units / per_unit * scale``; for example watt-hour units
    with ``scale = 1/1000`` give kWh.
    """
    step = per_unit / scale / 10**digits  # integer units per last decimal
    den = F.lit(int(round(step)))
    return (half_even_quotient(sum_units, den) / F.lit(10**digits)).cast("double")


def rounded_mean(sum_units: Column, n: Column, per_unit: int, digits: int) -> Column:
    """Mean of values summed in integer units, rounded half to even; NULL when ``n`` is 0."""
    den = n.cast("decimal(38,0)") * F.lit(per_unit // 10**digits)
    return F.when(n > 0, (half_even_quotient(sum_units, den) / F.lit(10**digits)).cast("double"))
