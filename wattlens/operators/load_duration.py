"""Load duration: the power that a meter exceeds for a given share of the time.

Exact quantiles need all readings of a period. Each meter's month is therefore kept as a
quantile sketch of bounded size. Sketches merge, so any longer period is answered from
the months' sketches, and no reading is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.schema import ACTIVE_POWER

#: Accuracy parameter of the sketches. Ranks are off by less than 0.3% in 99 of 100 cases, and hardly ever by 0.5%.
SKETCH_SIZE = 2048
#: Shares of the time, in percent, for which the power exceeded is reported.
EXCEEDED_PERCENTS = (50, 10, 1)


def monthly_sketches(clean: DataFrame) -> DataFrame:
    """Per meter and month with active power: ``n`` values and their ``sketch``."""
    values = clean.where(F.col(ACTIVE_POWER).isNotNull())
    sketch = F.kll_sketch_agg_double(ACTIVE_POWER, F.lit(SKETCH_SIZE))
    return values.groupBy("meter_id", "month").agg(F.count(F.lit(1)).alias("n"), sketch.alias("sketch"))


def load_duration(sketches: DataFrame) -> DataFrame:
    """Power exceeded 50, 10 and 1% of the time, per meter and month, year and whole series.

    ``period`` is ``yyyy-MM``, ``yyyy`` or ``all``; ``n`` is the exact number of readings.
    Each power is one of the period's values.
    """
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period")
    merged = (
        sketches.select("meter_id", periods, "n", "sketch")
        .groupBy("meter_id", "period")
        .agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    powers = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(1 - percent / 100)).alias(f"kw_{percent}") for percent in EXCEEDED_PERCENTS
    ]
    return merged.select("meter_id", "period", "n", *powers)
