"""Running totals over a whole table without ordering it in one task.

Tasks number or measure their own rows (``block`` is the task, ``before`` the
total of the rows ahead within it); only one row per block and group is then
put in order, and each block's offset is joined back. The offsets are stored, so that
Spark knows their size and need not shuffle the rows to join them while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.llm.storage import store


def block_offsets(rows: DataFrame, amount: str, groups: list[str] | None = None) -> DataFrame:
    """Per block (and group), the total of ``amount`` over all earlier blocks, as ``block_offset``."""
    groups = groups or []
    totals = rows.groupBy(*groups, "block").agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("block_offset")
    return store(totals.select(*groups, "block", offset), "offsets")
