"""Forecast of each meter's daily energy for the days after its last reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import day_of, is_weekend, sum0
from wattlens.schema import ACTIVE_POWER

#: Share of a day that must have readings for the day to count.
FULL_DAY_SECONDS = 77_760
#: Counting days that give the current level, the fewest needed for a forecast, and those that tell weekends from weekdays.
LEVEL_DAYS, PATTERN_DAYS = 7, 84
HORIZON_DAYS = 7


def next_week_forecast(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Expected energy of each of the seven days after a meter's last reading: ``meter_id``, ``day``, ``forecast_kwh``.

    The last seven well-covered days give the level, freed from the difference between
    weekdays and weekends, which the last twelve weeks of such days show. Meters with
    fewer than seven well-covered days get no forecast. Only one row per meter and day
    is ordered, and the readings are added up once.
    """
    days = clean.groupBy("meter_id", day_of("reading_ts").alias("day")).agg(
        (sum0("total_wh") / 1000.0).alias("kwh"), F.count(ACTIVE_POWER).alias("n")
    )
    days = days.withColumn("last", F.max("day").over(Window.partitionBy("meter_id")))
    covered = F.col("n") * F.col("interval_seconds") >= FULL_DAY_SECONDS
    age = F.row_number().over(Window.partitionBy("meter_id").orderBy(F.col("day").desc()))
    known = days.join(meters.select("meter_id", "interval_seconds"), "meter_id").where(covered).withColumn("age", age)
    weekend = is_weekend("day")

    def mean(wanted) -> F.Column:
        return F.avg(F.when(wanted, F.col("kwh")))

    recent = F.col("age") <= LEVEL_DAYS
    seen = known.where(F.col("age") <= PATTERN_DAYS).groupBy("meter_id").agg(
        F.max("last").alias("last"),
        mean(weekend).alias("weekend"),
        mean(~weekend).alias("weekday"),
        F.count_if(recent).alias("days"),
        F.sum(F.when(recent & weekend, F.col("kwh"))).alias("weekend_kwh"),
        F.sum(F.when(recent & ~weekend, F.col("kwh"))).alias("weekday_kwh"),
    )
    usual = (5 * F.col("weekday") + 2 * F.col("weekend")) / 7

    def factor(kind: str) -> F.Column:
        # A meter without use, or seen on one kind of day only, has no pattern.
        return F.coalesce(F.when(usual > 0, F.greatest(F.col(kind) / usual, F.lit(0.1))), F.lit(1.0))

    level = (F.coalesce("weekend_kwh", F.lit(0.0)) / factor("weekend") + F.coalesce("weekday_kwh", F.lit(0.0)) / factor("weekday")) / F.col("days")
    levels = seen.where(F.col("days") >= LEVEL_DAYS).select(
        "meter_id", "last", level.alias("level"), factor("weekend").alias("on_weekends"), factor("weekday").alias("on_weekdays")
    )
    ahead = F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", HORIZON_DAYS))).alias("day")
    coming = levels.select("*", ahead)
    kwh = F.col("level") * F.when(weekend, F.col("on_weekends")).otherwise(F.col("on_weekdays"))
    return coming.select("meter_id", "day", kwh.alias("forecast_kwh"))
