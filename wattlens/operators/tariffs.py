"""Tariffs, bills and load-shift savings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import hour_of, in_band, normalize_tariff_code, ratio, rnd, sum0, year_of
from wattlens.operators.calendar import fill_calendar
from wattlens.schema import CIRCUITS
from wattlens.settings import DEFAULT_TARIFF, FALLBACK_TARIFF_CODE, SAVINGS_YEARS, SHIFT_PERCENTS, Tariff


def is_peak(tariff: Tariff = DEFAULT_TARIFF, ts: str = "reading_ts") -> Column:
    """Peak band of a fixed tariff; weekends are priced like weekdays."""
    return in_band(hour_of(ts), tariff.peak_start, tariff.peak_end)


def _kwh_where(cond: Column, col: str = "total_wh") -> Column:
    return sum0(F.when(cond, F.col(col))) / 1000.0


def peak_time_share(clean: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Fraction of a meter's rows in each band, missing readings included."""
    per_band = clean.groupBy("meter_id", is_peak(tariff).alias("is_peak")).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy("meter_id"))
    return per_band.select("meter_id", "is_peak", ratio(F.col("_n"), total).alias("row_share"))


def annual_bills(clean: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Energy by band and the flat and time-of-use bills per meter and year.

    Every year from a meter's first reading to its last is present; years
    without rows give zeros.
    """
    peak = is_peak(tariff)
    per_year = clean.groupBy("meter_id", year_of("reading_ts").alias("year")).agg(
        (sum0("total_wh") / 1000.0).alias("kwh"),
        _kwh_where(peak).alias("peak_kwh"),
        _kwh_where(~peak).alias("offpeak_kwh"),
    )
    filled = fill_calendar(per_year, ["meter_id"], "year", "year", {"kwh": 0.0, "peak_kwh": 0.0, "offpeak_kwh": 0.0})
    return price_bills(filled, tariff)


def price_bills(per_year: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Add flat and time-of-use bills and their difference to band energies."""
    flat = F.col("kwh") * tariff.flat_rate
    tou = F.col("peak_kwh") * tariff.peak_rate + F.col("offpeak_kwh") * tariff.offpeak_rate
    return per_year.withColumns({"flat_bill_eur": flat, "tou_bill_eur": tou}).withColumn(
        "tou_vs_flat_eur", F.col("tou_bill_eur") - F.col("flat_bill_eur")
    )


def circuit_peak_share(clean: DataFrame, tariff: Tariff = DEFAULT_TARIFF, circuit: str = "sub_metering_3") -> DataFrame:
    """A circuit's energy per meter and year, its peak-hour part and the peak percentage."""
    return (
        clean.groupBy("meter_id", year_of("reading_ts").alias("year"))
        .agg(
            (sum0(circuit) / 1000.0).alias("sub3_kwh"),
            _kwh_where(is_peak(tariff), circuit).alias("sub3_peak_kwh"),
        )
        .withColumn("peak_pct", F.lit(100.0) * ratio("sub3_peak_kwh", "sub3_kwh"))
    )


def load_shift_scenarios(
    peak_share: DataFrame, tariff: Tariff = DEFAULT_TARIFF, percents: Sequence[int] = SHIFT_PERCENTS
) -> DataFrame:
    """Savings from moving each share of the circuit's peak energy off-peak.

    The scenarios are a literal array exploded per row, not a join.
    """
    return peak_share.select(
        "meter_id", "year", "sub3_peak_kwh", F.explode(F.array(*[F.lit(int(p)) for p in percents])).alias("shift_pct")
    ).select(
        "meter_id",
        "year",
        "shift_pct",
        (F.col("shift_pct") / 100.0 * F.col("sub3_peak_kwh")).alias("kwh_shifted"),
    ).withColumn("savings_eur", F.col("kwh_shifted") * F.lit(tariff.spread))


def savings_by_year(
    peak_share: DataFrame,
    tariff: Tariff = DEFAULT_TARIFF,
    years: Sequence[int] = SAVINGS_YEARS,
    share: float = 0.5,
) -> DataFrame:
    """The saving from shifting ``share`` of the circuit's peak energy, for the listed years."""
    return peak_share.where(F.col("year").isin(*years)).select(
        "meter_id", "year", (F.lit(share) * F.col("sub3_peak_kwh") * F.lit(tariff.spread)).alias("savings_eur")
    )


def shiftable_load_by_circuit(clean: DataFrame, tariff: Tariff = DEFAULT_TARIFF, share: float = 0.5) -> DataFrame:
    """Peak-hour energy of each sub-metered circuit per meter and year, and the saving
    from shifting ``share`` of it off-peak."""
    peak = is_peak(tariff)
    wide = clean.groupBy("meter_id", year_of("reading_ts").alias("year")).agg(
        *[_kwh_where(peak, col).alias(name) for name, col in CIRCUITS]
    )
    entries = F.array(*[F.struct(F.lit(name).alias("circuit"), F.col(name).alias("peak_kwh")) for name, _ in CIRCUITS])
    return wide.select("meter_id", "year", F.inline(entries)).withColumn(
        "savings_50_eur", F.lit(share) * F.col("peak_kwh") * F.lit(tariff.spread)
    )


def tou_after_load_shift(
    bills: DataFrame, peak_share: DataFrame, tariff: Tariff = DEFAULT_TARIFF, share: float = 0.5
) -> DataFrame:
    """Whether time-of-use beats the flat bill after shifting ``share`` of the circuit's peak energy."""
    saving = F.lit(share) * F.coalesce(F.col("sub3_peak_kwh"), F.lit(0.0)) * F.lit(tariff.spread)
    joined = bills.join(peak_share.select("meter_id", "year", "sub3_peak_kwh"), ["meter_id", "year"], "left")
    return joined.select(
        "meter_id",
        "year",
        "flat_bill_eur",
        "tou_bill_eur",
        (F.col("tou_bill_eur") - saving).alias("tou_after_shift_eur"),
    ).withColumn("cheaper_after_shift", F.col("tou_after_shift_eur") < F.col("flat_bill_eur"))


def meter_tariffs(meters: DataFrame, tariffs: DataFrame, fallback: str = FALLBACK_TARIFF_CODE) -> DataFrame:
    """Each meter's contracted tariff; missing or unknown codes use ``fallback``.

    Spark broadcasts the catalogue while it is small.
    """
    catalogue = tariffs.select("tariff_code", "peak_rate", "offpeak_rate", "flat_rate", "peak_start_hour", "peak_end_hour")
    known = catalogue.select(F.col("tariff_code").alias("_known"))
    wanted = meters.select("meter_id", normalize_tariff_code("tariff_code").alias("_code"))
    resolved = wanted.join(known, F.col("_code") == F.col("_known"), "left").select(
        "meter_id", F.coalesce("_known", F.lit(fallback)).alias("tariff_code")
    )
    return resolved.join(catalogue, "tariff_code", "inner")


def fleet_tariff_energy(clean: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per meter and year, energy in the bands of the meter's own tariff, with its rates.

    Energy is first rolled up per meter, year and hour of day (at most 24 rows per
    meter-year), then split with the meter's tariff band, so the tariff join
    never touches the readings.
    """
    per_hour = clean.groupBy("meter_id", year_of("reading_ts").alias("year"), hour_of("reading_ts").alias("hour")).agg(
        F.sum("total_wh").alias("_wh")
    )
    peak = in_band(F.col("hour"), F.col("peak_start_hour"), F.col("peak_end_hour"))
    priced = per_hour.join(meter_tariffs(meters, tariffs), "meter_id", "inner")
    return priced.groupBy("meter_id", "year", "tariff_code", "peak_rate", "offpeak_rate", "flat_rate").agg(
        (sum0("_wh") / 1000.0).alias("kwh"),
        (sum0(F.when(peak, F.col("_wh"))) / 1000.0).alias("peak_kwh"),
        (sum0(F.when(~peak, F.col("_wh"))) / 1000.0).alias("offpeak_kwh"),
    )


def fleet_tariff_bills(clean: DataFrame, meters: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per meter and year, flat and time-of-use bills under the meter's own tariff."""
    energy = fleet_tariff_energy(clean, meters, tariffs)
    return energy.select(
        "meter_id",
        "year",
        "tariff_code",
        "kwh",
        "peak_kwh",
        "offpeak_kwh",
        (F.col("kwh") * F.col("flat_rate")).alias("flat_bill_eur"),
        (F.col("peak_kwh") * F.col("peak_rate") + F.col("offpeak_kwh") * F.col("offpeak_rate")).alias("tou_bill_eur"),
    )


def fleet_tou_savings_top(energy: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` meters saving most over the whole period with time-of-use instead of flat.

    ``energy`` is ``fleet_tariff_energy``. The saving (flat bill minus time-of-use
    bill) is summed per band as ``kWh * (flat rate - band rate)``, which equals the
    difference of the bills and is exactly zero when the rates are equal, so
    such meters tie and the smaller ``meter_id`` ranks first. The ranking runs
    over one row per meter, through a top-``n`` sort.
    """
    saving = F.col("peak_kwh") * (F.col("flat_rate") - F.col("peak_rate")) + F.col("offpeak_kwh") * (
        F.col("flat_rate") - F.col("offpeak_rate")
    )
    per_meter = energy.groupBy("meter_id", "tariff_code").agg(F.sum(saving).alias("saving_eur"))
    order = [F.col("saving_eur").desc(), F.col("meter_id").asc()]
    top = per_meter.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def split_peak_energy(df: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Add ``is_peak``, ``peak_kwh`` and ``offpeak_kwh``: a row's kWh in its own band, 0 in the other.

    A missing reading stays NULL in its own band.
    """
    kwh = F.col("total_wh") / 1000.0
    return df.withColumn("is_peak", is_peak(tariff)).withColumns(
        {
            "peak_kwh": F.when(F.col("is_peak"), kwh).otherwise(F.lit(0.0)),
            "offpeak_kwh": F.when(~F.col("is_peak"), kwh).otherwise(F.lit(0.0)),
        }
    )


def peak_day(daily: DataFrame, keys: Sequence[str], day: str = "day", value: str = "kwh") -> DataFrame:
    """Per key, the day with the largest value and that value; the earliest day wins a tie."""
    return daily.groupBy(*keys).agg(
        F.min_by(day, F.struct(-F.col(value), F.col(day))).alias("peak_day"), F.max(value).alias("peak_day_kwh")
    )


def annual_bills_from_rollup(rollup: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """``annual_bills`` from the hourly rollup (``consumption.hourly_rollup``)."""
    peak = in_band(F.col("hour"), tariff.peak_start, tariff.peak_end)
    per_year = rollup.groupBy("meter_id", F.year("day").cast("int").alias("year")).agg(
        (sum0("wh_sum") / 1000.0).alias("kwh"),
        _kwh_where(peak, "wh_sum").alias("peak_kwh"),
        _kwh_where(~peak, "wh_sum").alias("offpeak_kwh"),
    )
    filled = fill_calendar(per_year, ["meter_id"], "year", "year", {"kwh": 0.0, "peak_kwh": 0.0, "offpeak_kwh": 0.0})
    return price_bills(filled, tariff)


def circuit_peak_share_from_rollup(rollup: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """``circuit_peak_share`` of the water-heater circuit from the hourly rollup."""
    peak = in_band(F.col("hour"), tariff.peak_start, tariff.peak_end)
    return (
        rollup.groupBy("meter_id", F.year("day").cast("int").alias("year"))
        .agg((sum0("s3") / 1000.0).alias("sub3_kwh"), _kwh_where(peak, "s3").alias("sub3_peak_kwh"))
        .withColumn("peak_pct", F.lit(100.0) * ratio("sub3_peak_kwh", "sub3_kwh"))
    )


def daily_band_energy(clean: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Per meter and day with rows: total, peak and off-peak kWh (0 when a band has no value)."""
    peak = is_peak(tariff)
    return clean.groupBy("meter_id", F.to_date("reading_ts").alias("day")).agg(
        (sum0("total_wh") / 1000.0).alias("kwh"),
        _kwh_where(peak).alias("peak_kwh"),
        _kwh_where(~peak).alias("offpeak_kwh"),
    )


def tariff_comparison(clean: DataFrame, meters: DataFrame, tariffs: DataFrame, share: float = 0.5) -> DataFrame:
    """Every meter's bills under every tariff of the catalogue, and what the best of them saves.

    ``shifted_bill_eur`` is the time-of-use bill after moving ``share`` of the
    water-heater circuit's peak energy off-peak; where every hour is peak nothing can
    move. ``saving_eur`` compares the best of a tariff's three bills with the better of
    the two that the meter's own tariff (``is_own``) offers today. Readings are summed per
    meter and hour of day first, and meet the tariffs by the hour.
    """
    use = clean.groupBy("meter_id", hour_of("reading_ts").alias("hour")).agg(
        sum0("total_wh").alias("_wh"), sum0("sub_metering_3").alias("_s3")
    )
    hourly = tariffs.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    peak = in_band(F.col("hour"), F.col("peak_start_hour"), F.col("peak_end_hour"))
    all_peak = (F.col("peak_start_hour") <= 0) & (F.col("peak_end_hour") >= 24)
    rates = ["flat_rate", "peak_rate", "offpeak_rate"]
    split = use.join(hourly.select("tariff_code", "hour", *rates, peak.alias("_peak"), all_peak.alias("_all_peak")), "hour")
    priced = split.groupBy("meter_id", "tariff_code", "_all_peak", *rates).agg(
        (F.sum("_wh") / 1000.0).alias("_kwh"),
        (sum0(F.when(F.col("_peak"), F.col("_wh"))) / 1000.0).alias("_peak_kwh"),
        (sum0(F.when(~F.col("_peak"), F.col("_wh"))) / 1000.0).alias("_offpeak_kwh"),
        (sum0(F.when(F.col("_peak"), F.col("_s3"))) / 1000.0).alias("_movable_kwh"),
    )
    tou = F.col("_peak_kwh") * F.col("peak_rate") + F.col("_offpeak_kwh") * F.col("offpeak_rate")
    moved = F.when(F.col("_all_peak"), 0.0).otherwise(share * F.col("_movable_kwh") * (F.col("peak_rate") - F.col("offpeak_rate")))
    own = meter_tariffs(meters, tariffs).select("meter_id", F.col("tariff_code").alias("_own"))
    bills = priced.join(own, "meter_id").select(
        "meter_id",
        "tariff_code",
        (F.col("tariff_code") == F.col("_own")).alias("is_own"),
        (F.col("_kwh") * F.col("flat_rate")).alias("flat_bill_eur"),
        tou.alias("tou_bill_eur"),
        (tou - moved).alias("shifted_bill_eur"),
    )
    today = F.max(F.when(F.col("is_own"), F.least("flat_bill_eur", "tou_bill_eur"))).over(Window.partitionBy("meter_id"))
    saving = today - F.least("flat_bill_eur", "tou_bill_eur", "shifted_bill_eur")
    return bills.withColumn("saving_eur", rnd(saving, 2) + 0.0)


def revenue_statement(bills: DataFrame, regions: DataFrame) -> DataFrame:
    """Energy and bills of ``fleet_tariff_bills`` per year, region and tariff, with subtotals and a grand total.

    ``level`` names what a row adds up: ``tariff``, ``region``, ``year`` or ``total``. All
    levels come from one aggregation. Meters without a region are a group of their own,
    which only ``level`` tells from a subtotal. ``meters`` counts each meter once.
    """
    rows = bills.join(regions, "meter_id", "left")
    sets = [["year", "region", "tariff_code"], ["year", "region"], ["year"], []]
    columns = ["year", "region", "tariff_code"]
    summed = rows.groupingSets([[F.col(c) for c in group] for group in sets], *columns).agg(
        F.grouping_id().alias("_left_out"),
        F.count_distinct("meter_id").alias("meters"),
        *[F.sum(c).alias(c) for c in ("kwh", "flat_bill_eur", "tou_bill_eur")],
    )
    left_out = F.col("_left_out")
    level = F.when(left_out == 0, "tariff").when(left_out == 1, "region").when(left_out == 3, "year").otherwise("total")
    totals = summed.select(level.alias("level"), *columns, "meters", "kwh", "flat_bill_eur", "tou_bill_eur")
    return totals.where(F.col("meters") > 0)
