"""Gap repair: time-weighted interpolation of short runs of missing readings.

Semantics, per meter in ``reading_ts`` order:

- A gap is a maximal run of consecutive rows whose active power is NULL. Absent
  times add no rows and do not break a run.
- On rows of gaps of at most ``max_gap`` rows, each NULL measure is replaced by
  ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)`` from that measure's nearest earlier
  and later non-null values, however far away, but only within the first
  ``limit`` rows of the measure's own NULL run. Without a later value the last
  value repeats; without an earlier one the value stays NULL. Present values
  never change.

Execution. A meter's series is not one window partition: a single meter may
hold a large share of all rows. Rows are chunked by ``(meter_id, day)``, and a
small per-chunk summary (one row per meter and day) carries the last and first
non-null value of each measure and the running row offset across chunk
boundaries. The summary's per-meter window is bounded by the number of days in
the series, not by the number of readings. The full rows are shuffled once, by
``(meter_id, day)``. Neighbours are looked up only among the rows where values
begin or end to be missing, and only for rows that need them; all other rows
pass unchanged.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlens.functions import seconds_between
from wattlens.operators.readings import CHUNK, spread
from wattlens.schema import ACTIVE_POWER, MEASURES
from wattlens.settings import MAX_GAP_ROWS

_NEIGHBOUR = "struct<g:bigint,t:timestamp_ntz,v:double>"


def _over_chunk(call: str) -> Column:
    return F.expr(f"{call} IGNORE NULLS OVER (PARTITION BY meter_id, {CHUNK} ORDER BY reading_ts)")


def _p(m: str) -> str:
    return f"_prev_{m}"


def _n(m: str) -> str:
    return f"_next_{m}"


def _pos(m: str) -> str:
    return f"_pos_{m}"


def mark_edges(
    current: DataFrame, measures: Sequence[str], wanted: Column, chunk_by: Sequence[str] = ("meter_id", CHUNK)
) -> DataFrame:
    """Mark the rows of each chunk that hold the neighbours of missing values, and the ``wanted`` ones, in ``_edge``.

    These are the chunk's first and last row and every row that lacks other measures than
    the row before or after it. Also adds ``_i``, each row's number within its chunk.
    """
    chunk = Window.partitionBy(*chunk_by).orderBy("reading_ts")
    missing = functools.reduce(Column.__add__, [F.when(F.col(m).isNull(), 1 << k).otherwise(0) for k, m in enumerate(measures)])
    numbered = current.withColumn("_missing", missing).select(
        "*",
        F.row_number().over(chunk).cast("long").alias("_i"),
        F.lag("_missing").over(chunk).alias("_before"),
        F.lead("_missing").over(chunk).alias("_after"),
    )
    alike = F.col("_missing").eqNullSafe(F.col("_before")) & F.col("_missing").eqNullSafe(F.col("_after"))
    return numbered.withColumn("_edge", ~alike | wanted).drop("_missing", "_before", "_after")


def _own(m: str) -> Column:
    """Row number, time and value of a non-null measure."""
    return F.when(F.col(m).isNotNull(), F.struct(F.col("_i").alias("i"), F.col("reading_ts").alias("t"), F.col(m).alias("v")))


def day_summaries(edges: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """What other days need to know of each meter's day: ``_rows``, and per measure its first and last non-null value.

    ``_first_m`` and ``_last_m`` are ``struct(i, t, v)``: the row's number in the day, its time and its value.
    ``edges`` are the rows marked by ``mark_edges``.
    """
    # Structs compare by their first field, so min / max pick the first / last row.
    return edges.groupBy("meter_id", CHUNK).agg(
        F.max("_i").alias("_rows"),
        *[F.min(_own(m)).alias(f"_first_{m}") for m in measures],
        *[F.max(_own(m)).alias(f"_last_{m}") for m in measures],
    )


def day_carries(summaries: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """What each day needs to know of the others, from the summaries of all days of its meter.

    Adds ``_offset`` (the meter's rows before the day), ``_total`` (all its rows) and per
    measure ``_cin_m`` and ``_cout_m``, the last non-null value before the day and the
    first after it. All places are then row numbers over the whole meter.
    """
    by_day = Window.partitionBy("meter_id").orderBy(CHUNK)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    summary = summaries.withColumns(
        {
            "_offset": F.coalesce(F.sum("_rows").over(before), F.lit(0)).cast("long"),
            "_total": F.sum("_rows").over(Window.partitionBy("meter_id")).cast("long"),
        }
    )

    def meter_wide(s: str) -> Column:
        c = F.col(s)
        return F.when(
            c.isNotNull(), F.struct((F.col("_offset") + c["i"]).alias("g"), c["t"].alias("t"), c["v"].alias("v"))
        )

    summary = summary.withColumns({name: meter_wide(name) for m in measures for name in (f"_first_{m}", f"_last_{m}")})
    # The forward lookup runs over the reversed order, so both frames are
    # "unbounded preceding" and linear.
    after = Window.partitionBy("meter_id").orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(
        "*",
        *[F.last(f"_last_{m}", ignorenulls=True).over(before).alias(f"_cin_{m}") for m in measures],
        *[F.last(f"_first_{m}", ignorenulls=True).over(after).alias(f"_cout_{m}") for m in measures],
    )


def attach_neighbours(
    current: DataFrame,
    measures: Sequence[str],
    wanted: Column,
    carries: DataFrame | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """The ``wanted`` rows with, per missing measure, the nearest earlier and later non-null value and the run position.

    ``current`` holds one row per ``(meter_id, reading_ts)`` and the chunk column
    (see ``current_readings(keep_chunk=True)``). Added columns, per measure ``m``, meant
    for rows where ``m`` is NULL:

    - ``_prev_m`` / ``_next_m``: ``struct(g, t, v)`` of the nearest non-null value
      before / after the row (``g`` is the meter-wide row number), or NULL;
    - ``_pos_m``: the row's 1-based position in the meter-wide run of NULL values
      of ``m`` that contains it.

    Also ``_g`` (the row's meter-wide row number, from 1) and ``_total`` (the
    meter's row count).

    ``current`` holds whole series, or whole days of them with ``carries``, which has the
    row of ``day_carries`` for each of these days. Where the rows that ``mark_edges`` marks
    are known, ``edges`` gives them with ``_i``; ``current`` is then not ordered again.
    """
    if edges is None:
        edges = mark_edges(current, measures, wanted).where("_edge").drop("_edge")
    if carries is None:
        # Few rows, distributed anew so that the summaries and the neighbours both start from them. Spark
        # drops a distribution equal to the one before it, hence the other order of the keys.
        edges = spread(edges, CHUNK, "meter_id")
        carries = day_carries(day_summaries(edges, measures), measures)
    carries = carries.select(
        "meter_id", CHUNK, "_offset", "_total", *[f"_cin_{m}" for m in measures], *[f"_cout_{m}" for m in measures]
    )

    # Local neighbours inside the chunk (lag / lead IGNORE NULLS are linear).
    with_local = edges.withColumns({f"_own_{m}": _own(m) for m in measures}).select(
        *edges.columns,
        *[_over_chunk(f"lag(_own_{m})").alias(f"_lp_{m}") for m in measures],
        *[_over_chunk(f"lead(_own_{m})").alias(f"_ln_{m}") for m in measures],
    )

    joined = with_local.where(wanted).join(carries, ["meter_id", CHUNK], "inner")
    g = F.col("_offset") + F.col("_i")

    def resolve(local: str, carry: str) -> Column:
        lc = F.col(local)
        return F.when(
            lc.isNotNull(), F.struct((F.col("_offset") + lc["i"]).alias("g"), lc["t"].alias("t"), lc["v"].alias("v"))
        ).otherwise(F.col(carry).cast(_NEIGHBOUR))

    resolved = joined.withColumns(
        {
            **{_p(m): resolve(f"_lp_{m}", f"_cin_{m}") for m in measures},
            **{_n(m): resolve(f"_ln_{m}", f"_cout_{m}") for m in measures},
        }
    ).withColumn("_g", g)
    resolved = resolved.withColumns({_pos(m): F.col("_g") - F.coalesce(F.col(_p(m))["g"], F.lit(0)) for m in measures})
    keep = [c for c in current.columns] + ["_g", "_total"] + [x for m in measures for x in (_p(m), _n(m), _pos(m))]
    return resolved.select(*keep)


def _interpolate(m: str) -> Column:
    prev, nxt = F.col(_p(m)), F.col(_n(m))
    share = seconds_between(F.col("reading_ts"), prev["t"]) / seconds_between(nxt["t"], prev["t"])
    return F.when(prev.isNull(), F.lit(None).cast("double")).when(nxt.isNull(), prev["v"]).otherwise(
        prev["v"] + (nxt["v"] - prev["v"]) * share
    )


def run_length(m: str = ACTIVE_POWER) -> Column:
    """Rows in the NULL run of ``m`` containing the row (on rows attached by ``attach_neighbours``)."""
    return (
        F.coalesce(F.col(_n(m))["g"], F.col("_total") + F.lit(1))
        - F.coalesce(F.col(_p(m))["g"], F.lit(0))
        - F.lit(1)
    )


def interpolate_time(current: DataFrame, limit: int = MAX_GAP_ROWS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Fill each measure on its own, within the first ``limit`` rows of each NULL run.

    No short-gap mask: a run of any length gets its first ``limit`` rows filled.
    Returns the input columns with filled measures.
    """
    lacking = functools.reduce(Column.__or__, [F.col(m).isNull() for m in measures])
    attached = attach_neighbours(current, measures, lacking)
    filled = {
        m: F.when(F.col(m).isNull() & (F.col(_pos(m)) <= limit), _interpolate(m)).otherwise(F.col(m)) for m in measures
    }
    return current.where(~lacking).unionByName(attached.withColumns(filled).select(*current.columns))


def fill_short_gaps(
    current: DataFrame,
    max_gap: int = MAX_GAP_ROWS,
    limit: int = MAX_GAP_ROWS,
    measures: Sequence[str] = MEASURES,
    trigger: str = ACTIVE_POWER,
    carries: DataFrame | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Repair gaps of at most ``max_gap`` rows of ``trigger``; add ``was_filled``.

    On rows of a short gap, every NULL measure is interpolated within the first
    ``limit`` rows of its own NULL run. Other rows are unchanged. ``was_filled``
    is true where ``trigger`` was NULL before and is not after. ``carries`` and ``edges``
    as in ``attach_neighbours``.
    """
    cols = tuple(dict.fromkeys((trigger, *measures)))
    attached = attach_neighbours(current, cols, F.col(trigger).isNull(), carries, edges)
    short_gap = run_length(trigger) <= max_gap
    filled = {
        m: F.when(short_gap & F.col(m).isNull() & (F.col(_pos(m)) <= limit), _interpolate(m)).otherwise(F.col(m))
        for m in measures
    }
    repaired = attached.withColumns(filled).withColumn("was_filled", F.col(trigger).isNotNull())
    present = current.where(F.col(trigger).isNotNull()).withColumn("was_filled", F.lit(False))
    return present.unionByName(repaired.select(*current.columns, "was_filled"))


def missing_runs(current: DataFrame, max_gap: int = MAX_GAP_ROWS, col: str = ACTIVE_POWER) -> DataFrame:
    """One row per maximal run of rows with NULL ``col``, per meter.

    ``run_rows`` is the run's length in rows, ``eligible`` is ``run_rows <=
    max_gap`` and ``filled`` is eligible with an earlier non-null value, so gap
    repair fills it. Rows of a run share the meter-wide row number of the run's
    preceding value, which serves as the run key; the aggregation is partial
    before its shuffle, so a run crossing many chunks costs one row per task.
    """
    attached = attach_neighbours(current, (col,), F.col(col).isNull())
    runs = (
        attached.withColumn("_run", F.coalesce(F.col(_p(col))["g"], F.lit(0)))
        .groupBy("meter_id", "_run")
        .agg(
            F.min("reading_ts").alias("run_start"),
            F.max("reading_ts").alias("run_end"),
            F.count(F.lit(1)).alias("run_rows"),
        )
    )
    eligible = F.col("run_rows") <= max_gap
    return runs.select(
        "meter_id",
        "run_start",
        "run_end",
        "run_rows",
        eligible.alias("eligible"),
        (eligible & (F.col("_run") > 0)).alias("filled"),
    )


def gap_lengths(current: DataFrame, col: str = ACTIVE_POWER) -> DataFrame:
    """Add ``gap_rows``, the length of the run of missing ``col`` holding each missing row.

    Present rows get NULL. Runs are counted in rows, per meter in time order;
    absent times neither break nor extend a run.
    """
    missing = attach_neighbours(current, (col,), F.col(col).isNull()).withColumn("gap_rows", run_length(col))
    present = current.where(F.col(col).isNotNull()).withColumn("gap_rows", F.lit(None).cast("long"))
    return present.unionByName(missing.select(*current.columns, "gap_rows"))


def label_runs(current: DataFrame, col: str = ACTIVE_POWER) -> DataFrame:
    """Number each meter's alternating runs of present and missing ``col``: adds ``gap_id`` and ``gap_rows``.

    ``gap_id`` counts runs of both kinds from 1, in time order. Runs are first numbered
    within each day. Of a day only its number of runs matters to later ones, and whether
    its last run goes on in the next day's first, so a small row per meter and day
    carries the numbering on. ``gap_rows`` as in ``gap_lengths``.
    """
    within = Window.partitionBy("meter_id", CHUNK).orderBy("reading_ts")
    missing = F.col(col).isNull()
    starts = F.coalesce(F.lag(missing).over(within) != missing, F.lit(True)).cast("long")
    numbered = gap_lengths(current, col).withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(within))
    days = numbered.groupBy("meter_id", CHUNK).agg(
        F.max("_run").alias("_runs"), F.min_by(missing, "reading_ts").alias("_first"), F.max_by(missing, "reading_ts").alias("_last")
    )
    by_day = Window.partitionBy("meter_id").orderBy(CHUNK)
    goes_on = F.coalesce(F.lag("_last").over(by_day) == F.col("_first"), F.lit(False)).cast("long")
    earlier = F.sum(F.col("_runs") - F.col("_joined")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    offsets = days.withColumn("_joined", goes_on).select("meter_id", CHUNK, (F.coalesce(earlier, F.lit(0)) - F.col("_joined")).alias("_before"))
    labelled = numbered.join(offsets, ["meter_id", CHUNK]).withColumn("gap_id", F.col("_before") + F.col("_run"))
    return labelled.select(*current.columns, "gap_id", "gap_rows")
