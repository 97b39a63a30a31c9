"""Groups of meters with similar daily load shapes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlens.functions import hour_of
from wattlens.schema import ACTIVE_POWER

SEGMENTS = 4
#: Meters, drawn by their ids, on which starting centres are tried; rounds over all meters follow.
TRIAL_METERS, TRIALS, MOST_ROUNDS = 10_000, 50, 300


def load_shapes(clean: DataFrame) -> DataFrame:
    """Every meter's 24 mean powers by hour of day, divided by their mean: ``meter_id``, ``shape``.

    Null for meters that lack an hour, or whose mean is not above 0.
    """
    hours = clean.groupBy("meter_id", hour_of("reading_ts").alias("hour")).agg(F.avg(ACTIVE_POWER).alias("kw"))
    known = F.array_sort(F.collect_list(F.when(F.col("kw").isNotNull(), F.struct("hour", "kw"))))
    curves = hours.groupBy("meter_id").agg(F.transform(known, lambda x: x["kw"]).alias("curve"))
    mean = F.aggregate("curve", F.lit(0.0), lambda total, x: total + x) / 24
    full = (F.size("curve") == 24) & (mean > 0)
    return curves.select("meter_id", F.when(full, F.transform("curve", lambda x: x / mean)).alias("shape"))


def _nearest(shapes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    away = ((shapes[:, None] - centres[None]) ** 2).sum(axis=2)
    return away.argmin(axis=1), away


def _try_centres(shapes: np.ndarray, count: int) -> np.ndarray:
    """The best of many attempts, each starting from shapes far from each other."""
    draw, best, least = np.random.default_rng(0), None, np.inf
    for _ in range(TRIALS):
        centres = shapes[[draw.integers(len(shapes))]]
        while len(centres) < count and (far := _nearest(shapes, centres)[1].min(axis=1)).sum() > 0:
            centres = np.vstack([centres, shapes[draw.choice(len(shapes), p=far / far.sum())]])
        for _ in range(MOST_ROUNDS):
            nearest, away = _nearest(shapes, centres)
            moved = np.array([shapes[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
            if np.abs(moved - centres).max() < 1e-12:
                break
            centres = moved
        if (cost := away.min(axis=1).sum()) < least:
            best, least = centres, cost
    return best


def segment_meters(shapes: DataFrame, count: int = SEGMENTS) -> tuple[DataFrame, np.ndarray]:
    """Segment of every meter (``meter_id``, ``segment`` from 1; null without a shape), and the mean shape of each segment.

    ``shapes`` (``meter_id``, ``shape``) is read once a round, so store it first. Rounds
    that move each centre to the mean of its members go on until none moves.
    """
    usable = shapes.where("shape IS NOT NULL")
    trial = usable.orderBy(F.xxhash64("meter_id")).limit(TRIAL_METERS).select("shape").collect()
    centres = _try_centres(np.array([row.shape for row in trial]), count) if trial else np.zeros((0, 24))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array(batch.column("shape").to_pylist()).reshape(len(batch), 24)
            nearest = _nearest(own, centres)[0]
            held = np.unique(nearest)
            sums = [own[nearest == i].sum(axis=0) for i in held]
            yield pa.RecordBatch.from_pydict({"centre": held, "n": np.bincount(nearest)[held], "sums": pa.array(sums, pa.list_(pa.float64()))})

    for _ in range(MOST_ROUNDS if trial else 0):
        parts = usable.select("shape").mapInArrow(add_up, "centre long, n long, sums array<double>")
        added = [F.sum(F.col("sums")[hour]).alias(f"h{hour}") for hour in range(24)]
        moved = centres.copy()
        for row in parts.groupBy("centre").agg(F.sum("n").alias("n"), *added).collect():
            moved[row.centre] = np.array(row[2:]) / row.n
        still = np.abs(moved - centres).max() < 1e-9
        centres = moved
        if still:
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.flatnonzero(batch.column("shape").is_valid().to_numpy(zero_copy_only=False))
            segment = np.zeros(len(batch), np.int32)
            if len(known):
                own = np.array(batch.column("shape").take(pa.array(known)).to_pylist())
                segment[known] = _nearest(own, centres)[0] + 1
            yield pa.RecordBatch.from_arrays([batch.column("meter_id"), pa.array(segment, mask=segment == 0)], ["meter_id", "segment"])

    return shapes.mapInArrow(assign, "meter_id long, segment int"), centres
