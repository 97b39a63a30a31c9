"""Exact quartiles against NumPy, approximate quartiles against their rank bound."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from wattlens.functions import rnd
from wattlens.operators.statistics import approx_quartiles, describe_exact


def test_small_quartiles(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 5.0), (1, 5.0), (2, None)], "meter_id long, v double")
    rows = {r.meter_id: r for r in describe_exact(df, "v").collect()}
    assert (rows[1].n, rows[1].p25, rows[1].p50, rows[1].p75) == (4, 1.75, 3.5, 5.0)
    assert (rows[2].n, rows[2].mean, rows[2].p50, rows[2].stddev) == (0, None, None, None)


@pytest.mark.parametrize("buckets", [1 << 20, 7])
def test_quartiles_match_numpy(spark, buckets):
    rng = random.Random(3)
    data = []
    for key, n in ((1, 1), (2, 2), (3, 1000), (4, 777)):
        for _ in range(n):
            # Many repeated values and a wide range, so buckets hold ties.
            data.append((key, float(rng.choice([rng.randint(-5, 5), rng.uniform(-1e4, 1e4)]))))
    df = spark.createDataFrame(data, "meter_id long, v double")
    got = {r.meter_id: r for r in describe_exact(df, "v", buckets=buckets).collect()}
    for key in (1, 2, 3, 4):
        vals = np.array([v for k, v in data if k == key])
        q = np.percentile(vals, [25, 50, 75])
        r = got[key]
        assert r.n == len(vals) and r.min == vals.min() and r.max == vals.max()
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9, abs_tol=1e-9)
        for a, b in zip((r.p25, r.p50, r.p75), q):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
        if len(vals) > 1:
            assert math.isclose(r.stddev, vals.std(ddof=1), rel_tol=1e-9)


def test_approx_quartiles_rank_error(spark):
    rng = random.Random(5)
    values = [rng.gauss(0, 100) for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "unmetered_wh double")
    r = approx_quartiles(df, "unmetered_wh", rank_error=0.01).first()
    present = sorted(v for v in values if v is not None)
    assert r.n == len(present)
    for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        assert v in present
        below = sum(1 for x in present if x < v) / len(present)
        at_most = sum(1 for x in present if x <= v) / len(present)
        assert below <= q + 0.01 and at_most >= q - 0.01


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (-0.125,)], "x double")
    assert [r.y for r in df.select(rnd("x", 2).alias("y")).collect()] == [0.12, 1.01, 2.5, -0.12]
