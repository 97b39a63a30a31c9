"""Quantiles from merged monthly sketches against the readings themselves."""

from __future__ import annotations

import numpy as np
import pandas as pd

from wattlens.operators.load_duration import EXCEEDED_PERCENTS, load_duration, monthly_sketches


def test_powers_lie_within_the_rank_error(spark):
    draw = np.random.default_rng(5)
    n = 60_000
    months = np.array(["2007-12", "2008-01", "2008-02"])[draw.integers(0, 3, n)]
    # Many repeats, a few huge values and a small meter.
    power = np.where(draw.random(n) < 0.4, 0.25, np.round(draw.lognormal(size=n), 3))
    power[draw.integers(0, n, 20)] = 1e12
    rows = pd.DataFrame({"meter_id": np.where(draw.random(n) < 0.001, 2, 1), "month": months, "global_active_power": power})
    frame = spark.createDataFrame(rows).unionByName(
        spark.createDataFrame([(1, "2009-01", None), (3, "2008-01", None)], "meter_id long, month string, global_active_power double")
    )
    found = load_duration(monthly_sketches(frame)).collect()
    periods = ["2007-12", "2008-01", "2008-02", "2007", "2008", "all"]
    assert sorted((r.meter_id, r.period) for r in found) == sorted((m, p) for m in (1, 2) for p in periods)
    for r in found:
        own = rows[(rows.meter_id == r.meter_id) & ((r.period == "all") | rows.month.str.startswith(r.period))].global_active_power
        assert r.n == len(own)
        for percent in EXCEEDED_PERCENTS:
            value, q = r[f"kw_{percent}"], 1 - percent / 100
            assert (own == value).any()
            assert (own < value).mean() <= q + 0.005 and (own <= value).mean() >= q - 0.005
