"""Hard negatives against the full matrix of scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlens.llm import hard_negatives
from wattlens.llm.hard_negatives import mine_hard_negatives, scores

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows: list[tuple], every: int) -> set[tuple]:
    """Hard negatives of rows that are all usable, from all pairs."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    out = set()
    for anchor in np.flatnonzero(ids % every == 0):
        score = whole @ whole[anchor]
        order = np.lexsort((ids, -score))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            reach = (30 * score[positive] <= 100 * score) & (100 * score <= 90 * score[positive])
            for rank, i in enumerate([i for i in order if labels[i] != labels[anchor] and reach[i]][:10], 1):
                out.add((ids[anchor], ids[positive], rank, ids[i], score[positive], score[i]))
    return out


@pytest.mark.parametrize("components", [3, 20])
def test_scores_are_inner_products(components):
    draw = np.random.default_rng(components)
    for size in (3, 300, 1 << 22):
        rows, anchors = (np.pad(draw.integers(-size, size + 1, (n, components)), ((0, 0), (0, -components % 8))) for n in (700, 150))
        assert (scores(rows, anchors) == rows @ anchors.T).all()


def test_negatives_equal_the_full_matrix(spark, monkeypatch):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(5, 12))
    # Few distinct values make many ties.
    vectors = np.round(centres[draw.integers(0, 5, 300)] + draw.normal(size=(300, 12)), 1) / 4
    rows = [(i, v.tolist(), int(draw.integers(0, 4))) for i, v in enumerate(vectors)]
    want = expected(rows, 9)
    assert len(want) > 500
    for size in (4096, 60):
        monkeypatch.setattr(hard_negatives, "ROWS", size)
        monkeypatch.setattr(hard_negatives, "ANCHORS", size // 4)
        found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want


def test_unusable_and_repeated_rows(spark):
    a, b = [1.0, 0.0, 0.5], [0.5, 0.5, 0.0]
    rows = [
        (0, a, 1),
        (0, a, 1),
        (1, a, 1),
        (2, b, 2),
        (2, b, 2),
        (3, None, 2),
        (4, [], 2),
        (5, [None, 1.0, 0.0], 2),
        (6, [float("nan"), 1.0, 0.0], 2),
        (7, [float("inf"), 1.0, 0.0], 2),
        (8, b, None),
        (9, b[:2], 2),
        (None, b, 2),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS rank", "2 AS anchor_id")
    found = mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 81920, 32768)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
