"""Vector links against the full cosine matrix."""

from __future__ import annotations

import numpy as np

from wattlens.llm import vector_links
from wattlens.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def clusters(seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    rows = []
    for c in range(40):
        centre = draw.normal(size=64)
        for _ in range(int(draw.integers(1, 12))):
            rows.append((centre + draw.normal(size=64) * 0.22).astype("f4").tolist())
    rows += [rows[3]] * 4 + [[2 * x for x in rows[3]]]
    return [(i, v, i % 2) for i, v in enumerate(rows)]


def expected(rows, cosine=0.93):
    unit = np.array([v for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in rows])
    linked = (unit @ unit.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for a, b in np.argwhere(linked):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    return linked.sum(axis=1).tolist(), group.tolist()


def test_links_and_components_equal_the_full_matrix(spark, monkeypatch):
    rows = clusters(1)
    for block in (1024, 3):
        monkeypatch.setattr(vector_links, "BLOCK", block)
        found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
        links, group = expected(rows)
        assert sum(links) > 100
        assert [found[i].n_links for i in range(len(rows))] == links
        assert [found[i].component_id for i in range(len(rows))] == group


def test_hashing_finds_pairs_at_the_threshold():
    draw = np.random.default_rng(4)
    a, other = draw.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    other -= (other * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    pairs = zip(vector_links.bucket_keys(a), vector_links.bucket_keys(b), strict=True)
    assert np.mean([bool(set(x) & set(y)) for x, y in pairs]) > 0.998


def test_unusable_vectors_link_with_nothing(spark):
    one = [1.0] + [0.0] * 7
    rows = [
        (0, None, 1),
        (1, [], 1),
        (2, [0.0] * 8, 1),
        (3, [0.0] * 8, 1),
        (4, [float("nan"), *one[1:]], 1),
        (5, [float("nan"), *one[1:]], 1),
        (6, [None, *one[1:]], 1),
        (7, one, None),
        (8, one, None),
        (9, one, 1),
        (10, one, 1),
        (11, [3.0, *one[1:]], 1),
        (12, [float("inf"), *one[1:]], 1),
    ]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (0, i) for i in range(13)} | {9: (2, 9), 10: (2, 9), 11: (2, 9)}
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_link_only_with_vectors_of_their_length(spark):
    short, long = [1.0] + [0.0] * 7, [1.0] + [0.0] * 63
    rows = [(0, short, 1), (1, long, 1), (2, [9.0, 0.1, *short[2:]], 1), (3, [9.0, 0.1, *long[2:]], 1), (4, long, 2)]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (1, 0), 1: (1, 1), 2: (1, 0), 3: (1, 1), 4: (0, 4)}
