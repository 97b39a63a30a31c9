"""Vector codes against plain Lloyd rounds over all pairs of parts and entries."""

from __future__ import annotations

import numpy as np
import pytest

from wattlens.llm import vector_codes
from wattlens.llm.jobs import coded_vectors
from wattlens.llm.vector_codes import CoverTree, codebooks_digest, encode_vectors, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of vectors in the order of their ids, without trees."""
    pieces = np.split(np.floor(vectors.astype(np.float64) * 1024).astype(np.int64), parts, axis=1)
    books = [piece[:entries].copy() for piece in pieces]

    def distances(k: int) -> np.ndarray:
        return ((pieces[k][:, None] - books[k][None]) ** 2).sum(axis=2)

    for _ in range(rounds):
        for k in range(parts):
            nearest = distances(k).argmin(axis=1)
            for entry in set(nearest.tolist()):
                books[k][entry] = pieces[k][nearest == entry].sum(axis=0) // (nearest == entry).sum()
    codes = np.stack([distances(k).argmin(axis=1) for k in range(parts)], axis=1)
    return codes, sum(distances(k).min(axis=1) for k in range(parts)), np.stack(books)


def clustered(seed: int, n: int, width: int) -> np.ndarray:
    """Tight clusters with copies, so that many subtrees have one nearest entry."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    vectors = centres[draw.integers(0, 12, n)] + draw.normal(size=(n, width)) * 0.02
    vectors[n // 2 :: 3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize("block", [1024, 7])
def test_codes_equal_plain_rounds(spark, monkeypatch, block):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    vectors = clustered(3, 400, 16)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    found, books = encode_vectors(spark.createDataFrame(rows[::-1], SCHEMA), parts=4, entries=20, rounds=3)
    codes, errors, expected = plain(vectors, 4, 20, 3)
    by_id = {r.vec_id: (r.codes, r.error) for r in found.collect()}
    assert by_id == {i: (codes[i].tolist(), errors[i]) for i in range(len(vectors))}
    assert (books == expected).all()


def test_whole_subtrees_are_assigned_at_once(monkeypatch):
    vectors = vector_codes.whole_units(clustered(5, 1000, 8), 1)
    tree = CoverTree.build(vectors)
    entries = vectors[:30]
    compared = []

    def counted(points, others):
        compared.append(len(points))
        return squared_distances(points, others)

    monkeypatch.setattr(vector_codes, "squared_distances", counted)
    codes, counts, sums = tree.assign(np.unique(entries // 3000, axis=0) * 3000)
    assert sum(compared) < len(tree.points) / 3
    nearest = squared_distances(vectors, np.unique(entries // 3000, axis=0) * 3000).argmin(axis=1)
    assert (codes[tree.nodes] == nearest).all()
    assert counts.sum() == len(vectors) and (sums.sum(axis=0) == vectors.sum(axis=0)).all()


def test_unusable_and_odd_rows(spark):
    one = [0.5, -0.25, 0.125, 1.0, 2.0]
    rows = [
        (0, None, 1),
        (1, [], 1),
        (2, [None, *one[1:]], 1),
        (3, [float("nan"), *one[1:]], 1),
        (4, [float("-inf"), *one[1:]], 1),
        (5, one, None),
        (6, one[:4], 1),
        (7, [1e30, *one[1:]], 1),
        (7, one, 2),
        (7, one, 2),
        (None, one, 3),
    ]
    found, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS codes", "1 AS error"))
    rows = found.collect()
    assert sorted((r.vec_id is None, r.vec_id or 0, r.error) for r in rows) == [(False, 5, 0), (False, 7, 0), (False, 7, 0), (False, 7, 0), (True, 0, 0)]
    assert books.shape == (4, 5, 2)
    nothing, books = encode_vectors(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == 0 and books is None


def test_job_writes_codes_in_hex_and_sums_errors_by_label(spark, tmp_path):
    vectors = clustered(8, 300, 8)
    rows = [(i, v.tolist(), None if i % 4 == 0 else i % 4) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain(vectors, 4, 256, 4)
    by_label = {k: int(sum(errors[k::4])) for k in range(4)}
    expected = {i: ("".join(f"{c:02x}" for c in codes[i]), int(errors[i]), by_label[i % 4]) for i in range(len(rows))}
    found = coded_vectors(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {codebooks_digest(books)}
