"""Short codes for embedding vectors: each is cut into parts, and a part is stored as the number of a codebook entry.

The codebooks are learned by Lloyd's rounds, which assign every part to its nearest
entry and move each entry to the mean of its parts. A task keeps its parts in cover
trees, built once: a node stands for all points below it, and knows how far they reach
and what they add up to. Where the entry nearest to a node must by the triangle
inequality be nearest to all of them, the whole subtree is assigned at once from its
sums; only other nodes are opened. Components are integers, so the outcome does not
depend on the order of rows or machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.storage import store

#: Units a component is measured in, and the greatest magnitude in those units; larger components count as this.
UNITS, LARGEST = 1024, 1 << 26
#: Vectors that share their trees.
BLOCK = 1024
#: Each level of a tree reaches this much less far than the one above.
SHRINK = 1.3


def finite_vector(embedding: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def whole_units(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Components rounded down to whole units, with zeros added until ``parts`` divides their number."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * UNITS), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -vectors.shape[1] % parts)))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points and entries."""
    largest = max(1, int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating-point products are faster and exact while every sum stays below 2 ** 53.
    kind = np.float64 if 4 * largest**2 * points.shape[1] < 1 << 53 else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(axis=1)


@dataclass
class CoverTree:
    """Distinct points, coarse levels first; ``below``, ``totals`` and ``reach`` describe each node's subtree, itself included."""

    points: np.ndarray
    copies: np.ndarray
    parents: np.ndarray
    levels: np.ndarray
    below: np.ndarray
    totals: np.ndarray
    reach: np.ndarray
    nodes: np.ndarray  # the node of each of the rows that the tree was built from

    @classmethod
    def build(cls, rows: np.ndarray) -> CoverTree:
        points, nodes, copies = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        apart = np.sqrt(np.maximum(squared_distances(points, points), 0).astype(np.float64))
        # Taking the point farthest from those taken before gives the nets of all levels in one order.
        order, gaps = np.zeros(len(points), np.int64), np.full(len(points), np.inf)
        nearest = apart[0].copy()
        for i in range(1, len(points)):
            order[i] = nearest.argmax()
            gaps[i] = nearest[order[i]]
            np.minimum(nearest, apart[order[i]], out=nearest)
        levels = np.zeros(len(points), np.int64)
        levels[1:] = 1 + np.floor(np.log(gaps[1:2] / gaps[1:]) / np.log(SHRINK)).astype(np.int64)
        apart, points, copies = apart[order][:, order], points[order], copies[order]
        parents = np.zeros(len(points), np.int64)
        ranges = [(s.start, s.stop) for s in _level_slices(levels)]
        for start, end in ranges[1:]:
            parents[start:end] = apart[start:end, :start].argmin(axis=1)
        below, totals, reach = copies.copy(), points * copies[:, None], np.zeros(len(points))
        for start, end in reversed(ranges[1:]):
            np.add.at(below, parents[start:end], below[start:end])
            np.add.at(totals, parents[start:end], totals[start:end])
        some = above = np.arange(1, len(points))
        while len(some):
            above = parents[above]
            np.maximum.at(reach, above, apart[above, some])
            some, above = some[above > 0], above[above > 0]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(points, copies, parents, levels, below, totals, reach, place[nodes.ravel()])

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entry of every node (the first of equal ones), and the count and sum of the points of each entry."""
        codes, settled = np.zeros(len(self.points), np.int64), np.zeros(len(self.points), bool)
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        for level in _level_slices(self.levels):
            nodes = np.arange(level.start, level.stop)
            parents = self.parents[nodes]
            done = settled[parents]
            codes[nodes[done]], settled[nodes[done]] = codes[parents[done]], True
            nodes = nodes[~done]
            if not len(nodes):
                continue
            squares = squared_distances(self.points[nodes], entries)
            best = squares.argmin(axis=1)
            codes[nodes] = best
            inner = np.flatnonzero(self.reach[nodes] > 0)
            if len(inner) and len(entries) > 1:
                two = np.sqrt(np.partition(squares[inner], 1, axis=1)[:, :2].astype(np.float64))
                # A small margin covers the rounding of the roots.
                settled[nodes[inner]] = two[:, 1] - two[:, 0] > 2.000001 * self.reach[nodes[inner]] + 1e-6
            whole = settled[nodes]
            np.add.at(counts, best, np.where(whole, self.below[nodes], self.copies[nodes]))
            own = self.points[nodes] * self.copies[nodes, None]
            np.add.at(sums, best, np.where(whole[:, None], self.totals[nodes], own))
        return codes, counts, sums


def _level_slices(levels: np.ndarray) -> list[slice]:
    """The nodes of each level, which lie next to each other."""
    cuts = [0, *(np.flatnonzero(np.diff(levels)) + 1).tolist(), len(levels)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


_TREE_ARROW = pa.struct([(f.name, pa.list_(pa.float64() if f.name == "reach" else pa.int64())) for f in fields(CoverTree)])
_TREE_SQL = T.StructType(
    [T.StructField(f.name, T.ArrayType(T.DoubleType() if f.name == "reach" else T.LongType())) for f in fields(CoverTree)]
)


def _read_trees(stored: pa.StructArray) -> list[CoverTree]:
    """The trees of one block, one for each part."""
    trees = []
    for i in range(len(stored)):
        flat = {f.name: stored.field(f.name)[i].values.to_numpy() for f in fields(CoverTree)}
        for name in ("points", "totals"):
            flat[name] = flat[name].reshape(len(flat["copies"]), -1)
        trees.append(CoverTree(**flat))
    return trees


def _grow_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors: their ``vec_id`` and ``label``, and a tree for each part position."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = batch.slice(start, BLOCK)
                values = block.column("embedding").flatten().to_numpy().reshape(len(block), -1)
                pieces = np.split(whole_units(values, parts), parts, axis=1)
                trees = [{k: v.ravel() for k, v in vars(CoverTree.build(piece)).items()} for piece in pieces]
                names = [pa.ListArray.from_arrays([0, len(block)], block.column(c)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*names, pa.array([trees], pa.list_(_TREE_ARROW))], ["vec_id", "label", "trees"])

    named = [T.StructField(c, T.ArrayType(vectors.schema[c].dataType)) for c in ("vec_id", "label")]
    schema = T.StructType([*named, T.StructField("trees", T.ArrayType(_TREE_SQL))])
    return vectors.select("vec_id", "label", "embedding").mapInArrow(grow, schema)


def _first_codebooks(vectors: DataFrame, entries: int, parts: int) -> tuple[int, np.ndarray | None]:
    """Length of the vectors, and the parts of those with the smallest ids."""
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = vectors.orderBy(*order).limit(entries).select("embedding").collect()
    if not first:
        return 0, None
    length = len(first[0].embedding)
    if any(len(row.embedding) != length for row in first):
        first = vectors.where(F.size("embedding") == length).orderBy(*order).limit(entries).select("embedding").collect()
    whole = whole_units(np.array([row.embedding for row in first]), parts)
    return length, np.stack(np.split(whole, parts, axis=1))


def _moved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry at the mean of the parts nearest to it, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of each entry the number of its parts, then their sum.
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for batch in batches:
            for stored in batch.column("trees"):
                for part, tree in enumerate(_read_trees(stored.values)):
                    _, counts, sums = tree.assign(codebooks[part])
                    totals[part, :, 0] += counts
                    totals[part, :, 1:] += sums
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": places, "total": totals.ravel()[places]})

    found = trees.select("trees").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    table = found.toArrow()
    totals = np.zeros(parts * entries * (1 + width), np.int64)
    totals[table["place"].to_numpy()] = table["total"].to_numpy()
    totals = totals.reshape(parts, entries, 1 + width)
    means = totals[:, :, 1:] // np.maximum(totals[:, :, :1], 1)
    return np.where(totals[:, :, :1] > 0, means, codebooks)


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks.

    Components are rounded down to 1/1024. The codebooks (part, entry, component) start
    as the parts of the ``entries`` vectors with the smallest ids and take ``rounds``
    rounds. Returns one row per vector: ``vec_id``, ``label``, ``codes`` (the entry's
    number for each part, the first of equally near ones) and ``error`` (squared
    distance to the entries, in squared units).

    Left out are vectors that are null or empty, that hold a null or non-finite
    component, or whose length is not that of the vector with the smallest id. Repeated
    rows each count. Without usable vectors the codebooks are None. Components beyond
    65,536 count as that. Other columns are ignored.
    """
    usable = vectors.where(finite_vector())
    length, codebooks = _first_codebooks(usable, entries, parts)
    ids = [vectors.schema["vec_id"], vectors.schema["label"]]
    schema = T.StructType([*ids, T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    trees = store(_grow_trees(usable.where(F.size("embedding") == length), parts), "cover-trees")
    for _ in range(rounds):
        codebooks = _moved(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, labels, stored in zip(*(batch.column(c) for c in ("vec_id", "label", "trees")), strict=True):
                codes, error = [], 0
                for part, tree in enumerate(_read_trees(stored.values)):
                    nearest, _, _ = tree.assign(codebooks[part])
                    away = ((tree.points - codebooks[part][nearest]) ** 2).sum(axis=1)
                    codes.append(nearest[tree.nodes])
                    error = error + away[tree.nodes]
                flat = np.column_stack(codes).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(0, flat.size + 1, parts, dtype=np.int32), flat.ravel())
                yield pa.RecordBatch.from_arrays([names.values, labels.values, lists, pa.array(error)], schema.names)

    return trees.mapInArrow(encode, schema), codebooks


def codebooks_digest(codebooks: np.ndarray | None) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers with commas between."""
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
