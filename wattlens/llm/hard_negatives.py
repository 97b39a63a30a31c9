"""Hard negatives for contrastive training: rows of another label that score close to an anchor's own positives.

Scores are inner products of whole numbers, computed by the method of the Four Russians.
For every eight components an anchor gets a table with the sum of each subset of them.
The other rows are packed into bit planes, one byte per eight components and binary
digit, so a score is a shift and an addition for each digit of what the bytes look up.

All rows are scored against all anchors, tile by tile: a tile is one group of rows and
one group of anchors, both of bounded size. A first pass finds each anchor's best rows
of its own label, a second the best rows of other labels within reach of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.storage import store
from wattlens.llm.vector_codes import finite_vector

#: Units a component is measured in, and the greatest magnitude in those units; larger components count as this.
UNITS, LARGEST = 256, 1 << 22
#: Rows and anchors of a tile, and how many of each are scored at once so that tables and sums stay in the cache.
ROWS, ANCHORS = 4096, 1024
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 512, 128


def whole_units(vectors: np.ndarray) -> np.ndarray:
    """Components rounded down to whole units, with zeros added until eight divides their number."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * UNITS), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -vectors.shape[1] % 8)))


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Two's complement digits of all rows, the sign first: a byte per digit, eight components and row."""
    digits = int(np.maximum(rows, ~rows).max(initial=0)).bit_length() + 1
    planes = [np.packbits(((rows >> d) & 1).astype(np.uint8), axis=1, bitorder="little").T for d in reversed(range(digits))]
    return np.ascontiguousarray(np.stack(planes))


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For every eight components, the sum of each subset of them, for each anchor."""
    tables = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), kind)
    eights = anchors.T.reshape(-1, 8, len(anchors))
    for i in range(8):
        tables[:, 1 << i : 2 << i] = tables[:, : 1 << i] + eights[:, i, None]
    return tables


def scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner product of every row with every anchor, from subset sums."""
    out = np.empty((len(rows), len(anchors)), np.int64)
    if not out.size:
        return out
    planes = bit_planes(rows)
    bound = int(np.abs(anchors).sum(axis=1).max()) << len(planes)
    kind = np.int32 if bound < 1 << 31 else np.int64
    for low in range(0, len(anchors), ANCHORS_AT_ONCE):
        tables = subset_sums(anchors[low : low + ANCHORS_AT_ONCE], kind)
        for top in range(0, len(rows), ROWS_AT_ONCE):
            packed = planes[:, :, top : top + ROWS_AT_ONCE]
            total = np.zeros((packed.shape[2], tables.shape[2]), kind)
            found = np.empty_like(total)
            for digit, plane in enumerate(packed):
                total += total
                for table, places in zip(tables, plane, strict=True):
                    table.take(places, axis=0, out=found, mode="clip")
                    total += found
                if digit == 0:  # the sign counts as minus the greatest power of two
                    np.negative(total, out=total)
            out[top : top + ROWS_AT_ONCE, low : low + ANCHORS_AT_ONCE] = total
    return out


class _Side:
    """One side of a tile, in the order of its ids."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("vec_id").combine_chunks()
        self.ids = self.table["vec_id"].to_numpy()
        self.labels = self.table["label"].to_numpy()
        components = np.concatenate([chunk.flatten().to_numpy() for chunk in self.table["embedding"].chunks] or [[]])
        self.values = whole_units(components.reshape(len(table), -1) if len(table) else np.zeros((0, 8)))


def _tiles(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int):
    """Both sides grouped so that every group of rows meets every group of anchors once."""
    row_groups, anchor_groups = -(-n_rows // ROWS), -(-n_anchors // ANCHORS)

    def numbered(side: DataFrame, groups: int) -> DataFrame:
        return side.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))

    def every(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))

    left = numbered(rows, row_groups).withColumnRenamed("own", "rows").withColumn("anchors", every(anchor_groups))
    right = numbered(anchors, anchor_groups).withColumnRenamed("own", "anchors").withColumn("rows", every(row_groups))
    return left.groupBy("rows", "anchors").cogroup(right.groupBy("rows", "anchors"))


def _best(found: DataFrame, group: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the highest score, ties by the smaller id, numbered from 1."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that the condition ``anchors`` picks.

    Components are rounded down to 1/256 and a score is the inner product with the anchor;
    of equal scores the smaller ``vec_id`` comes first. An anchor's positives are its
    ``positives`` best other rows of the same label. For each of them the ``negatives``
    best rows of another label are returned whose score is ``low`` to ``high`` percent of
    the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. There may be fewer, or none, as always for
    a positive with a negative score.

    Rows without id or label take no part, nor do vectors that are null or empty, that
    hold a null or non-finite component, or whose length differs from that of the vector
    with the smallest id. A repeated ``vec_id`` counts once, with its smallest label and
    vector. Components beyond 16,384 count as that. Other columns are ignored.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector())
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", anchors.alias("is_anchor"))).alias("row"))
    rows = store(once.select("vec_id", "row.*"), "scored-vectors")
    first = rows.orderBy("vec_id").select(F.size("embedding").alias("n")).first()
    rows = rows.where(F.size("embedding") == (first.n if first else 0))
    chosen = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    n_rows, n_anchors = rows.count(), chosen.count()
    id_type = vectors.schema["vec_id"].dataType
    names = ["anchor_id", "positive_id", "positive_score"]
    pairs = T.StructType([T.StructField(n, T.LongType() if n.endswith("score") else id_type) for n in names])

    def own_label(left: pa.Table, right: pa.Table) -> pa.Table:
        near, wanted = _Side(left), _Side(right)
        found = []
        for label in np.unique(wanted.labels):
            of_label, asking = np.flatnonzero(near.labels == label), np.flatnonzero(wanted.labels == label)
            keys = _sort_keys(scores(near.values[of_label], wanted.values[asking]).T)
            keys[near.ids[of_label] == wanted.ids[asking, None]] = _NEVER
            for anchor, key in zip(asking, np.sort(keys, axis=1), strict=True):
                best = key[-positives:]
                best = best[best > _NEVER]
                row, score = _from_keys(best, len(of_label))
                found.append((np.full(len(best), wanted.ids[anchor]), near.ids[of_label[row]], score))
        return _as_table(found, names)

    positive = _tiles(rows, chosen, n_rows, n_anchors).applyInArrow(own_label, pairs)
    positive = _best(positive, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    lists = positive.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking_rows = store(chosen.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    names += ["negative_id", "negative_score"]
    triples = T.StructType([T.StructField(n, T.LongType() if n.endswith("score") else id_type) for n in names])

    def other_labels(left: pa.Table, right: pa.Table) -> pa.Table:
        near, wanted = _Side(left), _Side(right)
        keys = _sort_keys(scores(near.values, wanted.values).T)
        keys[near.labels == wanted.labels[:, None]] = _NEVER
        keys.sort(axis=1)
        found = []
        for anchor, key, own in zip(wanted.ids, keys, wanted.table["positives"].to_pylist(), strict=True):
            for positive in own:
                score = positive["positive_score"]
                # The least and the greatest score within reach, rounded inwards.
                bounds = np.array([-(-low * score // 100), high * score // 100 + 1]) * len(near.ids)
                start, end = np.searchsorted(key, bounds)
                row, reached = _from_keys(key[max(start, end - negatives) : end], len(near.ids))
                same = [np.full(len(row), value) for value in (anchor, positive["positive_id"], score)]
                found.append((*same, near.ids[row], reached))
        return _as_table(found, names)

    negative = _tiles(rows, asking_rows, n_rows, n_anchors).applyInArrow(other_labels, triples)
    best = _best(negative, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


_NEVER = np.iinfo(np.int64).min


def _sort_keys(scored: np.ndarray) -> np.ndarray:
    """One number for each score that sorts by score, then by the row's place from last to first."""
    count = scored.shape[1]
    return scored * count + np.arange(count - 1, -1, -1)


def _from_keys(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of sort keys."""
    return count - 1 - keys % max(count, 1), keys // max(count, 1)


def _as_table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [[] for _ in names]
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *c]) for n, c in zip(names, columns, strict=True)})
