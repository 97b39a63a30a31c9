"""Links between embedding vectors of high cosine, by cross-polytope hashing.

A fast pseudo-random rotation (three rounds of sign flips and a Hadamard transform)
turns each vector; its hash is the axis, with sign, nearest to the result. A table's
bucket combines two such hashes. Near vectors may fall just across a border, so each
vector also enters the buckets of its next-best axes (multiprobe). Vectors that share
any bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.components import connected_components, spanning_links
from wattlens.llm.storage import store
from wattlens.llm.words import mix, random_words

#: Tables, and buckets that a vector enters in each. See ``tests`` for the recall at the default cosine.
TABLES, PROBES = 12, 2
#: Vectors of a bucket compared at once; larger buckets are split into blocks of about this many.
BLOCK = 1024


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation of rows whose length is a power of two."""
    n, width = vectors.shape
    for turn in range(3):
        signs = np.where(random_words(width, 100 * seed + turn) >> np.uint64(63), -1.0, 1.0)
        vectors = vectors * signs
        half = 1
        while half < width:
            pair = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def _best_axes(rotated: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest signed axes of each row, best first, and how far each falls behind the best."""
    size = np.abs(rotated)
    axes = np.argsort(-size, axis=1)[:, :count]
    rows = np.arange(len(rotated))[:, None]
    return axes * 2 + (rotated[rows, axes] < 0), size[rows, axes[:, :1]] - size[rows, axes]


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """Keys of the buckets each unit vector enters: ``TABLES * PROBES`` per row."""
    width = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    depth = min(PROBES, width)
    keys = []
    for table in range(TABLES):
        first, behind = _best_axes(_rotate(padded, 2 * table + 1), depth)
        second, behind2 = _best_axes(_rotate(padded, 2 * table + 2), depth)
        cost = (behind[:, :, None] + behind2[:, None, :]).reshape(len(vectors), -1)
        pick = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        rows = np.arange(len(vectors))[:, None]
        pair = first[rows, pick // depth].astype(np.uint64) << np.uint64(32) | second[rows, pick % depth].astype(np.uint64)
        keys.append(mix(pair * np.uint64(TABLES) + np.uint64(table)))
    return np.concatenate(keys, axis=1)


def _keys_by_length(unit: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``bucket_keys`` of rows padded to a common width, each by its own length, whatever rows share its batch."""
    keys = np.zeros((len(unit), TABLES * PROBES), np.uint64)
    for length in np.unique(lengths):
        of_length = lengths == length
        keys[of_length] = bucket_keys(unit[of_length, :length])
    return keys


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)


def _whole_groups(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``group`` into tables of whole groups, each table of about ``BLOCK`` rows or one larger group."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _group_starts(table, group)
        cuts = starts[np.unique(starts // BLOCK, return_index=True)[1]]
        for start, end in zip(cuts, cuts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1])  # its last group may go on in the next batch
    if rest is not None:
        yield rest


def _group_starts(table: pa.Table, group: list[str]) -> np.ndarray:
    """Positions where a new group begins, the first row included."""
    new = np.zeros(len(table), bool)
    new[0] = True
    for name in group:
        codes = table.column(name).combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows have one."""
    values, sizes = column.flatten(), np.diff(column.offsets.to_numpy())
    if len(column) and not column.null_count and not values.null_count and (sizes == sizes[0]).all():
        width = int(sizes[0])
        out = values.to_numpy().astype(np.float64).reshape(len(column), width)
    else:
        rows = [np.array(v, np.float64) if v is not None and None not in v else np.zeros(0) for v in column.to_pylist()]
        width = max(map(len, rows), default=0)
        out = np.zeros((len(rows), width))
        for i, row in enumerate(rows):
            out[i, : len(row)] = row
    with np.errstate(all="ignore"):
        out /= np.abs(out).max(axis=1, keepdims=True, initial=0)
        out /= np.sqrt((out * out).sum(axis=1, keepdims=True))
    usable = np.isfinite(out).all(axis=1) & (width > 0)
    return out, usable


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) of equal label and at least ``cosine``.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked to it),
    ``component_id`` (smallest ``vec_id`` that links reach) and ``kept`` (whether it is
    the row's own). Rows with a null label, and vectors that are null, empty, zero or
    hold a null or non-finite component, link with nothing; nor do vectors of different
    lengths. Equal vectors of a label
    are one class, compared once and counted in full. Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    same = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, usable = _unit(batch.column("embedding"))
            kept = batch.filter(pa.array(usable))
            keys = _keys_by_length(unit[usable], _lengths(kept.column("embedding")))
            lists = pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, lists], [*kept.schema.names, "keys"])

    schema = T.StructType([*same.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])
    classes = store(same.where("label is not null and embedding is not null").mapInArrow(enter, schema), "vector-keys")
    bucket = F.explode(F.array_distinct("keys")).alias("bucket")
    sizes = (
        classes.select("label", bucket)
        .groupBy("label", "bucket")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("label", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    # Each pair of blocks meets in one group; a vector goes to every pair that holds its block.
    blocks = (
        classes.select("label", "id", "copies", "embedding", bucket)
        .join(sizes, ["label", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )

    group = ["label", "bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, group):
            yield from _compare_groups(table, _group_starts(table, group), cosine)

    # Most buckets hold two or three vectors, so a task compares its sorted groups in one go.
    sorted_groups = blocks.repartition(*group).sortWithinPartitions(*group)
    found = store(sorted_groups.mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a != b").select("a", "b")).withColumnRenamed("node", "id")
    known = classes.select("label", "embedding", "id", "copies").join(counts, "id", "left").join(groups, "id", "left")
    linked = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return (
        rows.join(known, ["label", "embedding"], "left")
        .select("vec_id", linked.alias("n_links"), F.coalesce("component", "id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _compare_groups(table: pa.Table, starts: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each group of ``table``.

    Rows with ``a = b`` count the links found for a vector; the others join the
    vectors of a component by as few links as that takes.
    """
    ids, copies, block, low, high, bucket = (
        table.column(name).to_numpy() for name in ("id", "copies", "block", "low", "high", "bucket")
    )
    embedding = table.column("embedding").combine_chunks()
    unit, _ = _unit(embedding)
    lengths = _lengths(embedding)
    near = []
    for start, end in zip(starts, [*starts[1:], len(table)]):
        rows = unit[start:end]
        a, b = np.nonzero(np.triu(rows @ rows.T >= cosine, 1))
        a, b = a + start, b + start
        fits = lengths[a] == lengths[b]
        if low[start] != high[start]:  # pairs within a block are compared where the block meets itself
            fits &= block[a] != block[b]
        if fits.any():
            near.append((a[fits], b[fits]))
    if not near:
        return
    linked = np.unique(np.concatenate([side for pair in near for side in pair]))
    keys = _keys_by_length(unit[linked], lengths[linked]).view(np.int64)
    for a, b in near:
        nodes = np.unique(np.concatenate([a, b]))
        a, b = np.searchsorted(nodes, a), np.searchsorted(nodes, b)
        first = _first_meetings(keys[np.searchsorted(linked, nodes)], a, b, bucket[nodes[0]])
        a, b = a[first], b[first]
        links = np.bincount(a, copies[nodes[b]], len(nodes)) + np.bincount(b, copies[nodes[a]], len(nodes))
        some = np.flatnonzero(links)
        chain = np.array(spanning_links(len(nodes), a, b), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_pydict(
            {
                "a": np.concatenate([ids[nodes[some]], ids[nodes[chain[:, 0]]]]),
                "b": np.concatenate([ids[nodes[some]], ids[nodes[chain[:, 1]]]]),
                "links": np.concatenate([links[some].astype(np.int64), np.zeros(len(chain), np.int64)]),
            }
        )


def _first_meetings(keys: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """For which pairs of rows of ``keys`` the smallest shared key is ``bucket``, so that each pair counts in one bucket."""
    known, column = np.unique(keys, return_inverse=True)
    column = column.reshape(keys.shape)
    held = np.zeros((len(keys), len(known)), np.float32)
    held[np.arange(len(keys))[:, None], column] = 1
    held = held[:, (held.sum(axis=0) > 1) & (known < bucket)]
    return (held @ held.T)[a, b] == 0
