"""Groups of near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Banding looks documents up in many tables, each keyed by several minhashes. Tensoring
takes a table's key from a pair: one of ``BANDS`` short keys of a first collection and
one of a second. ``BANDS`` squared tables then need only twice ``BANDS`` short keys.

1. One scan computes each document's short keys and a digest of its shingle set; equal
   sets become one class.
2. Classes that share a table key are joined to the smallest of them. The connected
   components of these candidates hold every pair that shares any table.
3. Within each component, full sets are compared block by block, so no link inside it
   is missed, and a component of any size is spread over tasks.
4. The components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.components import connected_components, spanning_links
from wattlens.llm.storage import store
from wattlens.llm.words import SPACED, distinct, mix, random_words, shingles, slices, split_words

#: Short keys in each collection, and minhashes in each short key. A pair at similarity 0.8 shares
#: a given short key with probability 0.8 ** 3, so all tables miss it once in about 20,000 times.
BANDS, ROWS = 15, 3
#: Documents and shingles compared at once; larger candidate components are split into blocks of about this many.
BLOCK, BLOCK_SHINGLES = 512, 1_000_000


def _short_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The short keys of both collections for each non-empty set: one row per set."""
    every = np.concatenate(sets)
    heads = np.cumsum([0, *map(len, sets[:-1])])
    values = (every >> np.uint64(32)).astype(np.uint32)
    seeds = random_words(2 * BANDS * ROWS, 7)
    keys = np.zeros((len(sets), 2 * BANDS), np.uint64)
    for i, seed in enumerate(seeds):
        turned = (values ^ np.uint32(seed & np.uint64(0xFFFFFFFF))) * np.uint32((seed >> np.uint64(32)) | np.uint64(1))
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        least = np.minimum.reduceat(turned, heads)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i + 1))
    return keys


def _sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    return distinct(shingles(split_words(texts, SPACED), shingle))


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and digest of its shingle set, and its short keys (none for an empty set)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part.column("text"), shingle)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, _short_keys([sets[i] for i in full]).view(np.int64), strict=True):
                        keys[i] = row
                digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "keys"],
                )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _candidates(classes: DataFrame) -> DataFrame:
    """Links from each class to the smallest class in each table they share.

    Short keys that no other class has are dropped before they are paired, so
    classes without likely partners enter no table.
    """
    short = classes.select("digest", F.posexplode("keys").alias("band", "key"))
    common = short.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1").select("band", "key")
    shared = short.join(common, ["band", "key"]).groupBy("digest").agg(F.collect_list(F.struct("band", "key")).alias("short"))
    first = F.filter("short", lambda s: s["band"] < BANDS)
    second = F.filter("short", lambda s: s["band"] >= BANDS)
    pairs = F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))
    tables = store(shared.select("digest", F.explode(pairs).alias("cell")), "table-keys")
    smallest = tables.groupBy("cell").agg(F.min("digest").alias("b"), F.count("*").alias("n")).where("n > 1")
    return tables.join(smallest, "cell").select(F.col("digest").alias("a"), "b").where("a != b").distinct()


def _linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least ``percent`` hundredths of their union."""
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, (1 << 22) // len(sets))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((len(sets), width), np.float32)
        present[row[a:b], column[a:b] - low] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes - common
    return np.nonzero(np.triu(100 * common.astype(np.float64) >= percent * union.astype(np.float64), 1))


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (``doc_id``, ``text``) linked by similar sets of word shingles.

    Words end at white space, A-Z lower-cased. Two documents are linked if their
    distinct ``shingle``-word runs have a Jaccard similarity of ``percent`` hundredths
    or more; a group is all that links reach. Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and
    ``kept`` (whether that is the row's own). A text with fewer words is one shingle;
    null texts and texts without words have none and stay alone. Repeated rows are
    copies of each other and all carry the same id. Other columns are ignored.
    """
    sketches = store(_sketches(docs, shingle), "sketches")
    full = sketches.where("digest is not null")
    classes = full.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.first("n_shingles").alias("n_shingles")
    )
    clusters = store(connected_components(_candidates(classes)), "clusters")
    candidates = clusters.withColumnRenamed("node", "digest").join(
        classes.select("digest", "doc_id", "n_shingles"), "digest"
    )
    volume = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = candidates.groupBy("component").agg(F.ceil(volume).cast("int").alias("blocks"))
    members = (
        candidates.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    )
    # Each pair of blocks meets in one group; a member goes to every pair that holds its block.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    texts = (
        docs.select("doc_id", "text")
        .join(members, "doc_id")
        .select("component", "digest", "text", "block", others)
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names, sets = [], []
        seen = set()
        for batch in table.to_batches():
            for part in slices(batch, "text"):
                for name, own in zip(part.column("digest").to_pylist(), _sets(part.column("text"), shingle), strict=True):
                    # A repeated doc_id may bring a text of another class.
                    if name not in seen and hashlib.blake2b(own, digest_size=16).digest() == name:
                        seen.add(name)
                        names.append(name)
                        sets.append(own)
        links = spanning_links(len(sets), *_linked(sets, percent)) if len(sets) > 1 else []
        return pa.table({"a": pa.array([names[x] for x, _ in links], pa.binary()), "b": pa.array([names[y] for _, y in links], pa.binary())})

    links = texts.select("component", "low", "high", "digest", "text").groupBy("component", "low", "high").applyInArrow(confirm, "a binary, b binary")
    groups = connected_components(links).withColumnRenamed("node", "digest")
    joined = classes.select("digest", "doc_id").join(groups, "digest", "left")
    joined = joined.withColumn("component", F.coalesce("component", "digest"))
    ids = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(ids, "component").select("digest", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
