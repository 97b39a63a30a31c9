"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a ring
table. When shards are appended, a row either stays or moves to a new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.running import block_offsets
from wattlens.llm.storage import store


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: the last jump target below ``shards`` of its pseudo-random sequence."""
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return jump(F.xxhash64(key))


def number_in_shards(rows: DataFrame) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each ``shard``, however many rows it holds.

    Each task counts its own rows, which are stored; then only task totals are put
    in order. Repeated rows get slots of their own. ``shard`` must not be null, as
    ``shard_of`` never is; other columns may have any name, and a column ``slot`` is replaced.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            shard = pd.Series(batch.column("shard").to_numpy())
            place = shard.groupby(shard).cumcount() + shard.map(seen).fillna(0).astype("int64")
            for s, n in shard.value_counts().items():
                seen[s] = seen.get(s, 0) + n
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(batch), block, np.int32)), pa.array(place.to_numpy())],
                [*batch.schema.names, "block", "place"],
            )

    # The row travels as one column, so its names cannot clash with those added here.
    whole = rows.select("shard", F.struct(*[c for c in rows.columns if c.lower() != "slot"]).alias("row"))
    fields = [*whole.schema.fields, T.StructField("block", T.IntegerType()), T.StructField("place", T.LongType())]
    counted = store(whole.mapInArrow(count, T.StructType(fields)).withColumn("one", F.lit(1)), "shard-slots")
    slot = F.col("place") + F.col("block_offset")
    return counted.join(block_offsets(counted, "one", ["shard"]), ["shard", "block"]).select("row.*", slot.alias("slot"))


def write_shards(docs: DataFrame, key: str, shards: int, path: str) -> None:
    """Write whole rows to new Parquet folders ``shard=0`` and so on under ``path``, by the hash of ``key``.

    Rows with a null key share one shard. A column ``shard`` is replaced.
    """
    docs.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)
