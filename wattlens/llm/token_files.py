"""Token ids of a corpus as ORC files in document order.

ORC stores the ids with integer run-length encoding, in stripes that tasks read
on their own; row indexes and Bloom filters on the document id let a lookup skip
stripes and row groups without such documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.running import block_offsets
from wattlens.llm.tokens import encoder
from wattlens.llm.words import slices

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode whole texts (``doc_id``, ``text``) and write them to new ORC files under ``path``.

    Rows are in ascending ``doc_id`` order over all files, null ids first. Each has
    ``doc_id``, ``n_tokens``, ``ids`` with ``end_id`` last, ``block`` (its file's
    place in the order) and ``before`` (ids ahead of it in that file). A null or
    empty text is its end id alone; repeated rows are kept; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, offsets = encoder(tokenizer_file).encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.full(len(part), block, np.int32)),
                        pa.array(before + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32)),
                    ],
                    ["doc_id", "block", "before", "n_tokens", "ids"],
                )
                before += len(ids)

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("block", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))  # repeated ids are spread by their texts
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(encode, schema).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    With ``doc_ids``, only stripes and row groups that may hold those documents are read.
    """
    files = spark.read.orc(path)
    chosen = files if doc_ids is None else files.where(F.col("doc_id").isin(doc_ids))
    offsets = block_offsets(files, "n_tokens")
    return chosen.join(offsets, "block").select(
        "doc_id", (F.col("before") + F.col("block_offset")).alias("start"), "n_tokens", "ids"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers, in place of ``ids``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].astype("<i4", copy=False)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            rest = batch.drop_columns(["ids"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(sums, pa.int64())], [*rest.schema.names, "ids_crc32"])

    kept = [field for field in tokens.schema.fields if field.name != "ids"]
    return tokens.mapInArrow(check, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
