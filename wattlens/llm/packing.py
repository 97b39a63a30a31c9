"""Pack documents into fixed-length training sequences whose token mix follows target proportions.

Each source is a queue of its documents' tokens. Deficit round-robin serves the
queues window by window: a window grants every queue credit in proportion to its
target, the queue spends all whole tokens of it, and the unspent fraction (the
deficit) is carried to the next window. A queue that runs dry leaves its share to
the others. A backlogged queue has spent, after any number of windows, exactly the
whole part of all credit granted, so every task can place its own tokens from the
queue totals alone, and deficits carry over between tasks as well as windows.
Served tokens are laid end to end and cut into sequences, so only the last
sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.running import block_offsets
from wattlens.llm.storage import store
from wattlens.llm.tokens import encoder
from wattlens.llm.words import slices

#: Queue sizes held at once while tokens are placed, over all windows looked at.
CELLS = 2_000_000


class Schedule:
    """When deficit round-robin serves each token of each queue."""

    def __init__(self, totals: list[int], targets: list[float], window: int):
        self.totals = np.array(totals, dtype=np.float64)
        self.targets = np.array(targets, dtype=np.float64)
        self.window = window
        dry = self.totals / self.targets
        order = np.argsort(dry)
        left = np.append(np.cumsum(self.targets[order][::-1])[-2::-1], 0.0)  # targets of the queues that run dry later
        self.times = np.append(0.0, dry[order])
        served = np.cumsum(self.totals[order]) + dry[order] * left
        self.served = np.maximum.accumulate(np.append(0.0, served))
        self.served = np.minimum(self.served, self.totals.sum())

    def _given(self, windows: np.ndarray, totals: np.ndarray, targets: np.ndarray) -> np.ndarray:
        credit = np.interp(windows * float(self.window), self.served, self.times) * targets
        out = np.floor(np.minimum(totals, credit) + 1e-6)
        return np.where(windows * float(self.window) >= self.served[-1], totals, out).astype(np.int64)

    def spent(self, windows: np.ndarray) -> np.ndarray:
        """Tokens each queue has given by the start of each window: one row per window."""
        return self._given(windows[:, None], self.totals, self.targets)

    def spent_by(self, queue: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Tokens that each row's queue has given by the start of the row's window."""
        return self._given(windows, self.totals[queue], self.targets[queue])

    def _ahead(self, queue: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Stream position at which each row's queue is served in the row's window."""
        order = np.argsort(windows, kind="stable")
        distinct, first = np.unique(windows[order], return_index=True)
        first, out = np.append(first, len(order)), np.zeros(len(order), np.int64)
        step = max(1, CELLS // len(self.totals))
        for at in range(0, len(distinct), step):
            some = distinct[at : at + step]
            before = self.spent(some)
            given = self.spent(some + 1) - before
            served = before.sum(axis=1)[:, None] + np.cumsum(given, axis=1) - given
            rows = order[first[at] : first[at + len(some)]]
            out[rows] = served[np.searchsorted(some, windows[rows]), queue[rows]]
        return out

    def window_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The window that serves the token at ``position`` of ``queue``."""
        found = np.interp(position / self.targets[queue], self.times, self.served) // self.window
        found = found.astype(np.int64)
        while (late := self.spent_by(queue, found) > position).any():
            found -= late
        while (early := self.spent_by(queue, found + 1) <= position).any():
            found += early
        return found

    def place(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut runs of queue tokens where service moves on: run number, start in the run, length, stream position."""
        first, last = self.window_of(queue, start), self.window_of(queue, start + length - 1)
        run, step = _spread(last - first + 1)
        window, queue = first[run] + step, queue[run]
        before = self.spent_by(queue, window)
        low = np.maximum(start[run], before)
        high = np.minimum((start + length)[run], self.spent_by(queue, window + 1))
        some = high > low
        run, low, high = run[some], low[some], high[some]
        return run, low - start[run], high - low, self._ahead(queue[some], window[some]) + low - before[some]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each row number by its count, with the place in the repetition."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _queue_tokens(docs: DataFrame, queues: dict, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row per document with its ids and its place in its queue within the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, given = TaskContext.get().partitionId(), np.zeros(len(queues), np.int64)
        known = encoder(tokenizer_file)
        narrow = "<u2" if known.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, offsets = known.encode(part.column("text"))
                queue = np.array([queues[s] for s in part.column("source").to_pylist()], np.int32)
                lengths, before = np.diff(offsets) + 1, np.zeros(len(queue), np.int64)
                for q in np.unique(queue):
                    own = queue == q
                    ends = given[q] + np.cumsum(lengths[own])
                    before[own], given[q] = ends - lengths[own], ends[-1]
                made = [np.append(ids[a:b], end_id).astype(narrow).tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(queue),
                        pa.array(np.full(len(queue), block, np.int32)),
                        pa.array(before),
                        pa.array(lengths),
                        pa.array(made, pa.binary()),
                    ],
                    ["doc_id", "queue", "block", "before", "doc_tokens", "ids"],
                )

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("queue", T.IntegerType()),
            T.StructField("block", T.IntegerType()),
            T.StructField("before", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return docs.select("doc_id", "text", "source").mapInArrow(encode, schema)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 0,
    sequence_length: int = 1024,
    window_sequences: int = 64,
    targets: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``, ``source``) into sequences of ``sequence_length`` tokens.

    A document is the ids of its text and ``end_id``; it is cut where a sequence
    or its source's turn ends, and every token lies in exactly one piece. Each
    window of ``window_sequences`` sequences holds the sources in proportion to
    ``targets`` (default: their share of all tokens; a source without a target
    gets that share too), to within one token a source, while they last.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document, ``doc_tokens`` of the document, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` (little-endian unsigned 32-bit). A null or empty text is
    its end id alone; null sources form a source; repeated rows are packed each;
    other columns are ignored; an empty table gives no rows.
    """
    sources = docs.select("source").distinct().orderBy("source").collect()
    queues = {row.source: i for i, row in enumerate(sources)}
    tokens = store(_queue_tokens(docs, queues, tokenizer_file, end_id), "packing-tokens")
    sizes = {row.queue: row.total for row in tokens.groupBy("queue").agg(F.sum("doc_tokens").alias("total")).collect()}
    present = sorted(sizes)
    total = sum(sizes.values())
    wanted = {queues[s]: w for s, w in (targets or {}).items() if s in queues}
    shares = [wanted.get(q, sizes[q] / total) for q in present]
    schedule = Schedule([sizes[q] for q in present], shares, sequence_length * window_sequences) if present else None
    number = np.searchsorted(present, np.arange(len(queues)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield _pieces(batch.slice(at, 1000), schedule, number, sequence_length)

    schema = T.StructType(
        [
            docs.schema["doc_id"],
            *(T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )
    return tokens.join(block_offsets(tokens, "doc_tokens", ["queue"]), ["queue", "block"]).mapInArrow(cut, schema)


def _pieces(batch: pa.RecordBatch, schedule: Schedule, number: np.ndarray, sequence_length: int) -> pa.RecordBatch:
    queue = number[batch.column("queue").to_numpy()]
    start = batch.column("before").to_numpy() + batch.column("block_offset").to_numpy()
    doc_tokens = batch.column("doc_tokens").to_numpy()
    doc, begin, length, position = schedule.place(queue, start, doc_tokens)
    piece, step = _spread((position + length - 1) // sequence_length - position // sequence_length + 1)
    sequence = position[piece] // sequence_length + step
    low = np.maximum(position[piece], sequence * sequence_length)
    high = np.minimum((position + length)[piece], (sequence + 1) * sequence_length)
    doc, begin = doc[piece], begin[piece] + low - position[piece]
    kept = batch.column("ids").to_pylist()
    width = [len(ids) // n for ids, n in zip(kept, doc_tokens, strict=True)]
    ids = [
        np.frombuffer(kept[d], f"<u{width[d]}", n, s * width[d]).astype("<u4").tobytes()
        for d, s, n in zip(doc, begin, high - low, strict=True)
    ]
    columns = [begin, high - low, doc_tokens[doc], sequence, low % sequence_length]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns), pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
