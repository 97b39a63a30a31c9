"""WARC archives of crawled pages: written as plain record streams, read back in parallel splits.

A record starts with a version line, but payloads may contain that line too. Tasks
that read a split cannot tell; they report every candidate record with the offset
where its successor would start. Pointer jumping from the start of each file then
keeps the records that a chain of successors reaches, and text between them is
payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm.storage import store

#: How the version line of every record starts, in versions 1.0 and 1.1.
MAGIC = "WARC/1."
_END = "\r\n\r\n"
#: What the standard calls a revisit record that repeats an earlier payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_HEAD = re.compile(rb"(?s)[01]\r\n((?:[^\r\n:]+:[^\r\n]*\r\n)+)\r\n")
_FIELD = re.compile(rb"([^\r\n:]+):[ \t]*([^\r\n]*)\r\n")
_FIELDS = "record_id string, record_type string, refers_to string, url string, digest string, payload binary, payload_bytes long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, without padding."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, crawled_at: str, revisit_bytes: int = 0) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to new files under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id is a response record with the payload; the others are revisit
    records that refer to it. A null html is an empty payload; a null url is empty;
    line ends in urls are escaped; repeated rows give a record each (those of the
    smallest id are all responses). ``crawled_at`` is the records' date.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), payload_digest(html.cast("binary")).alias("digest"))
    size = F.octet_length("html")
    copies = rows.where(size >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    # Stored, so that Spark knows its size and need not shuffle the payloads to join it while it is small.
    repeated = store(copies.where("copies > 1").select("digest", "first_id"), "repeated-payloads")
    revisit = F.coalesce(F.col("page_id") > F.col("first_id"), F.lit(False))
    link = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END)
    )
    block = F.concat(head, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{MAGIC}0\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {crawled_at}\r\nWARC-Target-URI: "),
        link,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {_SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit(_END),
        block,
    )
    rows.join(repeated, "digest", "left").select(record).write.option("lineSep", _END).text(path)


def _candidate(raw: bytes) -> tuple[dict[str, str], int, int] | None:
    """Header fields, where the block starts and its length, if a record may start here."""
    head = _HEAD.match(raw)
    if not head:
        return None
    fields = {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head[1])}
    length = fields.get("content-length", "")
    return (fields, head.end(), int(length)) if length.isdigit() and "warc-type" in fields else None


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The files cut at every version line, each piece with its split and its place there."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("value").cast("binary").alias("raw"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the bytes of each split: where each piece starts, how long it is, and where its successor would start."""
    at: dict[tuple[str, int], int] = {}
    for batch in batches:
        start, length, successor = [], [], []
        for raw, file, split in zip(*(batch.column(n).to_pylist() for n in ("raw", "file", "split")), strict=True):
            here = at.get((file, split), 0)
            found = _candidate(raw)
            start.append(here)
            length.append(len(raw) + len(MAGIC))
            successor.append(here + found[1] + found[2] + len(_END) + len(MAGIC) if found else -1)
            at[file, split] = here + length[-1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(x, pa.int64()) for x in (start, length, successor))],
            ["raw", "file", "split", "start", "length", "successor"],
        )


def _chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """Follow one file's successors from its start; return the pieces that are not a whole record by themselves."""
    pieces = pieces.sort_values(["split", "start"], ignore_index=True)
    ends = pieces["length"].cumsum().to_numpy()
    starts = ends - pieces["length"].to_numpy()
    successor = pieces["successor"].to_numpy()
    target = np.where(successor >= 0, starts - pieces["start"].to_numpy() + successor, -1)
    n = len(pieces)
    jump = np.searchsorted(starts, target)
    jump = np.append(np.where((jump < n) & (np.append(starts, -1)[np.minimum(jump, n)] == target), jump, n), n)
    next_record = jump.copy()
    reached = np.zeros(n + 1, bool)
    reached[1 if n > 1 else 0] = True  # the piece before the first version line is empty
    while True:
        known = reached.sum()
        reached[jump[np.flatnonzero(reached)]] = True
        jump = jump[jump]
        if reached.sum() == known and (jump == n).all():
            break
    owner = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    whole = reached[:n] & (np.append(reached[1:n], True)) & (next_record[:n] <= np.arange(1, n + 1).clip(max=n))
    alone = whole | (np.arange(n) == 0)
    out = pieces.loc[~alone, ["file", "split", "start"]]
    return out.assign(owner=owner[~alone], place=np.flatnonzero(~alone))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for raw in batch.column("raw").to_pylist():
            found = _candidate(raw)
            if not found:
                continue
            fields, start, length = found
            head, payload = b"", raw[start : start + length]
            if fields.get("content-type", "").lower().startswith("application/http"):
                head, _, payload = payload.partition(_END.encode())
            sizes = dict(_FIELD.findall(head + b"\r\n"))
            revisit = fields["warc-type"] == "revisit"
            rows.append(
                (
                    fields.get("warc-record-id"),
                    fields["warc-type"],
                    fields.get("warc-refers-to"),
                    fields.get("warc-target-uri"),
                    fields.get("warc-payload-digest"),
                    None if revisit else payload,
                    int(sizes.get(b"Content-Length", b"0")) if revisit else len(payload),
                )
            )
        names = [part.split()[0] for part in _FIELDS.split(", ")]
        types = [pa.string()] * 5 + [pa.binary(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files (versions 1.0 and 1.1) under ``path``, read in splits.

    The payload of an HTTP record is what follows the HTTP headers; that of any other, such
    as ``warcinfo``, is its whole block. Returns ``record_id``, ``record_type``, ``refers_to``, ``url``, ``digest``,
    ``payload`` (null for revisits) and ``payload_bytes`` (of the full payload).
    """
    pieces = _segments(spark, path)
    columns = "raw binary, file string, split long, start long, length long, successor long"
    placed = pieces.mapInArrow(_placed, columns)
    joined = (
        placed.select("file", "split", "start", "length", "successor")
        .groupBy("file")
        .applyInPandas(_chain, "file string, split long, start long, owner long, place long")
    )
    joined = store(joined, "warc-chains")
    if joined.isEmpty():
        return pieces.select("raw").mapInArrow(_parsed, _FIELDS)
    key = ["file", "split", "start"]
    alone = placed.join(joined, key, "left_anti").select("raw")
    parts = placed.join(joined, key).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("place", "raw"))).alias("parts"))
    glued = parts.select(F.expr("transform(parts, p -> p.raw)").alias("parts"))
    together = F.reduce(
        F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))),
        F.get("parts", F.lit(0)),
        lambda text, part: F.concat(text, F.lit(MAGIC).cast("binary"), part),
    )
    return alone.unionByName(glued.select(together.alias("raw"))).mapInArrow(_parsed, _FIELDS)
