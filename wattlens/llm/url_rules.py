"""Allow and block rules for URLs, kept in Bloom filter cascades.

A cascade answers "is this key listed?" exactly for every key of a known universe.
Its first Bloom filter holds the listed keys; the second holds the universe's keys
that the first takes for listed; the third the listed keys that the second takes
for those; and so on until a level makes no error. The answer for a key is the
parity of the first level that rejects it. The filters are a few bytes a rule, so
each task judges its URLs without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.storage import store
from wattlens.llm.words import mix

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Every rule that could fit, longest first: the host's last labels with the path's first characters."""
    parts = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    paths = F.filter(
        F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]), lambda p: p.isNotNull()
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(ordered, lambda s: s["key"]))


def _positions(first: np.ndarray, second: np.ndarray, level: int, bits: int, hashes: int) -> np.ndarray:
    """Bit positions of each key in a level: one row per hash function."""
    turns = np.arange(1, hashes + 1, dtype=np.uint64)[:, None] + np.uint64(level << 32)
    return mix(first + turns * (second | np.uint64(1))) % np.uint64(bits)


class Cascade:
    """Alternating Bloom filters; each level is its bits and its number of hash functions."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []

    def passes(self, level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether one level takes the keys for its own."""
        words, hashes = self.levels[level]
        at = _positions(first, second, level, len(words) * 64, hashes)
        return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the keys, given by two hashes, are listed."""
        listed, open_ = np.zeros(len(first), bool), np.arange(len(first))
        for level in range(len(self.levels)):
            open_ = open_[self.passes(level, first[open_], second[open_])]
            listed[open_] = level % 2 == 0
        return listed


def _unsigned(keys: pa.RecordBatch | pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """The two hashes of keys."""
    field = keys.column if isinstance(keys, pa.RecordBatch) else keys.field
    return field("h1").to_numpy().view(np.uint64), field("h2").to_numpy().view(np.uint64)


def _filter_words(keys: DataFrame, level: int, words: int, hashes: int) -> np.ndarray:
    """A filter of 64-bit words; tasks set their bits and Spark joins equal words, so the driver gets the filter alone."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(_positions(*_unsigned(batch), level, words * 64, hashes))
            mask = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(mask)], ["at", "mask"])

    out = np.zeros(words, np.uint64)
    for row in keys.mapInArrow(bits, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
        out[row["at"]] = np.array(row["mask"], np.int64).view(np.uint64)
    return out


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """A cascade that holds ``listed`` and none of ``others`` (distinct keys as hashes ``h1``, ``h2``).

    The first level's error rate follows the ratio of the two sizes, so about as many
    false positives as listed keys remain, and every later level halves them.
    """
    cascade, own, rest = Cascade(), listed, others
    count, foreign = own.count(), rest.count()
    while count:
        level = len(cascade.levels)
        rate = min(0.5, count * math.sqrt(0.5) / max(foreign, 1)) if level == 0 else 0.5
        hashes = max(1, round(-math.log2(rate)))
        words = math.ceil(count * hashes / math.log(2) / 64)
        cascade.levels.append((_filter_words(own, level, words, hashes), hashes))

        def taken(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(cascade.passes(level, *_unsigned(batch))))

        own, rest = store(rest.mapInArrow(taken, "h1 long, h2 long"), "url-filter"), own
        count = own.count()
    return cascade


def _two_hashes(key: Column | str) -> list[Column]:
    """Two independent hashes of a key, ``h1`` and ``h2``.

    A hash of several values goes through them in turn, so what makes the second differ comes first.
    """
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (``url``).

    ``rules`` have a lower-case ``host``, a ``path`` and a ``verdict``, allow or
    block. A rule fits its host and all subdomains where the url's path starts with
    the rule's path. The longest fitting rule decides, block before allow; without
    one the verdict is allow and ``rule`` is null, as for null urls and urls without
    ``://``. Columns of ``pages`` with the added names are replaced.
    """
    spark = pages.sparkSession
    bounds = rules.select(F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    parts = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    keys = _keys(F.col("host"), F.col("path"), bounds[0] or 1, sorted(bounds[1]))
    hashes = _two_hashes("key")
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    universe = store(parts.select(F.explode(keys).alias("key")).distinct().select(*hashes), "url-keys")
    cascades = {}
    for verdict in ("block", "allow"):
        own = store(listed.where(F.col("verdict") == verdict).select(*hashes).distinct(), "url-rules")
        cascades[verdict] = build_cascade(own, universe.join(own, ["h1", "h2"], "left_anti"))
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_keys")
            first, second = _unsigned(lists.flatten())
            block = shared.value["block"].contains(first, second)
            listed = block | shared.value["allow"].contains(first, second)
            ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            hits = np.append(np.flatnonzero(listed), len(listed))
            hit = hits[np.searchsorted(hits, ends[:-1])]
            found = hit < ends[1:]
            verdict = np.where(found & np.append(block, False)[hit], "block", "allow")
            place = pa.array(np.where(found, hit - ends[:-1] + 1, 0).astype(np.int32))
            rest = batch.drop_columns(["_keys"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, place, pa.array(verdict)], [*rest.schema.names, "_place", "verdict"]
            )

    hashed = F.transform(keys, lambda k: F.struct(*_two_hashes(k)))
    given = parts.drop("verdict", "rule", "_keys", "_place")
    fields = [*given.schema.fields, T.StructField("_place", T.IntegerType()), T.StructField("verdict", T.StringType())]
    judged = given.withColumn("_keys", hashed).mapInArrow(judge, T.StructType(fields))
    return judged.withColumn("rule", F.when(F.col("_place") > 0, F.get(keys, F.col("_place") - 1))).drop("_place")
