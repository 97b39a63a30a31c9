"""Find passages of test questions and answers in training documents.

All test passages, as windows of consecutive normalised words, form an Aho-Corasick
automaton. It reads each document once, whatever the number of test items, and its
matches are mapped back to character offsets of the original text. Windows beyond what
a worker's memory should hold form further automata. Each reads all documents, and the
places that they find in a document are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wattlens.llm.storage import store
from wattlens.llm.text_columns import add_text_columns
from wattlens.llm.words import ALPHANUMERIC

#: UTF-8 bytes with A-Z lower-cased and every byte between words a space.
_NORMAL = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b] else 32 for b in range(256))
#: A hit place in characters (``start``, ``end``) and in words (``first``, ``stop``).
_PLACE = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "end", "first", "stop")])
_ADDED = ["n_words", "n_hit", "item_ids", "spans"]
_automata: dict[int, tuple] = {}


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Each distinct window of the items' words, as spaced bytes, with the items that have it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (item, b" ".join(words[i : i + size]))
                for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                if (words := (text or "").encode().translate(_NORMAL).split())
                for i in range(max(1, len(words) - size + 1))
            ]
            items, windows = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, batch.column("item_id").type), pa.array(windows, pa.binary())], ["item_id", "window"]
            )

    schema = T.StructType([benchmark.schema["item_id"], T.StructField("window", T.BinaryType())])
    found = benchmark.select("item_id", "text").mapInArrow(cut, schema)
    return found.groupBy("window").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def _automaton(shared) -> tuple:
    """This worker's automaton over the windows, and their words and items."""
    if id(shared) not in _automata:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for number, (window, _) in enumerate(shared.value):
            automaton.add_word(f" {window.decode('latin-1')} ", number)
        if len(automaton):
            automaton.make_automaton()
        _automata.clear()
        _automata[id(shared)] = shared, automaton, [(len(w) + 2, w.count(b" ") + 1, items) for w, items in shared.value]
    return _automata[id(shared)][1:]


def _scan(text: str | None, automaton, windows: list) -> tuple[int, int, list, list]:
    """Words, hit words, items found and hit spans (in characters and in words) of one text."""
    data = (text or "").encode()
    words = data.translate(_NORMAL).split()
    if not words or not len(automaton):
        return len(words), 0, [], []
    line = b" " + b" ".join(words) + b" "
    matches = [(end, number) for end, number in automaton.iter(line.decode("latin-1"))]
    if not matches:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends, numbers = np.array(matches).T
    size, count = np.array([windows[n][:2] for n in numbers]).T
    first = np.searchsorted(spaces, ends - size + 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + count, -1)
    hit = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    opens, closes = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:]) - 1
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], ALPHANUMERIC[raw], [False]])
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
    places = (characters[starts[opens]], characters[stops[closes]], opens, closes + 1)
    spans = [dict(zip(_PLACE.names, place, strict=True)) for place in zip(*(p.tolist() for p in places), strict=True)]
    items = set().union(*(windows[n][2] for n in set(numbers.tolist())))
    return len(words), int(hit.sum()), sorted(items), spans


def _joined(places: list) -> list:
    """The places of one text in order, those that touch or overlap as one."""
    out: list = []
    for start, end, first, stop in sorted(places, key=lambda place: place.first):
        if out and first <= out[-1][3]:
            if stop > out[-1][3]:
                out[-1] = (*out[-1][:1], end, out[-1][2], stop)
        else:
            out.append((start, end, first, stop))
    return out


def _scan_in_parts(docs: DataFrame, parts: int, scan: Callable[[DataFrame, int, list[str]], DataFrame], carry: list[str]) -> DataFrame:
    """Scan all documents for each part of the windows and join what is found in each row."""
    kept = [name for name in carry if name.lower() not in _ADDED]
    texts = [] if "text" in kept else ["text"]
    rows = store(docs.select(*kept, *texts, F.monotonically_increasing_id().alias("_row")), "scanned-documents")
    found = scan(rows, 0, ["_row"])  # the first part keeps all rows, for their number of words
    for part in range(1, parts):
        found = found.unionByName(scan(rows, part, ["_row"]).where("n_hit > 0"))
    join_places = F.udf(_joined, T.ArrayType(_PLACE))
    whole = (
        found.groupBy("_row")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
        .withColumn("spans", join_places("spans"))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"]))
    )
    return rows.join(whole, "_row").select(*kept, *_ADDED)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 13, max_windows: int = 250_000, carry: list[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every row of ``docs`` (``text``).

    Words are runs of letters and digits, A-Z lower-cased. A test item (``item_id``,
    ``text``) is found where ``size`` of its consecutive words occur, or all of them
    if it has fewer; items without words are never found. ``n_hit`` counts document
    words within such places, ``spans`` are the places as character offsets (end
    exclusive), overlapping ones joined. A null text has no words. Repeated rows and
    items are treated alike; columns with the added names are replaced; ``carry`` names
    the columns to keep (default: all).

    Every worker holds one automaton at a time, of about 2 kB a window. If there are more
    than ``max_windows`` distinct windows, the documents are stored and scanned once for
    each part of about so many; the result is the same.
    """
    windows = store(_windows(benchmark, size), "test-windows")
    parts = max(1, -(-windows.count() // max_windows))
    item = benchmark.schema["item_id"].dataType
    added = T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("item_ids", T.ArrayType(item)),
            T.StructField("spans", T.ArrayType(_PLACE)),
        ]
    )

    def scan(rows: DataFrame, part: int, carry: list[str] | None) -> DataFrame:
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast([(bytes(w.window), list(w["items"])) for w in own])

        def compute(texts: pa.Array) -> list[pa.Array]:
            automaton, known = _automaton(shared)
            found = zip(*(_scan(text, automaton, known) for text in texts.to_pylist()), strict=True)
            return [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(found, added.fields, strict=True)]

        return add_text_columns(rows, added, compute, carry)

    found = scan(docs, 0, carry) if parts == 1 else _scan_in_parts(docs, parts, scan, docs.columns if carry is None else carry)
    spans = F.transform("spans", lambda place: F.struct(place["start"].alias("start"), place["end"].alias("end")))
    return found.withColumn("spans", spans)


def contaminated(one_in: int = 20) -> Column:
    """Whether a document's words are hit at all, and at least one in ``one_in`` of them."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
