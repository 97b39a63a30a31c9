"""Language identification by interpolated Kneser-Ney character models.

Each language has a character n-gram model. All models share one table per order: the
sorted hashes of the n-grams that any of them saw, with a log-probability per
language, so one lookup serves every language. A text gets the language with the
lowest cross-entropy per character. A text that even this language explains much
worse than its own training texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.storage import store
from wattlens.llm.text_columns import add_text_columns
from wattlens.llm.words import slices, text_bytes

#: Characters take 16 bits each, so an n-gram of three fits one integer; hashing multiplies it by an odd number.
_BITS, _SPREAD = np.uint64(16), np.uint64(0x9E3779B97F4A7C15)
_ALPHABET = 1 << 12
UNKNOWN = "und"


def _code(character: str) -> int:
    """A letter's lower-case form as a 16-bit code, 0 for other characters."""
    if not character.isalpha():
        return 0
    lower = ord(character.lower()[0])
    return lower if lower < 1 << 16 else 0xE000 + lower % 0x1900  # letters beyond the basic plane share a private range


_CODES = np.array([_code(chr(c)) for c in range(1 << 16)], np.uint64)


def _codes(points: np.ndarray) -> np.ndarray:
    """The code of every character."""
    out = _CODES[points & 0xFFFF]
    if (far := np.flatnonzero(points > 0xFFFF)).size:
        some, place = np.unique(points[far], return_inverse=True)
        out[far] = np.array([_code(chr(c)) for c in some], np.uint64)[place]
    return out


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every character of each text with the two before it, and where each text starts.

    Runs of characters that are not letters count as one break; what lies before a
    break does not matter to the letters after it.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    firsts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    codes = _codes(points)
    before = np.append(np.uint64(0), codes[:-1])
    before[firsts[:-1][firsts[:-1] < len(codes)]] = 0
    earlier = np.append(np.uint64(0), before[:-1])
    earlier[before == 0] = 0
    counted = (codes > 0) | (before > 0)
    grams = earlier << (_BITS + _BITS) | before << _BITS | codes
    return grams[counted], np.append(0, np.cumsum(counted))[firsts]


@dataclass
class HashTable:
    """Sorted hashes with a row of values each; the top bits of a hash say where to start looking."""

    hashes: np.ndarray
    values: np.ndarray
    shift: np.uint64 = field(init=False)
    starts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        bits = max(1, len(self.hashes).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.hashes >> self.shift, np.arange(1 << bits).astype(np.uint64)).astype(np.int32)
        self.hashes = np.append(self.hashes, np.uint64(0xFFFFFFFFFFFFFFFF))

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> HashTable:
        hashes = grams * _SPREAD
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each n-gram, and whether it is in the table."""
        hashes = grams * _SPREAD
        at = self.starts[hashes >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < hashes[behind]]
        known = (self.hashes[at] == hashes) & (at < len(self.values))
        return at, known


@dataclass
class LanguageModels:
    """Log-probabilities of characters after two, one and no others, and the weights of shorter contexts.

    ``thresholds`` holds the highest cross-entropy, apart from chance, that a language's
    own texts reach.
    """

    languages: list[str]
    orders: list[HashTable]
    backoffs: list[HashTable]
    unseen: np.ndarray
    thresholds: np.ndarray | None = None

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """One row per character, one column per language."""
        at, known = self.orders[2].find(grams)
        out = self.orders[2].values[np.where(known, at, 0)]
        missed = np.flatnonzero(~known)
        if len(missed):
            out[missed] = self._shorter(grams[missed], 1) + self._weight(grams[missed] >> _BITS, 1)
        return out

    def _shorter(self, grams: np.ndarray, order: int) -> np.ndarray:
        grams = grams & np.uint64((1 << (16 * (order + 1))) - 1)
        at, known = self.orders[order].find(grams)
        out = self.orders[order].values[np.where(known, at, 0)]
        missed = np.flatnonzero(~known)
        if len(missed):
            out[missed] = self.unseen if order == 0 else self._shorter(grams[missed], 0) + self._weight(grams[missed] >> _BITS, 0)
        return out

    def _weight(self, contexts: np.ndarray, order: int) -> np.ndarray:
        at, known = self.backoffs[order].find(contexts)
        return np.where(known[:, None], self.backoffs[order].values[np.where(known, at, 0)], 0)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: best language's number, its share of the probability, cross-entropy, if accepted, and length.

        Short texts vary more, so six standard errors of the mean are allowed for.
        """
        grams, starts = trigrams(texts)
        counts = np.diff(starts)
        length = np.maximum(counts, 1)
        logs = self.log_probabilities(grams) if len(grams) else np.zeros((0, len(self.languages)), np.float32)
        full = np.flatnonzero(counts)
        sums = np.zeros((len(counts), len(self.languages)))
        if len(full):
            sums[full] = np.add.reduceat(logs, starts[full], axis=0, dtype=np.float64)
        best = sums.argmax(axis=1)
        share = 1 / np.exp(np.minimum(sums - sums.max(axis=1, keepdims=True), 0)).sum(axis=1)
        entropy = -sums.max(axis=1) / length
        spread = np.zeros(len(counts))
        if len(full):
            own = logs[np.arange(len(grams)), np.repeat(best, counts)].astype(np.float64)
            squares = np.add.reduceat(own * own, starts[full]) / length[full]
            spread[full] = np.sqrt(np.maximum(squares - entropy[full] ** 2, 0))
        sure = entropy - 6 * spread / np.sqrt(length)
        accepted = np.ones(len(counts), bool) if self.thresholds is None else sure <= self.thresholds[best]
        return best, share, entropy, accepted, counts


def _interpolated(grams: np.ndarray, counts: np.ndarray) -> tuple:
    """A language's Kneser-Ney model: functions from n-grams of each order to probabilities and backoff weights."""
    tables = [(grams, counts)]
    for kept in (32, 16):  # shorter n-grams count the different characters seen before them
        shorter, types = np.unique(tables[-1][0] & np.uint64((1 << kept) - 1), return_counts=True)
        tables.append((shorter, types))
    tables.reverse()
    levels = []
    for keys, number in tables:
        ones, twos = (number == 1).sum(), (number == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        contexts, place = np.unique(keys >> _BITS, return_inverse=True)
        total = np.bincount(place, number)
        levels.append((keys, np.maximum(number - discount, 0) / total[place], contexts, discount * np.bincount(place) / total))

    def look(sorted_keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
        return np.where(sorted_keys[at] == wanted, values[at], missing)

    def weight(order: int, contexts: np.ndarray) -> np.ndarray:
        return look(levels[order][2], levels[order][3], contexts, 1.0)

    def probability(order: int, wanted: np.ndarray) -> np.ndarray:
        shorter = (
            np.full(len(wanted), 1 / _ALPHABET)
            if order == 0
            else probability(order - 1, wanted & np.uint64((1 << (16 * order)) - 1))
        )
        return look(levels[order][0], levels[order][1], wanted, 0.0) + weight(order, wanted >> _BITS) * shorter

    return probability, weight


def _build(counted: pa.Table) -> LanguageModels:
    """Models from the trigram counts of each language."""
    names = counted["lang"].to_numpy(zero_copy_only=False)
    grams, counts = counted["gram"].to_numpy().view(np.uint64), counted["n"].to_numpy()
    languages = sorted(set(names))
    models = []
    for language in languages:
        own = np.flatnonzero(names == language)
        own = own[np.argsort(grams[own])]
        models.append(_interpolated(grams[own], counts[own]))
    orders, backoffs = [], []
    for order in range(3):
        keys = np.unique(grams & np.uint64((1 << (16 * (order + 1))) - 1))
        orders.append(HashTable.of(keys, np.log(np.column_stack([p(order, keys) for p, _ in models]))))
        if order:
            contexts = np.unique(keys >> _BITS)
            backoffs.append(HashTable.of(contexts, np.log(np.column_stack([w(order, contexts) for _, w in models]))))
    nothing = np.zeros(1, np.uint64)
    unseen = np.log(np.array([w(0, nothing)[0] / _ALPHABET for _, w in models], np.float32))
    return LanguageModels(languages, orders, backoffs, unseen)


def fit_languages(labelled: DataFrame, texts_per_language: int = 2000) -> LanguageModels | None:
    """Learn every language in ``labelled`` (``text``, ``lang``); rows without either are ignored.

    About ``texts_per_language`` whole texts of each language, drawn at random, are
    used; a character model needs no more. Returns None if there is nothing to learn.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    # Stored, so that Spark knows its size and need not shuffle the texts to draw them.
    sizes = store(rows.groupBy("lang").count(), "language-sizes")
    share = F.lit(float(texts_per_language)) / F.col("count")
    sample = store(rows.join(sizes, "lang").where(F.rand(5) < share).select("lang", "text"), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, starts = trigrams(part.column("text"))
                langs, which = np.unique(part.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
                owner = np.repeat(which, np.diff(starts))
                for i, lang in enumerate(langs):
                    found, n = np.unique(grams[owner == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"],
                    )

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    if not len(table):
        return None
    models = _build(table)
    own = _judged(sample, models, ["lang"]).where(F.col("lang") == F.col("lang_pred"))
    level = F.percentile_approx("cross_entropy", 0.999, 10_000)
    limits = {r.lang: r.level for r in own.groupBy("lang").agg(level.alias("level")).collect()}
    # A tenth above nearly all training texts: texts of the language pass, foreign ones and noise do not.
    models.thresholds = np.array([1.1 * limits.get(name, np.inf) for name in models.languages])
    return models


_JUDGED = T.StructType()
_JUDGED.add("lang_pred", T.StringType()).add("score", T.DoubleType())
_JUDGED.add("cross_entropy", T.DoubleType()).add("accepted", T.BooleanType())


def _judged(docs: DataFrame, models: LanguageModels, carry: list[str] | None = None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(texts: pa.Array) -> list[pa.Array]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        best, share, entropy, accepted, counts = shared.value.judge(texts)
        empty = counts == 0
        return [
            pa.array(names[np.where(empty, len(names) - 1, best)], pa.string()),
            pa.array(np.where(empty, 0.0, share)),
            pa.array(entropy, mask=empty),
            pa.array(accepted & ~empty),
        ]

    return add_text_columns(docs, _JUDGED, judge, carry)


def identify_language(docs: DataFrame, models: LanguageModels | None, carry: list[str] | None = None) -> DataFrame:
    """Add the language of every row's whole ``text``; columns with the added names are replaced.

    ``lang_pred`` is a learned language, or ``und`` for texts without a letter, null
    texts and without models; ``score`` its probability among the learned ones;
    ``cross_entropy`` in nats a character (null for ``und``); ``accepted`` whether the
    text is like those the language was learned from. ``carry`` names the columns to
    keep (default: all).
    """
    if models is not None:
        return _judged(docs, models, carry)
    nothing = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}
    nothing |= {"cross_entropy": F.lit(None).cast("double"), "accepted": F.lit(False)}
    kept = [name for name in (docs.columns if carry is None else carry) if name.lower() not in nothing]
    return docs.select(*kept, *(value.alias(name) for name, value in nothing.items()))
