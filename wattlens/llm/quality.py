"""Quality classifier: naive Bayes support vectors over character and word-repeat n-grams.

A text is the set of n-grams it contains. Each n-gram's indicator is scaled by its
class log-count ratio, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent. Its margin becomes a probability by a
logistic curve fitted on rows held back from the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.storage import store
from wattlens.llm.text_columns import add_text_columns
from wattlens.llm.words import SPACED, mix, slices, split_words, text_bytes

#: Hashed n-grams are counted in this many buckets.
BUCKETS = 1 << 18


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text end to end, and where each text's features start.

    Features are byte trigrams, and marks for a word said three, five and nine times in a row.
    """
    data, bounds = text_bytes(texts)
    wide = data.astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = [np.zeros(0, np.uint64)]
    if len(data) > 2:
        grams = mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]) % np.uint64(BUCKETS)
        inside = owner[:-2] == owner[2:]
        found.append((owner[:-2].astype(np.uint64) * np.uint64(BUCKETS) + grams)[inside])
    words = split_words(texts, SPACED)
    word_owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    for mark, length in enumerate((3, 5, 9)):
        last = len(words.hashes) - length + 1
        if last > 0:
            same = word_owner[:last] == word_owner[length - 1 :]
            for k in range(1, length):
                same &= words.hashes[:last] == words.hashes[k : k + last]
            found.append(np.unique(word_owner[:last][same]).astype(np.uint64) * np.uint64(BUCKETS) + np.uint64(mark))
    keys = np.unique(np.concatenate(found))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1).astype(np.uint64) * np.uint64(BUCKETS))
    return (keys % np.uint64(BUCKETS)).astype(np.int32), starts


@dataclass
class QualityModel:
    """A weight per feature bucket, and the logistic curve from margins to probabilities."""

    weights: np.ndarray
    slope: float
    shift: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """How far each text lies on the good side; long texts count by the root of their number of features."""
        features, starts = indicators(texts)
        sums = np.append(0.0, np.cumsum(self.weights[features]))
        return (sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -500, 500)))


def fit(features: np.ndarray, starts: np.ndarray, good: np.ndarray, cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit the model to texts given by their features; a fifth of them sets the logistic curve."""
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(good)), counts)
    held = np.arange(len(good)) % 5 == 4
    use = ~held[owner]
    positive = np.bincount(features[use & good[owner]], minlength=BUCKETS) + 1.0
    negative = np.bincount(features[use & ~good[owner]], minlength=BUCKETS) + 1.0
    ratio = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    sign = np.where(good, 1.0, -1.0)
    weights, dual = np.zeros(BUCKETS), np.zeros(len(good))
    norms = np.array([(ratio[features[a:b]] ** 2).sum() for a, b in zip(starts[:-1], starts[1:], strict=True)]) * scale**2
    turns = np.random.default_rng(1)
    for _ in range(rounds):
        for i in turns.permutation(np.flatnonzero(~held & (norms > 0))):
            own = features[starts[i] : starts[i + 1]]
            values = ratio[own] * scale[i]
            gradient = sign[i] * (weights[own] @ values) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[own] += (new - dual[i]) * sign[i] * values
                dual[i] = new
    weights *= ratio
    sums = np.append(0.0, np.cumsum(weights[features]))
    margin = (sums[starts[1:]] - sums[starts[:-1]]) * scale
    slope, shift = _logistic(margin[held], good[held])
    return QualityModel(weights, slope, shift)


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits best, by Newton's method with a small penalty."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line, at = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ at, -30, 30)))
        slope = line.T @ (p - target) + 1e-3 * (at - [1.0, 0.0])
        bend = (line * (p * (1 - p))[:, None]).T @ line + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        at = at - step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
    return float(max(at[0], 1e-6)), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> QualityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    About ``max_rows`` labels, drawn at random, are used: more do not improve a linear
    model of this size. Other labels are ignored. Without texts of both classes every
    text scores the same: the one label seen, or 0.5.
    """
    usable = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Drawn and stored before the texts are joined, so that Spark need not shuffle the texts.
    drawn = store(usable.where(F.rand(7) < min(1.0, max_rows / max(usable.count(), 1))), "quality-labels")
    rows = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "quality")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, starts = indicators(part.column("text"))
                lists = pa.ListArray.from_arrays(starts.astype(np.int32), features)
                yield pa.RecordBatch.from_arrays([lists, part.column("quality")], ["features", "quality"])

    sample = rows.mapInArrow(extract, "features array<int>, quality int").toArrow()
    good = sample["quality"].to_numpy() == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(BUCKETS), 1.0, 0.0 if not len(good) else 30.0 if good.all() else -30.0)
    lists = sample["features"].combine_chunks()
    starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    return fit(lists.flatten().to_numpy(), starts, good)


def score_quality(docs: DataFrame, model: QualityModel, carry: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a row's whole ``text`` is good.

    Null and empty texts get the score of a text without features. A column named
    ``score`` is replaced; ``carry`` names the columns to keep (default: all).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = T.StructType().add("score", T.DoubleType())
    return add_text_columns(docs, added, lambda texts: [pa.array(shared.value.scores(texts))], carry)
