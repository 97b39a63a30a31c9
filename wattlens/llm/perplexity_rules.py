"""Quality rules for documents: counts of words, symbols and repeats, and a perplexity band for each language.

Every language gets a modified Kneser-Ney model of character four-grams. Spark counts
them over all texts and works out their probabilities; every character counts as itself,
but white space. The most frequent four-grams lie in sorted hash arrays in every worker;
what texts have of the others is looked up by a join. Texts whose perplexity is far
below the language's usual one repeat themselves; texts far above it are noise or
another language. The usual perplexity, and how far texts of a given length stray from
it, are medians over all documents of the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.llm.language_id import HashTable
from wattlens.llm.storage import store
from wattlens.llm.words import SPACED, byte_class, mix, shingles, slices, split_words, text_bytes, word_starts

#: Characters are UTF-16 units, so that a four-gram fits 64 bits whatever the script.
ORDER, UNIT = 4, 16
#: Four-grams held by every worker, at about 20 bytes each.
MOST_SHARED = 4_000_000
#: How many usual deviations from the language's median a text may stray.
BAND = 5.0
#: Fewest words of a good text, and the greatest percentage of its words in repeated windows of eight.
LEAST_WORDS, REPEATED_PERCENT, WINDOW = 20, 30, 8

_SIGNS = np.zeros(256, bool)
_SIGNS[list(b"#*$%&|<>")] = True
_LINES = byte_class(b"\n")


_SYMBOL = np.array([0 if chr(c).isspace() or chr(c) < " " else c for c in range(1 << UNIT)], np.uint64)


def four_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every UTF-16 unit of each text with the three before it, and where each text starts; white space counts once."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    symbols = _SYMBOL[np.frombuffer(data.tobytes().decode().encode("utf-16-le"), np.uint16)]
    # Characters of four bytes have two units.
    firsts = np.append(0, np.cumsum(((data & 0xC0) != 0x80).astype(np.int64) + (data >= 0xF0)))[bounds]
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    counted = symbols > 0
    counted[1:] |= (symbols[:-1] > 0) & (owner[1:] == owner[:-1])
    symbols, starts = symbols[counted], np.append(0, np.cumsum(counted))[firsts]
    place = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    grams = symbols.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(place[back:] >= back, symbols[:-back], np.uint64(0)) << np.uint64(UNIT * back)
    return grams, starts


def _language() -> Column:
    """The language as a key that is never null, so that texts without one form a language of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))


def _groups(column: pa.Array) -> tuple[list, np.ndarray]:
    """The distinct values of a column and the number of each row's."""
    coded = column.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def count_four_grams(docs: DataFrame) -> DataFrame:
    """How often (``n``) each language (``lang``) has each four-gram (``gram``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, starts = four_grams(part.column("text"))
                names, which = _groups(part.column("lang"))
                owner = np.repeat(which, np.diff(starts))
                for i, lang in enumerate(names):
                    found, n = np.unique(grams[owner == i] if len(names) > 1 else grams, return_counts=True)
                    columns = {"lang": pa.array([lang] * len(found), pa.string()), "gram": found.view(np.int64), "n": n}
                    yield pa.RecordBatch.from_pydict(columns)

    counted = docs.select(_language().alias("lang"), "text").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _discounted(level: DataFrame) -> DataFrame:
    """Add ``taken``, what each count gives up to n-grams not seen: by language, for counts of one, two and more."""
    seen = [F.greatest(F.count_if(F.col("n") == n), F.lit(1)) for n in (1, 2, 3, 4)]
    share = seen[0] / (seen[0] + 2 * seen[1])
    discounts = [F.least(F.greatest(n - (n + 1) * share * seen[n] / seen[n - 1], F.lit(0.1)), F.lit(n - 0.1)) for n in (1, 2, 3)]
    of_language = level.groupBy("lang").agg(F.array(*discounts).alias("discounts"))
    taken = F.element_at("discounts", F.least("n", F.lit(3)).cast("int"))
    return level.join(F.broadcast(of_language), "lang").withColumn("taken", taken).drop("discounts")


def kneser_ney(counted: DataFrame) -> DataFrame:
    """Modified Kneser-Ney model from the counts of ``count_four_grams``: adds ``probability``.

    That is the probability of an n-gram's last character after the others.
    """
    levels = [counted.select("lang", "gram", "n")]
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters seen before them
        shorter = F.col("gram").bitwiseAND(F.lit((1 << UNIT * order) - 1)).alias("gram")
        levels.append(levels[-1].select("lang", shorter).groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")))
    found = None
    for order, level in enumerate(reversed(levels)):
        alike = Window.partitionBy("lang", "context")
        level = _discounted(level).withColumn("context", F.shiftrightunsigned("gram", UNIT))
        level = level.withColumns({"total": F.sum("n").over(alike), "left": F.sum("taken").over(alike)})
        if found is None:
            level = level.withColumn("below", 1 / F.count(F.lit(1)).over(alike))
        else:
            below = found.select("lang", F.col("gram").alias("shorter"), F.col("probability").alias("below"))
            level = level.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << UNIT * order) - 1))).join(below, ["lang", "shorter"])
        probability = (F.col("n") - F.col("taken") + F.col("left") * F.col("below")) / F.col("total")
        found = level.select("lang", "gram", "n", probability.alias("probability"))
    return found


def _shared(model: DataFrame, most: int) -> tuple[dict[str, HashTable], bool]:
    """The most frequent four-grams of a model, at most ``most``, by language; and whether these are all."""
    sizes = model.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = 64, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row.power
    frequent = model.where(F.floor(F.log2("n")) >= least).select("lang", "gram", "bits").toArrow()
    names, which = _groups(frequent["lang"].combine_chunks())
    grams, bits = frequent["gram"].to_numpy().view(np.uint64), frequent["bits"].to_numpy()
    return {name: HashTable.of(grams[which == i], bits[which == i]) for i, name in enumerate(names)}, held <= most


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags of each text are set."""
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether its text has it twice or more, and whether it is not the first of its kind there."""
    both = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, kind, copies = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(both), bool)
    later[first] = False
    return copies[kind] > 1, later


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their characters, signs like ``#`` and ``|``, repeated lines, and words in repeated windows."""
    data, bounds = text_bytes(texts)
    texts_of = np.arange(len(texts))
    inside, _ = word_starts(data, bounds, SPACED)
    words = split_words(texts, SPACED, fold=False)
    n_words = np.diff(words.offsets)

    lines, (_, line_starts) = split_words(texts, _LINES, fold=False), word_starts(data, bounds, _LINES)
    dup_lines = np.zeros(len(texts), np.int64)
    if len(line_starts):
        spoken = np.logical_or.reduceat(inside, line_starts)
        owner = np.repeat(texts_of, np.diff(lines.offsets))[spoken]
        dup_lines = np.bincount(owner[_repeated(owner, lines.hashes[spoken])[1]], minlength=len(texts))

    windows = shingles(words, WINDOW)
    owner = np.repeat(texts_of, np.diff(windows.offsets))
    starts = words.offsets[owner] + np.arange(len(owner)) - windows.offsets[owner]
    again = starts[_repeated(owner, windows.hashes)[0] & (n_words[owner] >= WINDOW)]
    edges = np.bincount(again, minlength=len(words.hashes) + 1) - np.bincount(again + WINDOW, minlength=len(words.hashes) + 1)
    return {
        "n_words": n_words,
        "word_chars": _per_text(inside & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": _per_text(_SIGNS[data], bounds),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _per_text(np.cumsum(edges)[:-1] > 0, words.offsets),
    }


FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measure(docs: DataFrame, models: dict[str, HashTable], carry: Sequence[str]) -> DataFrame:
    """The features of every text, its length in characters, their bits in the model of its language, and four-grams not held there."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    given = docs.select(*carry, _language().alias("_lang"), F.col("text").alias("_text"))
    kept = given.schema.fields[:-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column("_text")
                found = text_features(texts)
                grams, starts = four_grams(texts)
                names, which = _groups(part.column("_lang"))
                length, bits, missed = np.diff(starts), np.zeros(len(grams), np.float32), np.ones(len(grams), bool)
                owner = np.repeat(which, length)
                for i, lang in enumerate(names):
                    own = np.flatnonzero(owner == i)
                    if len(own) and lang in shared.value:
                        at, known = shared.value[lang].find(grams[own])
                        bits[own[known]], missed[own] = shared.value[lang].values[at[known]], ~known
                total = np.diff(np.append(0, np.cumsum(bits, dtype=np.float64))[starts])
                rest = pa.ListArray.from_arrays(np.append(0, np.cumsum(missed))[starts].astype(np.int32), grams[missed].view(np.int64))
                columns = [*part.columns[:-1], *(pa.array(found[name], pa.int64()) for name in FEATURES), pa.array(length), pa.array(total), rest]
                yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), *FEATURES, "_length", "_total", "_rest"])

    added = [*(T.StructField(name, T.LongType()) for name in FEATURES), T.StructField("_length", T.LongType())]
    added += [T.StructField("_total", T.DoubleType()), T.StructField("_rest", T.ArrayType(T.LongType()))]
    return given.mapInArrow(measure, T.StructType([*kept, *added]))


def _with_bits(docs: DataFrame, carry: Sequence[str], most_shared: int) -> DataFrame:
    """The features of every text and ``_bits``, its mean bits a character in the model of its language."""
    model = kneser_ney(store(count_four_grams(docs), "four-gram-counts"))
    model = store(model.select("lang", "gram", "n", (-F.log2("probability")).cast("float").alias("bits")), "four-gram-model")
    models, complete = _shared(model, most_shared)
    found = store(_measure(docs, models, carry).withColumn("_row", F.monotonically_increasing_id()), "document-features")
    total = F.col("_total")
    if not complete:
        rest = found.select("_row", F.col("_lang").alias("lang"), F.explode("_rest").alias("gram")).join(model, ["lang", "gram"])
        found = found.join(rest.groupBy("_row").agg(F.sum("bits").alias("_late")), "_row", "left")
        total = total + F.coalesce("_late", F.lit(0.0))
    bits = F.when(F.col("_length") > 0, total / F.col("_length")).alias("_bits")
    found = found.select(*carry, "_lang", *FEATURES, "_length", bits)
    return found if complete else store(found, "document-perplexities")


def judge_documents(docs: DataFrame, carry: Sequence[str] = ("doc_id",), most_shared: int = MOST_SHARED) -> DataFrame:
    """Count rules and perplexity bands for every whole text of ``docs`` (``text``, ``lang``).

    Returns the columns ``carry`` and per row: ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (signs such as ``#`` and ``|``), ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words in eight-word windows that
    the text has twice or more), ``base_failed`` (fewer than 20 words, or over 30% of them
    repeated), ``perplexity`` (per character; null without text), ``least_perplexity`` and
    ``most_perplexity`` (the band of the language for a text of this length) and ``kept``
    (neither failed nor outside the band).

    Rows without a language are judged as one language. Null and empty texts have zero
    words and fail. Repeated rows each count and each are returned. Carried columns with
    one of the names above are left out. ``most_shared`` bounds the four-grams that every
    worker holds; the result does not depend on it.
    """
    new = {*FEATURES, "base_failed", "perplexity", "least_perplexity", "most_perplexity", "kept"}
    carry = [name for name in carry if name.lower() not in new]
    found = _with_bits(docs, carry, most_shared)
    measured = found.where("_length > 0").select("_lang", "_length", "_bits")
    usual = store(measured.groupBy("_lang").agg(F.percentile_approx("_bits", 0.5, 10_000).alias("_usual")), "usual-perplexity")
    same = F.col("_lang").eqNullSafe(F.col("_of"))
    away = F.abs(F.col("_bits") - F.col("_usual")) * F.sqrt("_length")
    strays = measured.join(usual.withColumnRenamed("_lang", "_of"), same).groupBy("_of", "_usual")
    bands = store(strays.agg(F.percentile_approx(away, 0.5, 10_000).alias("_stray")), "perplexity-bands")
    # 1.4826 times the median deviation is the standard deviation of normal values.
    margin = BAND * 1.4826 * F.col("_stray") / F.sqrt(F.greatest("_length", F.lit(1)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    inside = F.abs(F.col("_bits") - F.col("_usual")) <= margin
    return found.join(bands, same, "left").select(
        *carry,
        *FEATURES,
        failed.alias("base_failed"),
        F.pow(F.lit(2.0), "_bits").alias("perplexity"),
        F.pow(F.lit(2.0), F.col("_usual") - margin).alias("least_perplexity"),
        F.pow(F.lit(2.0), F.col("_usual") + margin).alias("most_perplexity"),
        (~failed & F.coalesce(inside, F.lit(True))).alias("kept"),
    )
