"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "A", "é", "one two", "  one   two  ", "x" * 30_000, "word " * 5_000, "😀 <|endoftext|> ½\u3000b"]


def make_words(count: int, seed: int, vocabulary: int = 2000) -> list[str]:
    """Made-up words of two or three syllables."""
    draw = random.Random(seed)
    parts = ["ka", "ro", "mi", "ten", "lu", "sha", "vo", "in", "dré", "po", "wer", "gi"]
    names = random.Random(0)
    words = ["".join(names.choices(parts, k=names.randint(2, 4))) for _ in range(vocabulary)]
    return draw.choices(words, k=count)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table whose columns other than the text hold nulls in places."""
    rows = [
        (i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", None if t is None else len(t))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
