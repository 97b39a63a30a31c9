"""Contamination found by the automaton against a comparison of all windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS, ODD_TEXTS, documents, make_words
from wattlens.llm.decontamination import contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, size):
    own, hit, found = words_of(text), set(), []
    for item, passage in items:
        words = words_of(passage)
        windows = [words[i : i + size] for i in range(max(1, len(words) - size + 1))] if words else []
        places = [(i, len(w)) for w in windows for i in range(len(own) - len(w) + 1) if own[i : i + len(w)] == w]
        hit |= {k for i, n in places for k in range(i, i + n)}
        if places:
            found.append(item)
    return len(own), len(hit), found


def test_hits_equal_a_search_for_every_window(spark):
    passages = [" ".join(make_words(n, 50 + n)) for n in (1, 3, 12, 13, 14, 30, 45)]
    items = [*enumerate(passages, 10), (90, None), (91, "?!"), (92, passages[3]), (None, "kaka kaka")]
    long = make_words(400, 1)
    texts = [
        *ODD_TEXTS,
        " ".join(long),
        " ".join([*long[:50], passages[5].upper().replace(" ", ", "), *long[50:90], passages[5], passages[4]]),
        "é" + passages[3] + "É, " + passages[3],
        " ".join(passages[6].split()[5:25]),
        passages[0],
        passages[1] + " " + passages[1],
    ]
    docs = documents(spark, texts)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in found.withColumn("flag", contaminated()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, n_hit, ids = expected(text, [x for x in items if x[0] is not None], 13)
        row = rows[i]
        assert (row.n_words, row.n_hit, [x for x in row.item_ids if x is not None]) == (n_words, n_hit, sorted(ids)), text
        assert row.flag == (n_hit > 0 and 20 * n_hit >= n_words)
        assert sum(len(words_of(text[s.start : s.end])) for s in row.spans) == n_hit
        assert row.text == text


def test_many_windows_are_scanned_in_parts(spark):
    passages = [" ".join(make_words(n, 70 + n)) for n in (2, 13, 20, 40)]
    items = spark.createDataFrame([*enumerate(passages), (9, passages[3])], "item_id long, text string")
    texts = [*ODD_TEXTS, *passages, "é " + passages[3] + " " + passages[2] + ". " + " ".join(make_words(90, 5)) + passages[1]]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id > 10")).withColumn("spans", F.lit("old"))
    for carry in (None, ["doc_id"]):
        whole = find_contamination(docs, items, carry=carry)
        parts = find_contamination(docs, items, max_windows=5, carry=carry)
        assert parts.columns == whole.columns
        assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))


def test_empty_tables(spark):
    docs = documents(spark, ["one two", None])
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, nothing).collect()] == [0, 0]
    assert find_contamination(spark.createDataFrame([], DOCUMENTS), nothing).count() == 0
