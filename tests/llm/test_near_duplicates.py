"""Near-duplicate groups against a comparison of all pairs of documents."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from tests.llm.texts import DOCUMENTS, ODD_TEXTS, documents, make_words
from wattlens.llm import near_duplicates
from wattlens.llm.near_duplicates import group_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def edited(words, share, seed):
    draw = random.Random(seed)
    return [w if draw.random() > share else f"new{draw.randint(0, 10**6)}" for w in words]


def copies():
    texts = list(ODD_TEXTS)
    for base in range(12):
        words = make_words(150 + 40 * base, base)
        texts += [" ".join(words)] * 2
        texts += [" ".join(edited(words, share, 31 * base + k)) for k, share in enumerate((0.01, 0.02, 0.03, 0.05, 0.2))]
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    texts = copies()
    for size, percent in ((4, 80), (5, 80)):
        sizes, group = expected_groups(texts, size, percent)
        rows = {r.doc_id: r for r in group_near_duplicates(documents(spark, texts), size, percent).collect()}
        assert [rows[i].n_shingles for i in range(len(texts))] == sizes
        assert [rows[i].component_id for i in range(len(texts))] == group
        assert all(rows[i].kept == (group[i] == i) for i in range(len(texts)))


def test_a_large_group_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    words = make_words(200, 5)
    texts = [" ".join(edited(words, 0.002 * k, k)) for k in range(60)]
    _, group = expected_groups(texts, 5, 80)
    rows = {r.doc_id: r.component_id for r in group_near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == group


def test_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, ["one two three", "four"])
    rows = group_near_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    assert group_near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_tables_hold_nearly_all_pairs_at_the_threshold():
    """Of made-up pairs with similarity 0.8, nearly all share a key of each collection, and so a table."""
    draw = np.random.default_rng(2)
    missed = 0
    for _ in range(20):
        sets = []
        for _ in range(100):
            shared, own, other = np.split(draw.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2), [320, 360])
            sets += [np.append(shared, own), np.append(shared, other)]
        keys = near_duplicates._short_keys(sets)
        same = keys[0::2] == keys[1::2]
        bands = near_duplicates.BANDS
        missed += (~(same[:, :bands].any(axis=1) & same[:, bands:].any(axis=1))).sum()
    assert missed <= 4
