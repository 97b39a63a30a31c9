"""Document counts against a plain reading of each text, and perplexity bands on made-up languages."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tests.llm.texts import ODD_TEXTS, make_words

from wattlens.llm.perplexity_rules import FEATURES, count_four_grams, four_grams, judge_documents, kneser_ney

SCHEMA = "doc_id long, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_features(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    copies = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if copies[window] > 1 for k in range(8)}
    signs = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated)


def made_up(seed: int, letters: str, words: int) -> str:
    """A text in a made-up language of two-letter syllables, the first ones frequent."""
    draw = random.Random(seed)
    parts = [a + b for a, b in zip(letters, letters[1:] + letters[0], strict=True)]
    return " ".join("".join(draw.choices(parts, range(len(parts), 0, -1), k=draw.randint(1, 3))) for _ in range(words))


def test_counts_equal_a_plain_reading(spark):
    draw = random.Random(4)
    texts = list(ODD_TEXTS)
    texts += ["a b\n\n a b\na b\na b \n \n \nA b", "# <b>&amp;</b> | 5% *", "one two three four five six seven eight " * 3 + "é ü x"]
    for _ in range(60):
        lines = [" ".join(draw.choices("ab", k=draw.randint(0, 12))) for _ in range(draw.randint(1, 8))]
        texts.append("\n".join(lines))
    rows = [(i, t, "xx" if i % 3 else None) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = plain_features(text)
        assert tuple(found[i][name] for name in FEATURES) == want
        assert found[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (found[i].base_failed and found[i].kept)


def plain_kneser_ney(counts: Counter) -> dict[str, float]:
    """Probability of each n-gram's last character after the others, n-grams given as strings of equal length."""
    seen = [max(sum(n == k for n in counts.values()), 1) for k in (1, 2, 3, 4)]
    share = seen[0] / (seen[0] + 2 * seen[1])
    discounts = [0, *(min(max(n - (n + 1) * share * seen[n] / seen[n - 1], 0.1), n - 0.1) for n in (1, 2, 3))]
    total, left = Counter(), Counter()
    for gram, n in counts.items():
        total[gram[:-1]] += n
        left[gram[:-1]] += discounts[min(n, 3)]
    if all(len(gram) == 1 for gram in counts):
        below = dict.fromkeys(counts, 1 / len(counts))
    else:
        shorter = plain_kneser_ney(Counter(gram[1:] for gram in counts))
        below = {gram: shorter[gram[1:]] for gram in counts}
    found = {g: (n - discounts[min(n, 3)] + left[g[:-1]] * below[g]) / total[g[:-1]] for g, n in counts.items()}
    for context in {gram[:-1] for gram in counts}:  # with what is left for characters not seen there, all add up to one
        own = [gram for gram in counts if gram[:-1] == context]
        unseen = 1 - sum(below[gram] for gram in own)
        assert np.isclose(sum(found[gram] for gram in own) + left[context] / total[context] * unseen, 1)
    return found


def test_probabilities_follow_each_context(spark):
    draw = random.Random(1)
    # Letters of several scripts, accents and capitals: each is a character of its own.
    texts = ["".join(draw.choices("abAéжщ中国ß漢 9", range(12, 0, -1), k=300)) for _ in range(20)]
    counts = Counter()
    for text in texts:
        line = "\0" * 3 + re.sub(r"\s+", "\0", text.lstrip())
        counts.update(line[i : i + 4] for i in range(len(line) - 3))
    rows = kneser_ney(count_four_grams(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))).collect()
    found = {"".join(chr((r.gram >> shift) & 0xFFFF) for shift in (48, 32, 16, 0)): r for r in rows}
    want = plain_kneser_ney(counts)
    assert {gram: r.n for gram, r in found.items()} == counts
    assert all(np.isclose(found[gram].probability, p) for gram, p in want.items())


def test_letters_of_every_script_differ():
    grams, starts = four_grams(pa.array(["ж", "щ", "中", "国", "e", "é", "E", "😀", "😁", None, " \n"]))
    assert list(np.diff(starts)) == [1] * 7 + [2, 2, 0, 0]
    assert len(set(grams[starts[1:10] - 1])) == 9


def test_rare_four_grams_count_the_same_when_workers_do_not_hold_them(spark):
    rows = [(i, made_up(i, "abcdefghij", 30 + i), "ab" if i % 3 else None) for i in range(40)] + [(99, None, "xx")]
    docs = spark.createDataFrame(rows, SCHEMA)
    whole, parts, none = (judge_documents(docs, most_shared=n).orderBy("doc_id").toPandas() for n in (10**6, 300, 0))
    for other in (parts, none):
        assert np.allclose(whole.perplexity.astype(float), other.perplexity.astype(float), rtol=1e-5, equal_nan=True)
        assert (whole.kept == other.kept).all()


def test_noise_and_other_languages_leave_the_band(spark):
    good = [(i, made_up(i, "abcdefghij" if i % 2 else "klmnopqrst", 80 + i), "ab" if i % 2 else "kl") for i in range(300)]
    draw = random.Random(7)
    noise = [(1000 + i, "".join(draw.choices("abcdefghij ", k=900)), "ab") for i in range(5)]
    foreign = [(2000 + i, made_up(i, "".join(draw.sample("abcdefghij", 10)), 150), "ab") for i in range(5)]
    # Only the most frequent syllable, but hardly a repeated window of eight words.
    dull = [(3000 + i, " ".join("ab" * draw.randint(1, 3) for _ in range(150)), "ab") for i in range(5)]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(good + noise + foreign + dull, SCHEMA)).collect()}
    assert np.mean([found[i].kept for i, _, _ in good]) > 0.99
    assert not any(found[i].kept for i, _, _ in noise + foreign + dull)
    assert all(found[i].perplexity > found[i].most_perplexity for i, _, _ in noise + foreign)
    assert all(found[i].perplexity < found[i].least_perplexity for i, _, _ in dull)


def test_odd_tables(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(make_words(60, 1))
    rows = spark.createDataFrame([(1, text, None), (1, text, None), (None, None, None), (2, "", "xx")], SCHEMA)
    clashing = rows.selectExpr("*", "'mine' AS kept", "7 AS _length_", "8 AS extra")
    found = judge_documents(clashing, carry=["doc_id", "kept", "extra"]).collect()
    assert sorted((r.doc_id or 0, r.kept, r.extra) for r in found) == [(0, False, 8), (1, True, 8), (1, True, 8), (2, False, 8)]
