"""Packing and token files give back exactly the ids of encoding each text in one call."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.texts import DOCUMENTS, ODD_TEXTS, documents, make_words
from wattlens.llm.packing import Schedule, pack
from wattlens.llm.token_files import checksums, read_token_files, write_token_files
from wattlens.llm.tokens import encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [*ODD_TEXTS, *(" ".join(make_words(n, n)) for n in range(1, 1500, 90)), "one two", "one two"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_encoding_whole_texts(plain):
    draw = random.Random(3)
    parts = ["a", " ", "  ", "\n", "\t", "Ab", "é", "×", "ɏ", "1", "'s", "don't", ".", "\u3000", "\x1c", "\r\n", "你", "\x85", "\xa0"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    ids, starts = encoder(FILE).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == [plain(t) for t in texts]


def test_added_tokens_keep_their_ids(plain):
    texts = ["a <|endoftext|> b", None, "", "<|endoftext|>", "one two, three", "one two,<|endoftext|><|endoftext|>\nthree four", "<|endoftext |>"]
    ids, starts = encoder(FILE).encode(pa.array(texts))
    assert ids[: starts[1]].tolist() == [64, 220, 50256, 275]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == [plain(t) for t in texts]


def test_packing_keeps_every_token_once(spark, plain):
    pieces = pack(documents(spark, TEXTS), FILE, sequence_length=64, window_sequences=4).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*plain(TEXTS[doc_id]), 0]
        assert set(own.doc_tokens) == {len(ids)}
    assert set(pieces.doc_id) == set(range(len(TEXTS)))
    placed = pieces.sort_values(["sequence_id", "offset"])
    stream = placed.sequence_id * 64 + placed.offset
    assert stream.tolist() == [0, *placed.length.cumsum()[:-1]]  # no gap, so only the last sequence is short
    assert (placed.offset + placed.length <= 64).all()


def test_windows_hold_the_target_proportions():
    totals, targets, window = [5000, 3000, 2000, 37], [0.5, 0.2, 0.25, 0.05], 128
    schedule = Schedule(totals, targets, window)
    served = schedule.spent(np.arange(0, 100))
    assert (np.diff(served, axis=0) >= 0).all()
    assert served[-1].tolist() == totals
    backlogged = (served[1:] < totals).all(axis=1)
    assert backlogged.sum() > 4
    gap = served[1:][backlogged] - np.outer(np.arange(1, 100)[backlogged] * window, targets)
    assert (np.abs(gap) <= 1).all()


def test_every_source_has_its_share_of_each_window(spark):
    rows = [(i, " ".join(make_words(12, i)), None, f"s{i // 2}", None) for i in range(2200)]
    rows.append((2200, " ".join(make_words(3000, 1)), None, "wanted", None))
    docs = spark.createDataFrame(rows, DOCUMENTS)
    pieces = pack(docs, FILE, sequence_length=64, window_sequences=4, targets={"wanted": 0.5}).toPandas()
    pieces["source"] = pieces.doc_id // 2
    pieces["at"] = pieces.sequence_id * 64 + pieces.offset
    wanted = pieces[pieces.source == 1100]
    end = (wanted["at"] + wanted.length).max()
    others = pieces[pieces.source < 1100]
    share = others[others["at"] < end].length.sum() / others.length.sum()
    assert 0.3 < wanted.length.sum() / end < 0.5  # its target over that of all sources
    given = others[others["at"] < end].groupby("source").length.sum().reindex(range(1100), fill_value=0)
    assert (given - share * others.groupby("source").length.sum()).abs().max() <= 2


def test_packing_an_empty_table(spark):
    assert pack(spark.createDataFrame([], DOCUMENTS), FILE).count() == 0


def test_token_files_round_trip(spark, plain, tmp_path):
    path = str(tmp_path / "ids")
    docs = documents(spark, TEXTS)
    write_token_files(docs.unionByName(docs.where("doc_id = 7")), path, FILE)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([*range(len(TEXTS)), 7])
    assert [list(r.ids) for r in rows] == [[*plain(TEXTS[r.doc_id]), 2] for r in rows]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    sums = {r.doc_id: r.ids_crc32 for r in checksums(read_token_files(spark, path)).collect()}
    assert all(sums[r.doc_id] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_looking_up_documents_filters_the_scan(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(documents(spark, TEXTS), path, FILE)
    few = read_token_files(spark, path, [3, 14])
    assert sorted(r.doc_id for r in few.collect()) == [3, 14]
    assert "PushedFilters: [In(doc_id" in few._jdf.queryExecution().toString()


def test_token_files_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame([], DOCUMENTS), path, FILE)
    assert checksums(read_token_files(spark, path)).count() == 0
