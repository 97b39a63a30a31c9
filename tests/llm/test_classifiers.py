"""Held-out accuracy of the language and quality classifiers, and their results for odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.llm.texts import DOCUMENTS, ODD_TEXTS, documents
from wattlens.llm import jobs
from wattlens.llm.language_id import fit_languages, identify_language
from wattlens.llm.quality import fit_quality, score_quality


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


def test_held_out_documents_get_their_language(spark, corpus):
    found = jobs.document_languages(spark, data_dir("sf0.01")).where("held_out")
    rows = found.join(corpus.where("lang is not null"), "doc_id").select("lang", "lang_pred", "accepted").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.99
    assert rows.accepted.mean() > 0.99


def test_foreign_texts_and_noise_are_rejected(spark, corpus):
    models = fit_languages(corpus)
    draw = random.Random(1)
    noise = ["".join(draw.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(200)]
    texts = [" ".join(noise), "Съешь же ещё этих мягких французских булок да выпей чаю. " * 5, *ODD_TEXTS]
    rows = identify_language(documents(spark, texts), models).orderBy("doc_id").collect()
    assert not rows[0].accepted and not rows[1].accepted
    for row in rows:
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in models.languages) == letters
        assert (row.lang_pred == "und") == (not letters)
        assert 0 <= row.score <= 1


def test_languages_without_examples(spark):
    assert fit_languages(spark.createDataFrame([], DOCUMENTS)) is None
    docs = documents(spark, ["word"])
    assert identify_language(docs, None).first().lang_pred == "und"
    assert identify_language(docs.limit(0), fit_languages(docs.withColumn("lang", F.lit("xx")))).count() == 0


def test_held_out_documents_get_their_quality(spark, corpus):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    scored = jobs.document_quality(spark, data_dir("sf0.01")).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97
    assert scored.score.between(0, 1).all()


def test_quality_without_both_classes(spark):
    docs = documents(spark, ODD_TEXTS)
    for label, score in ((None, 0.5), (1, 1.0), (0, 0.0)):
        model = fit_quality(docs, docs.select("doc_id", F.lit(label).cast("int").alias("quality")))
        rows = score_quality(docs.withColumn("score", F.lit("old")), model).collect()
        assert len(rows) == len(ODD_TEXTS)
        assert all(abs(r.score - score) < 1e-6 for r in rows)
