"""The corpus jobs: each applies one operator to the tables of a folder.

Every function takes a session and a folder of ``<table>.parquet`` files and returns
one row per document, page, vector or piece, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm import (
    decontamination,
    language_id,
    near_duplicates,
    packing,
    perplexity_rules,
    quality,
    sharding,
    token_files,
    url_rules,
    vector_codes,
    vector_links,
    warc,
)
from wattlens.llm.storage import store
from wattlens.sources.sinks import shared_folder

#: Rules for crawled pages: host (with its subdomains), start of the path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SHARDS = 8
GOOD_QUALITY = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out() -> Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, sources in proportion."""
    pieces = packing.pack(_table(spark, tables, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to ORC files and read them back."""
    path = shared_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), path, tokenizer_file())
    return token_files.checksums(token_files.read_token_files(spark, path))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables, "pages").select("page_id", "url"), rules).drop("url")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign all documents to eight shards, and to nine."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"),
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
    return sharding.number_in_shards(rows)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document from models of the documents not held out."""
    docs = _table(spark, tables, "documents")
    models = language_id.fit_languages(docs.where(~held_out()))
    found = language_id.identify_language(docs.select("doc_id", "text"), models, carry=["doc_id"])
    return found.withColumn("held_out", held_out())


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Link near-equal embeddings of the same label."""
    return vector_links.link_vectors(_table(spark, tables, "embeddings"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files and read their records back."""
    path = shared_folder(spark, "warc")
    warc.write_archive(_table(spark, tables, "pages"), path, "2024-01-01T00:00:00Z")
    records = warc.read_archive(spark, path)
    def number(name: str) -> Column:
        return F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    stored = F.regexp_replace("digest", "^sha1:", "")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("payload").isNull(), stored).otherwise(warc.payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, tables, "documents"), shingle=4)


def quality_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labels of the documents not held out."""
    return _table(spark, tables, "labels").where(~held_out()).select("doc_id", "quality")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of every document by a model of the labelled ones not held out."""
    docs = _table(spark, tables, "documents")
    model = quality.fit_quality(docs, quality_labels(spark, tables))
    scored = quality.score_quality(docs, model, carry=["doc_id"])
    return scored.withColumns({"held_out": held_out(), "predicted": (F.col("score") >= GOOD_QUALITY).cast("int")})


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Find the test items whose passages occur in each document."""
    docs, benchmark = _table(spark, tables, "documents"), _table(spark, tables, "benchmark")
    found = decontamination.find_contamination(docs, benchmark, carry=["doc_id"])
    items = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def coded_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Compress every embedding to four bytes, and tell how much each and its label as a whole lose by it."""
    encoded, codebooks = vector_codes.encode_vectors(_table(spark, tables, "embeddings"))
    rows = store(encoded, "vector-codes")
    # Stored, so that Spark knows how small they are.
    lost = store(rows.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")), "label-errors")
    digits = F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return rows.join(lost, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def ruled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every document by its words, repeats and perplexity."""
    return perplexity_rules.judge_documents(_table(spark, tables, "documents"))
