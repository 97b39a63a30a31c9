"""Shards follow the key alone and grow without moving rows between old shards."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattlens.llm.sharding import number_in_shards, shard_of, write_shards


def test_appending_a_shard_moves_rows_only_into_it(spark):
    rows = spark.range(20_000).select("id", *[shard_of(F.col("id"), n).alias(f"s{n}") for n in (1, 8, 9)]).toPandas()
    assert set(rows.s1) == {0}
    moved = rows[rows.s8 != rows.s9]
    assert set(moved.s9) == {8}
    assert 0.09 < len(moved) / len(rows) < 0.13
    assert rows.s8.value_counts().between(2200, 2800).all()


def plain_jump(key: int, shards: int) -> int:
    """Jump consistent hashing of one key, step by step."""
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return b


def test_shards_equal_plain_jumps(spark):
    for shards in (1, 7, 1000):
        rows = spark.range(300).select(F.xxhash64("id").alias("hash"), shard_of(F.col("id"), shards).alias("shard")).collect()
        assert [r.shard for r in rows] == [plain_jump(r.hash % 2**64, shards) for r in rows]


def test_slots_have_no_gaps(spark):
    keys = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.lit("x").alias("slots"))
    rows = number_in_shards(keys.repartition(7).withColumn("shard", shard_of(F.col("key"), 5))).toPandas()
    assert len(rows) == 5000
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    clashing = spark.range(9).selectExpr("0 AS shard", "id AS block", "id AS place", "id AS one", "'old' AS slot", "id AS row", "id AS block_offset")
    found = number_in_shards(clashing)
    assert found.columns == ["shard", "block", "place", "one", "row", "block_offset", "slot"]
    assert sorted(r.slot for r in found.collect()) == sorted(r.block for r in found.collect()) == list(range(9))
    assert number_in_shards(keys.limit(0).withColumn("shard", F.lit(1))).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    write_shards(docs, "doc_id", 4, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.doc_id for r in back.collect()) == list(range(100))
    assert back.where(F.col("shard") != shard_of(F.col("doc_id"), 4)).count() == 0
