"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattlens.sources.sinks import shared_folder


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither repeat its work nor need the tasks that did it.

    The files stay until the folder's own clean-up, like Spark's checkpoints,
    because the returned DataFrame reads them lazily.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
