"""Readers for the stored tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattlens import schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder with its declared schema.

    Column pruning and filter pushdown reach the scan, so callers select only
    what they use.
    """
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(root, name))


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Scan a readings dataset (a Parquet file or a month-partitioned folder)."""
    return spark.read.parquet(path)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run an ad hoc Spark SQL query over DataFrames registered under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a database table over JDBC, split into ``num_partitions`` parallel range reads.

    Timestamps without a zone stay ``TIMESTAMP_NTZ``. Without a partition column
    the table is read by a single task, so give one for anything large.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("preferTimestampNTZ", True)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
