"""Continuous versions of the feeds, as Structured Streaming queries.

Every query reads its source with an explicit schema, keeps its progress in a
checkpoint folder and writes idempotently, so a stopped query restarts from
its checkpoint without losing or repeating input:

- ``start_current_readings``: head-end deliveries upserted into the
  current-readings table (a later ``received_at`` wins, whatever the arrival
  order); no watermark, so late rows are never dropped.
- ``start_clean_rollups``: the same upsert, then the clean table, daily energy
  and month completeness brought up to date for the days each batch changes
  (see ``wattlens.plans.incremental``; late rows and corrections revise earlier days).
- ``start_export_ingest``: raw export lines parsed into typed readings and a
  quarantine of rejected lines; lines of unregistered files wait for their file.

Batches run through ``foreachBatch``; each step is an upsert in which the
newest delivery wins, or replaces the batch's own partition, so replaying a
batch after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlens.plans.incremental import merge_deliveries, table_path, upsert_current
from wattlens.schema import CURRENT_COLUMNS
from wattlens.sources.exports import parse_lines, split_parsed, with_meter
from wattlens.sources.sinks import path_exists, reuse_point


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def read_current_table(spark: SparkSession, tables: str) -> DataFrame:
    """The stored current readings with the columns of ``current_readings``."""
    return spark.read.parquet(table_path(tables, "current")).select(*CURRENT_COLUMNS)


def start_current_readings(
    spark: SparkSession,
    deliveries: DataFrame,
    tables: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the table ``current`` under ``tables`` up to date from a stream of deliveries."""
    writer = deliveries.writeStream.foreachBatch(
        lambda batch, _epoch: upsert_current(spark, tables, batch)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_clean_rollups(
    spark: SparkSession,
    deliveries: DataFrame,
    meters: Callable[[], DataFrame],
    tables: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 minutes",
) -> StreamingQuery:
    """Maintain the current and clean readings and the day table under ``tables``.

    ``read_clean``, ``read_daily_energy`` and ``read_month_completeness`` of
    ``wattlens.plans.incremental`` read them.

    ``meters`` reads the meter registry; it is called for every batch, so meters may be
    registered while the stream runs, as long as that is before their first reading.
    """
    writer = deliveries.writeStream.foreachBatch(
        lambda batch, _epoch: merge_deliveries(spark, tables, batch, meters())
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def ingest_export_batch(spark: SparkSession, batch: DataFrame, batch_id: int, files: DataFrame, tables: str) -> None:
    """Parse one batch of export lines into the ``readings`` and ``quarantine`` tables under ``tables``.

    Lines of files that ``files`` does not list yet wait in a third table and are
    taken up by the first batch after their file is registered. Each batch writes
    only its own partition, so a retried batch replaces what its first try left.
    """
    root = tables.rstrip("/")
    waiting = f"{root}/waiting/batch={batch_id - 1}"
    lines = batch
    if path_exists(spark, waiting):
        lines = batch.unionByName(spark.read.schema(batch.schema).parquet(waiting))
    # The lines are parsed once and stored; both tables are then read from there.
    parsed = reuse_point(parse_lines(with_meter(lines.join(files, "file_id", "left_semi"), files)), "parsed-lines")
    readings, rejected = split_parsed(parsed)
    unregistered = lines.join(files, "file_id", "left_anti")
    for name, rows in (("readings", readings), ("quarantine", rejected), ("waiting", unregistered)):
        rows.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")


def start_export_ingest(
    spark: SparkSession,
    lines: DataFrame,
    files: Callable[[], DataFrame],
    tables: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Parse a stream of export lines into a readings table and a quarantine table under ``tables``.

    ``files`` reads the file registry; it is called for every batch, so files may be
    registered while the stream runs, also after their lines arrived.
    """
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: ingest_export_batch(spark, batch, batch_id, files(), tables)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_export_table(spark: SparkSession, tables: str, name: str = "readings") -> DataFrame:
    """The ``readings`` or ``quarantine`` table of the export stream."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}").drop("batch")
