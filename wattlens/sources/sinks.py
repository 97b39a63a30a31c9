"""Writers: month-partitioned Parquet datasets and catalog tables.

A rerun after a stopped job rewrites the same partitions, so partial output never
survives and each row is stored once. Updates of stored partitions keep a complete
copy until they are done.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _arranged(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str | Column], sort_within: Sequence[str]) -> DataFrame:
    """Rows distributed and sorted for writing; the writer sorts again unless partition columns come first."""
    out = df.repartition(*cluster_by) if cluster_by else df
    return out.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_within])) if sort_within else out


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("month",),
    cluster_by: Sequence[str | Column] = (),
    sort_within: Sequence[str] = (),
    fmt: str = "parquet",
    whole: bool = False,
) -> None:
    """Overwrite the partitions present in ``df`` under ``path``; leave the others, unless ``whole``.

    Dynamic partition overwrite replaces exactly the partitions the job writes,
    which makes a rerun idempotent and lets incremental jobs touch only the
    months they changed. ``whole`` replaces the dataset: partitions without new rows go,
    and so do staged copies of an update that was stopped. ``cluster_by`` hash-distributes rows before the write
    (for example by month, meter and day) so each task writes few, meter-sorted
    files; it should include a key finer than the partition column, or a whole
    partition would land in one task.
    """
    writer = _arranged(df, partition_by, cluster_by, sort_within).write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a catalog table with the contents of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_readings_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop and recreate the empty readings table in the catalog."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"""CREATE TABLE {name} (
            meter_id BIGINT,
            reading_ts TIMESTAMP_NTZ,
            global_active_power DOUBLE,
            global_reactive_power DOUBLE,
            voltage DOUBLE,
            global_intensity DOUBLE,
            sub_metering_1 DOUBLE,
            sub_metering_2 DOUBLE,
            sub_metering_3 DOUBLE
        ) USING parquet{where}"""
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created earlier in the same run.

    Never pass a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    cluster_by: Sequence[str | Column] = (),
    sort_within: Sequence[str] = (),
) -> None:
    """Replace the partitions of the dataset at ``path`` that ``df`` has rows for.

    ``df`` may be derived from the dataset itself, so it is first written in full to
    a staging folder inside the dataset (ignored by readers, since its name starts
    with ``_``), then moved in with dynamic partition overwrite, and the staging
    copy is removed. A job stopped while partitions are moved leaves the complete
    copy behind; ``finish_replacements`` moves it in again.
    """
    stage = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    _arranged(df, partition_by, cluster_by, sort_within).write.partitionBy(*partition_by).parquet(stage)
    _move_in(spark, stage, path, partition_by)
    remove_own_folder(spark, stage)


def _move_in(spark: SparkSession, stage: str, path: str, partition_by: Sequence[str]) -> None:
    """Replace partitions by those of a complete staged copy."""
    staged = spark.read.option("basePath", stage).option("spark.sql.sources.partitionColumnTypeInference.enabled", False)
    write_partitioned(staged.parquet(stage), path, partition_by=partition_by)


def open_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> DataFrame:
    """A dataset that is kept up to date with ``upsert_partitioned``, or no rows before its first write.

    Read such a dataset through this function in every job that also updates it: it
    first completes an update that was stopped while partitions were replaced, when
    some of them may be missing.
    """
    if not path_exists(spark, path):
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    finish_replacements(spark, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def finish_replacements(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Complete what a stopped ``replace_partitions`` began; call it before reading the dataset to update it.

    Spark marks a complete staged copy with ``_SUCCESS``. An incomplete one is
    ignored: nothing had been moved. A finished copy of an earlier run is marked
    ``_APPLIED``, not deleted, so that later updates are never undone.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_staging")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return
    for status in files.listStatus(folder):
        stage = status.getPath()
        applied = jvm.org.apache.hadoop.fs.Path(stage, "_APPLIED")
        if files.exists(jvm.org.apache.hadoop.fs.Path(stage, "_SUCCESS")) and not files.exists(applied):
            _move_in(spark, stage.toString(), path, partition_by)
            files.create(applied).close()


def _among(names: Sequence[str], values: Sequence[tuple]) -> Column:
    """Whether a row lies in one of some partitions."""
    if len(names) == 1:
        return F.col(names[0]).isin([value for (value,) in values])
    same = [functools.reduce(Column.__and__, [F.col(n) == v for n, v in zip(names, value)]) for value in values]
    return functools.reduce(Column.__or__, same)


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    touched: Sequence[tuple],
    rows: Callable[[Column, DataFrame | None], DataFrame],
    sort_within: Sequence[str] = (),
) -> None:
    """Write the partitions ``touched`` of the dataset at ``path`` anew.

    ``rows(among, stored)`` gives all rows of the partitions for which ``among`` holds;
    ``stored`` has those they hold now. It is called once for partitions that are stored
    and once, without ``stored``, for new ones. Nothing is replaced by these, so they need
    no staged copy; after a stop, the same update completes them.
    """
    if not touched:
        return
    stored = open_table(spark, path, schema, partition_by).where(_among(partition_by, touched))
    known = sorted(tuple(row) for row in stored.select(*partition_by).distinct().collect())
    new = sorted(set(touched) - set(known))
    if new:
        write_partitioned(rows(_among(partition_by, new), None), path, partition_by, sort_within=sort_within)
    if known:
        replace_partitions(spark, rows(_among(partition_by, known), stored), path, partition_by, sort_within=sort_within)


def upsert_partitioned(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    prefer: str | None = None,
    cluster_by: Sequence[str | Column] = (),
    complete: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    touched: Sequence[tuple] | None = None,
) -> None:
    """Upsert ``updates`` into the partitioned dataset at ``path`` by ``keys``.

    Only partitions holding updated rows are read and rewritten. Per key, the row
    with the greatest ``prefer`` value wins, stored rows included (so an older
    delivery never replaces a newer one); without ``prefer`` the update wins.
    Rows with equal ``prefer`` are copies, so the choice among them is free.
    ``updates`` is read up to three times, or twice where ``touched`` names the partitions it has
    rows for; its partition columns must not be null. Rows are
    distributed once, by ``cluster_by``, whose values must follow from the keys, and files
    are sorted by it and the keys. ``complete`` may add columns to the merged rows; it gets
    the names of the columns by which they are distributed.
    Running the same upsert twice leaves the dataset as after the first run.
    """
    clusters = {c if isinstance(c, str) else f"_cluster{i}": c for i, c in enumerate(cluster_by)}
    added = {name: c for name, c in clusters.items() if not isinstance(c, str)}
    # One order serves the merge, the columns added to it and the files.
    order = list(dict.fromkeys([*clusters, *keys]))
    values = [c for c in updates.columns if c not in order]
    ranks = [prefer, "_side"] if prefer else ["_side"]

    def latest(rows: DataFrame) -> DataFrame:
        """The preferred row of each key."""
        if not clusters:
            return rows.groupBy(*order).agg(F.max_by(F.struct(*values), F.struct(*ranks)).alias("_row")).select(*order, "_row.*")
        # Ordered by key and rank, a key's last row is the one before another key.
        inner = [c for c in order if c not in clusters]
        by = Window.partitionBy(*clusters).orderBy(*inner, *ranks)
        alike = [F.lead(c).over(by).eqNullSafe(F.col(c)) for c in inner]
        followed = functools.reduce(Column.__and__, alike, F.lead(F.lit(True)).over(by).isNotNull())
        return rows.withColumn("_followed", followed).where("NOT _followed").select(*order, *values)

    def merged(among: Column, stored: DataFrame | None) -> DataFrame:
        rows = updates.where(among).withColumn("_side", F.lit(1))
        if stored is not None:
            rows = stored.withColumn("_side", F.lit(0)).unionByName(rows)
        if clusters:
            rows = rows.withColumns(added).repartition(*clusters)
        rows = latest(rows)
        if complete is not None:
            rows = complete(rows, list(clusters))
        return (rows.sortWithinPartitions(*order) if clusters else rows).drop(*added)

    if touched is None:
        touched = [tuple(row) for row in updates.select(*partition_by).distinct().collect()]
    rewrite_partitions(spark, path, updates.schema, partition_by, touched, merged)


def _shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the warehouse where that is unset; on a cluster it must lie on shared storage."""
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name that all machines of the session share."""
    return f"{_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, source: str, name: str) -> str:
    """Where jobs keep the table ``name`` made from the tables in ``source``, unless told otherwise.

    The same for every run, so that a rerun replaces its table and others can read it.
    """
    return f"{_shared_root(spark)}/tables/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def reuse_point(df: DataFrame, purpose: str = "reuse") -> DataFrame:
    """Store ``df`` once in a new shared folder, for plans that read it several times.

    Branches of a lazy plan each recompute their inputs. Written once as a Parquet
    table, the result is computed once, survives the loss of executors and cuts the
    lineage.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
