"""Stored tables: where they live, how they are written, merged and refreshed.

Tables are Parquet folders. A write makes a new folder and never replaces one.
Plain Parquet has no MERGE, so an upsert writes the merged table to a new folder
too; clicktrail.sources.day_tables merges into a table day by day.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Codec of stored tables. It takes a third less space than Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which on a cluster is shared storage.

    Jobs that store tables or cut lineage write below it. A cluster must name
    it (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a
    local-mode session without one gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-checkpoints-"))
        base = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/clicktrail/{job}/{uuid.uuid4().hex}"


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in whatever store it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match a pattern and whose write has ended; those of stopped jobs are left out."""
    return [path.removesuffix("/_SUCCESS") for path in _found(spark, f"{pattern}/_SUCCESS")]


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` to the folder ``path`` and returns the stored table.

    Where an earlier run has left a folder, whole or partial, the table goes to
    a new one beside it, named ``path`` with a suffix.
    """
    if _found(df.sparkSession, path):
        path = f"{path}-{uuid.uuid4().hex}"
    writer = df.write.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_rows(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, stored once so that later reads build nothing anew.

    Serves as a checkpoint does, but in compressed columns instead of plain rows,
    which take several times the space.
    """
    return write_table(df, f"{new_workspace(df.sparkSession, job)}/rows")


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not among the updates, plus every update row.

    Nothing is deleted otherwise. A NULL key never matches, so such target
    rows stay. Planned as an anti join and a union, which Spark executes as
    one shuffle on the key.
    """
    kept = target.join(updates.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys present more than once, with their row counts (a merge side output)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def write_partitioned_by_day(df: DataFrame, path: str, time_col: str, date_col: str, sort_key: str) -> DataFrame:
    """Stores ``df`` in one folder per calendar date of ``time_col``, rows sorted by key in each file.

    Range partitioning on (date, key) splits a very busy day over several
    tasks instead of one, and keeps each task's rows of a day together, so
    every file is a sorted run of keys. NULL times go to one NULL partition.
    """
    dated = df.withColumn(date_col, F.to_date(time_col))
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid_out = dated.repartitionByRange(int(parts), F.col(date_col), F.col(sort_key)).sortWithinPartitions(
        date_col, sort_key
    )
    laid_out.write.partitionBy(date_col).parquet(path)
    return df.sparkSession.read.parquet(path)
