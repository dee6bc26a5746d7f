"""Stored tables in day partitions that new rows are merged into.

Every write goes to new folders, and a table is what its newest complete list
says: one row per day with the folder that holds it. So a merge writes only
the days that change, all of them become visible at once, and a run that
stops halfway leaves the table as it was. Nothing is deleted here; folders that
no list names any more can go whenever nobody reads them.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.operators.ordering import row_digest
from clicktrail.sources.storage import COMPRESSION, complete_folders

_DAY = "_day"
# Kinds of rows in a merge: a mark that stored rows are replaced, stored rows, and updates.
_GONE, _HELD, _NEW = 0, 1, 2
_LIST = "fact_date date, folder string, rows_before bigint, rows_after bigint, rows_merged bigint, run string"


@dataclass(frozen=True)
class DayTable:
    """A table below ``path``, one partition per calendar date of ``time_col``, sorted by ``key`` in each file.

    Rows without a time share one partition. ``replace`` and ``merge`` take the
    name of a run: a run that has reached the table is not applied again, so
    it can be repeated after a stop.
    """

    path: str
    time_col: str
    key: str

    def partitions(self, spark: SparkSession) -> DataFrame:
        """One row per day: where it lies, and what the last run changed. Days without rows have no folder."""
        lists = complete_folders(spark, f"{self.path}/lists/*")
        return spark.read.schema(_LIST).parquet(max(lists)) if lists else spark.createDataFrame([], _LIST)

    def exists(self, spark: SparkSession) -> bool:
        return bool(complete_folders(spark, f"{self.path}/lists/*"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table as of its newest list."""
        return self._with_day(spark).drop(_DAY)

    def _with_day(self, spark: SparkSession) -> DataFrame:
        held = {(r.folder, r.fact_date) for r in self.partitions(spark).collect() if r.folder}
        base = f"{self.path}/days"
        paths = [f"{base}/{folder}/{_DAY}={day or '__HIVE_DEFAULT_PARTITION__'}" for folder, day in sorted(held, key=str)]
        template = spark.read.parquet(max(complete_folders(spark, f"{self.path}/schema/*")))
        schema = template.schema.add("part", "string").add(_DAY, "date")
        stored = spark.read.schema(schema).option("basePath", base).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return stored.drop("part")

    def replace(self, df: DataFrame, run: str | None = None, by_time: bool = False) -> DataFrame:
        """Makes ``df`` the whole content of the table; returns its list.

        ``by_time`` says that the rows lie by time already, each task holding
        few days, so that they are stored without another shuffle.
        """
        spark = df.sparkSession
        known = self.partitions(spark)
        if run is not None and not known.where(F.col("run") == run).isEmpty():
            return known
        if not complete_folders(spark, f"{self.path}/schema/*"):
            df.limit(0).write.parquet(f"{self.path}/schema/{uuid.uuid4().hex}")
        dated = df.withColumn(_DAY, F.to_date(self.time_col))
        folder = self._write_sorted(dated) if by_time else self._write_days(dated)
        after = self._count(spark, folder)
        before = {r.fact_date: r.rows_after for r in known.collect()}
        return self._list(spark, run, before, after, after, dict.fromkeys(after, folder))

    def merge(self, updates: DataFrame, run: str | None = None) -> DataFrame:
        """Replaces the rows whose key is among ``updates``, adds every update, and returns the new list.

        A NULL key never matches. Only days on which a row appears, disappears
        or changes are written; an update that equals the stored row changes nothing.
        """
        spark = updates.sparkSession
        listed = self.partitions(spark)
        if run is not None and not listed.where(F.col("run") == run).isEmpty():
            return listed
        stored = self._with_day(spark)
        columns = stored.columns
        updates = updates.withColumn(_DAY, F.to_date(self.time_col)).select(*columns)
        keys = updates.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        told = row_digest(columns)
        moves = (
            stored.select(_DAY, self.key, *told).join(keys, self.key, "left_semi").withColumn("_by", F.lit(-1))
            .unionByName(updates.select(_DAY, self.key, *told, F.lit(1).alias("_by")))
            .groupBy(_DAY, self.key, "_digest1", "_digest2").agg(F.sum("_by").alias("_by"))
            .where(F.col("_by") != 0)
        )
        changed = [r[0] for r in moves.select(_DAY).distinct().collect()]
        old = {r.fact_date: (r.folder, r.rows_after) for r in listed.collect()}
        merged = {r[0]: r[1] for r in updates.groupBy(_DAY).count().collect()}
        after = {day: rows for day, (_, rows) in old.items() if day not in changed}
        folders = {day: folder for day, (folder, _) in old.items() if day not in changed}
        if changed:
            held = stored.where(self._on(changed))
            gone = held.select(_DAY, self.key).join(keys, self.key, "left_semi").distinct()
            folder = self._write_days(updates.where(self._on(changed)), held, gone)
            written = self._count(spark, folder)
            after |= written
            folders |= dict.fromkeys(written, folder)
        return self._list(spark, run, {day: rows for day, (_, rows) in old.items()}, after, merged, folders)

    @staticmethod
    def _on(days: list) -> Column:
        known = [d for d in days if d is not None]
        return F.coalesce(F.col(_DAY).isin(known), F.lit(None in days))

    def _write_days(self, dated: DataFrame, held: DataFrame | None = None, gone: DataFrame | None = None) -> str:
        """Writes a new folder of day partitions. A busy day is split by key over several tasks.

        With ``held``, its rows are written too, without those whose day and key
        are in ``gone``. Such marks travel with the rows in the shuffle that lays
        out the days, so that the rows need no other one.
        """
        parts = int(dated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lay_out = lambda df: df.repartitionByRange(parts, F.col(_DAY), F.col(self.key))
        if held is None:
            laid_out = lay_out(dated)
        else:
            marked = dated.withColumn("_kind", F.lit(_NEW)).unionByName(held.withColumn("_kind", F.lit(_HELD)))
            marked = lay_out(marked.unionByName(gone.withColumn("_kind", F.lit(_GONE)), allowMissingColumns=True))
            least = F.min("_kind").over(Window.partitionBy(_DAY, self.key))
            laid_out = marked.withColumn("_least", least).where(
                (F.col("_kind") == _NEW) | ((F.col("_kind") == _HELD) & (F.col("_least") != _GONE))
            ).drop("_kind", "_least")
        return self._write_sorted(laid_out)

    def _write_sorted(self, laid_out: DataFrame) -> str:
        """Writes a new folder of day partitions, with the rows in the tasks that hold them."""
        folder = f"part={uuid.uuid4().hex}"
        laid_out = laid_out.sortWithinPartitions(_DAY, self.key)
        laid_out.write.option("compression", COMPRESSION).partitionBy(_DAY).parquet(f"{self.path}/days/{folder}")
        return folder

    def _count(self, spark: SparkSession, folder: str) -> dict:
        schema = f"`{self.key}` string, {_DAY} date"
        stored = spark.read.schema(schema).parquet(f"{self.path}/days/{folder}")
        return {r[0]: r[1] for r in stored.groupBy(_DAY).count().collect()}

    def _list(self, spark: SparkSession, run: str | None, before: dict, after: dict, merged: dict, folders: dict) -> DataFrame:
        """Writes the next list, with which a run takes effect."""
        rows = [
            (day, folders.get(day), before.get(day, 0), after.get(day, 0), merged.get(day, 0), run)
            for day in before.keys() | after.keys()
            if before.get(day) or after.get(day)
        ]
        numbers = [int(re.search(r"/(\d+)-\w+$", f)[1]) for f in complete_folders(spark, f"{self.path}/lists/*")]
        name = f"{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(f"{self.path}/lists/{name}")
        return self.partitions(spark)
