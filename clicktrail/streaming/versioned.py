"""Facts kept current from file streams by adding new versions of the users a batch touches.

Every fact here is a function of the whole history of each user (sequence
numbers, sessions and dedupe all look back in time), and late or re-sent rows
must repair rows already written. So each micro-batch:

1. lands its raw rows, partitioned by a hash bucket of the user id;
2. finds the touched users: the batch's own, and those already holding a copy
   of a key the batch re-sends (a copy under another identity can move the
   kept row between users);
3. builds the fact of just these users from their landed history, and adds it
   as a new version. Readers take each user's newest version.

Nothing stored is rewritten, so a small batch leaves the rows of all other
users alone. Compaction is a job of its own. Rows without a user form one
history together.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources.storage import complete_folders

_BUCKET = "_user_bucket"
_VERSION = "_version"


def _of_users(rows: DataFrame, users: DataFrame, user_col: str, how: str = "left_semi") -> DataFrame:
    """Rows of the given users, or with ``left_anti`` those of all others. NULL counts as a user."""
    return rows.alias("r").join(users.alias("u"), F.col(f"r.{user_col}").eqNullSafe(F.col(f"u.{user_col}")), how)


@dataclass(frozen=True)
class VersionedTable:
    """A table below ``path`` that holds one or more versions of each user's rows.

    A version has the list of its users and their rows, written last. So one
    that stops halfway is never read, and a user whose rows all went away has
    a newest version without any. One writer at a time.
    """

    path: str
    user_col: str = "user_id"

    def _versions(self, spark: SparkSession) -> list[str]:
        """Folders of complete versions, oldest first, from the last compaction on."""
        found = sorted(f.removesuffix("/rows") for f in complete_folders(spark, f"{self.path}/versions/*/rows"))
        whole = [i for i, folder in enumerate(found) if "-whole-" in folder]
        return found[whole[-1] :] if whole else found

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._versions(spark))

    def append(self, users: DataFrame, make_rows: Callable[[DataFrame], DataFrame], kind: str = "part") -> None:
        """Adds a version of the distinct ``users``; ``make_rows`` gets them as a stored table and returns all of their rows."""
        spark = users.sparkSession
        known = self._versions(spark)
        number = 1 + (int(re.search(r"/(\d+)-\w+-\w+$", known[-1])[1]) if known else 0)
        folder = f"{self.path}/versions/{number:08d}-{kind}-{uuid.uuid4().hex}"
        users.select(self.user_col).distinct().withColumn(_VERSION, F.lit(number)).write.parquet(f"{folder}/users")
        stored = spark.read.parquet(f"{folder}/users")
        make_rows(stored.select(self.user_col)).withColumn(_VERSION, F.lit(number)).write.parquet(f"{folder}/rows")

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest version of every user."""
        folders = self._versions(spark)
        rows = spark.read.parquet(*[f"{folder}/rows" for folder in folders])
        if len(folders) == 1:
            return rows.drop(_VERSION)
        users = spark.read.parquet(*[f"{folder}/users" for folder in folders])
        newest = users.groupBy(self.user_col).agg(F.max(_VERSION).alias(_VERSION))
        same = F.col(f"r.{self.user_col}").eqNullSafe(F.col(f"n.{self.user_col}")) & (
            F.col(f"r.{_VERSION}") == F.col(f"n.{_VERSION}")
        )
        return rows.alias("r").join(newest.alias("n"), same, "left_semi").drop(_VERSION)

    def compact(self, spark: SparkSession) -> None:
        """Writes every user's newest version together, so that readers no longer need the older ones."""
        current = self.read(spark)
        self.append(current, lambda _users: current, kind="whole")


class StreamedFact:
    """A fact maintained from one or more landed streams.

    ``rebuild`` takes a dict of raw DataFrames (by stream name, each holding
    what the touched users need) and returns the fact rows, which must carry
    ``user_col``. ``copy_keys`` names, per stream, the key whose copies may
    sit under several users (None when copies always share the user).
    ``buckets`` only sets how finely landed rows are split for reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, T.StructType],
        rebuild: Callable[[dict[str, DataFrame]], DataFrame],
        copy_keys: dict[str, str | None],
        user_col: str = "user_id",
        buckets: int = 64,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.rebuild = rebuild
        self.copy_keys = copy_keys
        self.user_col = user_col
        self.buckets = buckets
        self.table = VersionedTable(f"{self.root}/fact", user_col)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.user_col), F.lit(self.buckets)).cast("int")

    def _landed(self, name: str, batch: str = "*") -> DataFrame:
        """Rows of a stream that have landed completely, with their bucket."""
        base = f"{self.root}/landing/{name}"
        schema = T.StructType([*self.schemas[name].fields, T.StructField(_BUCKET, T.IntegerType())])
        folders = complete_folders(self.spark, f"{base}/batch={batch}")
        if not folders:
            return self.spark.createDataFrame([], schema)
        with_batch = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(with_batch).option("basePath", base).parquet(*folders).drop("batch")

    def _land(self, name: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores a batch. One that is replayed after a stop has the same rows, so it lands once."""
        base = f"{self.root}/landing/{name}"
        if not complete_folders(self.spark, f"{base}/batch={batch_id}-*"):
            rows = batch.select(*self.schemas[name].names).withColumn(_BUCKET, self._bucket())
            rows.write.partitionBy(_BUCKET).parquet(f"{base}/batch={batch_id}-{uuid.uuid4().hex}")
        return self._landed(name, f"{batch_id}-*")

    def process(self, name: str, batch: DataFrame, batch_id: int) -> None:
        """Lands one micro-batch of stream ``name`` and adds a new version of the users it touches."""
        landed = self._land(name, batch, batch_id)
        users = landed.select(self.user_col)
        key = self.copy_keys.get(name)
        if key is not None:
            users = users.unionByName(
                self._landed(name).select(key, self.user_col).join(landed.select(key).distinct(), key, "left_semi").select(self.user_col)
            )
        self.table.append(users, self._rows_of)

    def _rows_of(self, users: DataFrame) -> DataFrame:
        # At most one small integer per bucket.
        buckets = [r[0] for r in users.select(self._bucket()).distinct().collect()]
        inputs = {}
        for stream, schema in self.schemas.items():
            rows = self._landed(stream)
            own = _of_users(rows.where(F.col(_BUCKET).isin(buckets)), users, self.user_col)
            key = self.copy_keys.get(stream)
            if key is not None:
                copies = rows.join(own.select(key).distinct(), key, "left_semi").select(*rows.columns)
                own = own.unionByName(_of_users(copies, users, self.user_col, "left_anti"))
            inputs[stream] = own.select(*schema.names)
        return _of_users(self.rebuild(inputs), users, self.user_col)

    def read(self) -> DataFrame:
        """The current fact; empty before the first batch."""
        if not self.table.exists(self.spark):
            self.table.append(self._landed(next(iter(self.schemas))), self._rows_of)
        return self.table.read(self.spark)

    def run(self, name: str, stream: DataFrame, checkpoint: str) -> None:
        """Consumes everything available on a stream, then stops (restartable from the checkpoint)."""
        query = (
            stream.writeStream.foreachBatch(lambda df, batch_id: self.process(name, df, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def table_stream(
    spark: SparkSession, source_dir: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """A table of the source folder read as a file stream with its declared schema.

    The table may be a folder of Parquet files (new files are new input) or a
    single ``<name>.parquet`` file in the source folder.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    is_dir = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
