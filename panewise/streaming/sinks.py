"""Idempotent streaming sinks.

* ``BatchFolderTable`` - an append-only table where every micro-batch writes
  its own folder ``batch=<id>`` in overwrite mode.  Replaying a batch id
  rewrites the same folder, giving exactly-once output on top of the
  checkpointed offsets.
* ``KeyedTable`` - a table holding one row per key.  A batch of new rows is
  merged with the stored rows of the partitions it touches, and these
  partitions are written anew, beside the old ones.  Readers take the newest
  finished version of each partition, so a crash at any point leaves the
  stored rows as they were.  A replayed batch starts from the versions before
  it, so merges may also add up.  Versions that no reader needs any more expire.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class BatchFolderTable:
    """Append-only table written one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: str | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path}/batch={batch_id}")

    def exists(self, spark: SparkSession) -> bool:
        return _exists(spark, self.path)

    def read_all(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batch folders, with the ``batch`` column kept; with a ``schema`` there may be none yet."""
        if schema is None:
            return spark.read.parquet(self.path)
        schema = f"{schema}, batch bigint"
        return spark.read.schema(schema).parquet(self.path) if self.exists(spark) else spark.createDataFrame([], schema)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{self.path}/batch={batch_id}")

    def delete_batch(self, spark: SparkSession, batch_id: int) -> None:
        """Delete a batch's folder; only for batches that the caller itself has written."""
        _delete(spark, f"{self.path}/batch={batch_id}")

    def read_others(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame:
        """Rows of all batches but one, which may be about to be rewritten."""
        if not _exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return (spark.read.schema(f"{schema}, batch bigint").parquet(self.path)
                .where(F.col("batch") != batch_id).drop("batch"))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        if not _exists(spark, self.path):
            if schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], schema)
        reader = spark.read
        if schema is not None:
            reader = reader.schema(f"{schema}, batch bigint")
        return reader.parquet(self.path).drop("batch")


class KeyedTable:
    """One row per key, stored in partitions of a derived column.

    ``partition_of`` maps a row to its partition value (for example the UTC
    day of a window start); ``merge`` combines the stored rows of the touched
    partitions with the new rows and must return one row per key.  (With
    ``replace_by_key`` a key may also stand for a group of rows, which new rows
    replace as a whole.)

    The table can be read as it was before any of the last ``readable_batches``
    batches, by queries that are still running or by a replay.  Older versions are
    deleted after each upsert if this object wrote them; those of earlier runs stay.
    With ``readable_batches=None`` nothing expires until ``keep_versions`` is called.
    """

    def __init__(self, path: str, keys: list[str], partition_of: Callable[[DataFrame], "F.Column"],
                 merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None, readable_batches: int | None = 5):
        self.path = path.rstrip("/")
        self.keys = keys
        self.partition_of = partition_of
        self.merge = merge or replace_by_key(keys)
        self.readable_batches = readable_batches
        self._written: set[str] = set()

    def _finished(self, spark: SparkSession) -> list[str]:
        """Partition folders of all finished versions, oldest first."""
        finished = {os.path.basename(os.path.dirname(p)) for p in _glob(spark, f"{self.path}/version=*/_SUCCESS")}
        return [f for f in sorted(_glob(spark, f"{self.path}/version=*/_part=*")) if f.split("/")[-2] in finished]

    def _newest(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """Folder of the newest finished version of every partition, of batches before ``before`` if given."""
        return _newest_parts(self._finished(spark), before)

    def _expire(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what no reader of the last batches needs."""
        folders = self._finished(spark)
        oldest = batch_id - self.readable_batches + 1
        self._delete_others(spark, folders, set(_newest_parts(folders, oldest).values())
                            | {f for f in folders if _batch_of(f.split("/")[-2]) >= oldest})

    def keep_versions(self, spark: SparkSession, batch_ids: list[int]) -> None:
        """Keep the table as it was after each of these batches; delete what only other versions need.

        A kept version is read with ``read(spark, before=batch_id + 1)``.
        """
        folders = self._finished(spark)
        self._delete_others(spark, folders, {f for b in batch_ids for f in _newest_parts(folders, b + 1).values()})

    def _delete_others(self, spark: SparkSession, folders: list[str], needed: set[str]) -> None:
        """Delete what this object wrote, except for the ``needed`` folders."""
        in_use = {f.split("/")[-2] for f in needed}
        for version in sorted(self._written - in_use):
            _delete(spark, f"{self.path}/{version}")
            self._written.remove(version)
        for folder in folders:
            if folder not in needed and folder.split("/")[-2] in self._written:
                _delete(spark, folder)

    def upsert(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Merge new rows into the table; a replayed ``batch_id`` starts from the versions before it.

        Without a ``batch_id`` the rows follow everything stored.
        """
        spark = updates.sparkSession
        if batch_id is None:
            batch_id = 1 + max((_batch_of(f.split("/")[-2]) for f in self._newest(spark).values()), default=-1)
        staged = updates.withColumn("_part", self.partition_of(updates)).persist()
        try:
            # A batch touches few partitions (days); their names let Spark skip the files of all others.
            parts = [r["_part"] for r in staged.select("_part").distinct().collect()]
            if not parts:
                return
            merged = staged.drop("_part")
            folders = self._newest(spark, before=batch_id)
            if folders:
                touched = F.col("_part").isin([p for p in parts if p is not None])
                if None in parts:
                    touched = F.coalesce(touched, F.lit(True))
                stored = (spark.read.schema(staged.schema).option("basePath", self.path)
                          .parquet(*folders.values()).where(touched))
                merged = self.merge(stored.select(*merged.columns), merged)
            version = f"version={batch_id:012d}-{os.urandom(4).hex()}"
            self._written.add(version)
            # Rebalancing leaves few, well-filled files in each partition.
            (merged.withColumn("_part", self.partition_of(merged)).hint("rebalance", F.col("_part"))
             .write.partitionBy("_part").parquet(f"{self.path}/{version}"))
        finally:
            staged.unpersist()
        if self.readable_batches is not None:
            self._expire(spark, batch_id)

    def read(self, spark: SparkSession, schema: StructType | str | None = None, before: int | None = None,
             near: DataFrame | None = None) -> DataFrame:
        """The stored rows, or those stored before batch ``before``; with ``near`` only of the partitions of its rows.

        Where nothing is stored the result is empty if ``schema`` is given, else it is an error.
        """
        folders = self._newest(spark, before)
        if near is not None:
            parts = {r[0] for r in near.select(self.partition_of(near)).distinct().collect()}
            folders = {name: f for name, f in folders.items() if name in {f"_part={p}" for p in parts}}
        if folders:
            return spark.read.parquet(*folders.values())
        if schema is None:
            raise FileNotFoundError(self.path)
        return spark.createDataFrame([], schema)


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _newest_parts(folders: list[str], before: int | None) -> dict[str, str]:
    """The last folder of every partition among folders in order of version, of batches before ``before`` if given."""
    return {f.split("/")[-1]: f for f in folders if before is None or _batch_of(f.split("/")[-2]) < before}


def _batch_of(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])


def replace_by_key(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows replace stored rows with the same key."""
    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        new_keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        cond = None
        for k in keys:
            c = stored[k].eqNullSafe(new_keys[f"_k_{k}"])
            cond = c if cond is None else cond & c
        return stored.join(new_keys, cond, "left_anti").unionByName(new)
    return merge


def start_console(df: DataFrame, label: str | None = None, mode: str = "append", checkpoint_path: str | None = None):
    """Print a stream's results, optionally tagged with a label column."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    writer = out.writeStream.format("console").outputMode(mode).option("truncate", "false")
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    return writer.start()
