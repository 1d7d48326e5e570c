"""Where a job keeps a table: a plain Parquet folder, or a catalog table bucketed by subject.

Key tables and protected tables are joined on the subject again and again
(protect, reveal, rotate, erase, access requests). Stored as catalog tables
bucketed by the subject with the same bucket count, those joins read matching
buckets side by side and shuffle neither table. The bucket count comes from
``spark.privara.buckets`` (default: the session's default parallelism); size
it so one bucket of the largest table fits a task comfortably.
"""

from __future__ import annotations

import dataclasses
import errno
import os
import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUCKETS_CONF = "spark.privara.buckets"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for subject-keyed tables: the session setting, else the default parallelism."""
    conf = spark.conf.get(BUCKETS_CONF, None)
    if conf:
        return int(conf)
    return spark.sparkContext.defaultParallelism


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _path_exists(spark: SparkSession, path: str) -> bool:
    hpath, files = _file_system(spark, path)
    return files.exists(hpath)


def move_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder in one step; False if ``target`` exists, also if another process makes it at the same moment.

    Relies on the storage's own atomic rename, which HDFS and local disks have.
    """
    (start, files), (end, _) = _file_system(spark, source), _file_system(spark, target)
    files.mkdirs(end.getParent())
    if files.getUri().getScheme() == "file":
        try:
            os.rename(start.toUri().getPath(), end.toUri().getPath())
        except OSError as exc:
            if exc.errno in (errno.ENOTEMPTY, errno.EEXIST):
                return False
            raise
        return True
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(start, end, options)
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


@dataclasses.dataclass(frozen=True)
class Store:
    """A table's storage: ``location`` always; a catalog ``table`` name when bucketed."""

    location: str
    table: str | None = None
    buckets: int | None = None
    bucket_column: str = "ID"

    def exists(self, spark: SparkSession) -> bool:
        if self.table:
            return spark.catalog.tableExists(self.table)
        return _path_exists(spark, self.location)

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        if self.table:
            spark.catalog.refreshTable(self.table)  # other jobs may have added parts
            return spark.table(self.table)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.option("recursiveFileLookup", "true").parquet(self.location)

    def next_part(self, spark: SparkSession) -> str:
        """The folder that the next part of this table will have; see :meth:`add_part`."""
        folder, files = _file_system(spark, self.location)
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        taken = [int(n[5:]) for n in names if re.fullmatch(r"part\.[0-9]{8}", n)]
        return f"{self.location}/part.{max(taken, default=0) + 1:08d}"

    def add_part(self, spark: SparkSession, part: Store, place: str) -> bool:
        """Make ``part``, written in this table's layout, the part at ``place``; False if another job took that place.

        All its rows appear at once. Parts are numbered, so a job that looked up the
        next place before it read the table knows on success that it missed nothing.
        """
        return move_folder(spark, part.location, place)

    def write(self, df: DataFrame, mode: str = "errorifexists") -> None:
        """Write ``df``; bucketed stores write one file per bucket per write."""
        if not self.table:
            df.write.mode(mode).parquet(self.location)
            return
        w = df
        if self.buckets:
            w = df.repartition(self.buckets, self.bucket_column)
        writer = w.write.mode(mode).format("parquet").option("path", self.location).option("recursiveFileLookup", "true")
        if self.buckets:
            writer = writer.bucketBy(self.buckets, self.bucket_column).sortBy(self.bucket_column)
        writer.saveAsTable(self.table)


def discard(spark: SparkSession, store: Store) -> None:
    """Delete a table that the calling job made itself, so that no copy of an erased or replaced key stays in storage."""
    if store.table:
        spark.sql(f"DROP TABLE IF EXISTS {store.table}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store.location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def as_store(where: str | Store) -> Store:
    """A :class:`Store` for a folder path or an existing store."""
    return where if isinstance(where, Store) else Store(location=where)


def bucketed(spark: SparkSession, location: str, table: str, buckets: int | None = None) -> Store:
    """A catalog table at ``location`` bucketed by ``ID``."""
    return Store(location=location, table=table, buckets=buckets or default_buckets(spark))
