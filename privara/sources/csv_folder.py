"""A folder of landing CSV files as numbered lines, read as a batch or as a stream.

Spark cuts a large file into blocks that tasks read apart. Lines are numbered
all the same: each is counted within its block, and the blocks before it in the
file are added up from a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Blocks up to this count are broadcast to the lines (about 200 bytes each).
BROADCAST_MAX_BLOCKS = 200_000

_BLOCK = ["_path", "_start", "_length", "_task"]


def read_files(spark: SparkSession, folder: str, by_delivery: bool = True, stream: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Unnumbered lines of all files under ``folder``; pass them, or a stream's micro-batches, to :func:`number_lines`.

    With ``by_delivery``, each delivery has a folder ``file_name=.../arrived_at=...``
    of its own, so that a file can be delivered twice under one name. Otherwise
    files lie in ``folder`` itself and arrive when they were last modified.
    """
    reader = spark.readStream if stream else spark.read
    # Only a line feed ends a line: a carriage return may be part of a value.
    reader = reader.option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if by_delivery:
        files = reader.schema("value string, file_name string, arrived_at string").text(folder)
        name, arrived = F.col("file_name"), F.col("arrived_at")
    else:
        files = reader.schema("value string").text(folder)
        name, arrived = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))), F.col("_metadata.file_modification_time")
    return files.select(
        name.alias("file_name"),
        arrived.cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_block_length").alias("_length"),
    )


def number_lines(files: DataFrame) -> DataFrame:
    """``file_name``, ``arrived_at``, ``line_no`` (from 1) and ``line`` of every line of :func:`read_files`.

    The lines are scanned twice and not shuffled. If the second scan cut the
    files into other blocks than the first, the job fails instead of
    numbering lines wrongly.
    """
    # A task reads a block from its first line to its last, so these numbers rise by one.
    lines = files.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.spark_partition_id())
    blocks = lines.groupBy(*_BLOCK).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).persist()
    small = blocks.count() <= BROADCAST_MAX_BLOCKS
    found = lines.join(F.broadcast(blocks) if small else blocks, _BLOCK, "left")
    at = F.col("_row") - F.col("_first")
    line_no = F.when((at >= 0) & (at < F.col("_n")), F.col("_before") + at + 1).otherwise(
        F.raise_error(F.lit("the files were cut into other blocks on the second read; run the job again"))
    )
    return found.select("file_name", "arrived_at", line_no.cast("int").alias("line_no"), "line")
