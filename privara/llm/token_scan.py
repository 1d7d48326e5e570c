"""Token counts of the documents in flat token files that have no index.

Such a file is nothing but token ids of one width, each document closed by a
separator id. Files are read in blocks of equal size, in parallel, and each
block is searched for separators in one vectorised comparison. A prefix scan over
one small row for each block, its number of separators and the last one's
position, then tells every block how many documents came before and where its first
one began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privara.llm.storage import stored


def _open(uri: str) -> pa.NativeFile:
    """A file for random reads, on a local, HDFS or object store path as Spark lists them."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + unquote(uri[5:]).lstrip("/"))
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


def document_lengths(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22) -> DataFrame:
    """``file``, ``document`` (from 0 in its file), ``start`` and ``n_tokens`` of every document under ``path``.

    ``start`` and ``n_tokens`` count tokens; the separator belongs to no document.
    Tokens after a file's last separator are a document too. Two separators in a
    row enclose an empty document, an empty file has none. ``dtype`` is NumPy's
    name of the ids' format.
    """
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, length, block in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first, total = block * block_tokens, length // width
                with _open(name) as file:
                    ids = np.frombuffer(file.read_at(min(block_tokens, total - first) * width, first * width), dtype)
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == total and ids[-1] != separator:
                    ends = np.append(ends, total)
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], names=["file", "block", "ends"])

    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")
    if files.where(F.col("length") % width != 0).limit(1).count():
        raise ValueError(f"a file under {path} is not a whole number of {dtype} ids")
    blocks = files.where("length > 0").select("file", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") / width - 1) / block_tokens))).alias("block"))
    blocks = blocks.repartition(4 * spark.sparkContext.defaultParallelism, "file", "block")
    found = stored(blocks.mapInArrow(search, "file string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "block", F.size("ends").alias("n"), F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1).alias("last"))
    sums = sums.select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("border"))

    def document(end, k):
        start = F.when(k == 0, F.col("border")).otherwise(F.get("ends", k - 1)) + 1
        return F.struct((F.col("documents") + k).alias("document"), start.alias("start"), (end - start).alias("n_tokens"))

    return found.join(sums, ["file", "block"]).select("file", F.explode(F.transform("ends", document)).alias("d")).select("file", "d.*")
