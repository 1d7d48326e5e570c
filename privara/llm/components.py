"""Connected components of a link table, found with joins and aggregations.

Rounds alternate two steps on the links: every node's larger neighbours are
tied to its smallest one, then its smaller neighbours are. Links between
different nodes never grow in number, and after a few rounds each component is
a star around its smallest node. Before the rounds each partition replaces its
own links by such stars, which removes most of them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import forest
from privara.llm.storage import stored


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        keep = node != root
        yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(root[keep])], names=["a", "b"])


def _tie(links: DataFrame) -> DataFrame:
    """One round; ``links`` has distinct rows with ``a`` > ``b``."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m"))
    up = both.where("b > a").join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    up = up.where("a > b").distinct()
    least = up.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), "m")
    down = up.join(least, F.col("a") == F.col("k"))
    return down.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.a", "l.b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every linked node but the roots themselves.

    ``links`` has two BIGINT columns without NULLs. No links give no rows.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links = stored(links.mapInArrow(_local_stars, "a long, b long").distinct(), "links")
    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    last = mark(links)
    while last[0]:
        links = stored(_tie(links), "links")
        now = mark(links)
        if now == last:
            break
        last = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
