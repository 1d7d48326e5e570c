"""Compress vectors to one byte per part, with codebooks learned from all of them.

Vectors are rounded down to whole steps and cut into parts, and every part of a
vector is replaced by the number of the nearest of a few entries. Each round of
learning reads all vectors once. Most parts need no new search: when one was last
searched for, it was noted how far off the second-nearest entry was, and in which
round. As every round's codebook is kept, it is known how far each entry has moved
since, straight from there to here rather than along its way. If no other entry
can have come closer than the part's own one, that stays the nearest.

All numbers are whole, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.llm.storage import stored

_CHUNK = 1024  # vectors that are worked on at a time
_SLACK = 1e-3  # in steps, for rounding in square roots
_NOTE = np.dtype([("code", "u1"), ("round", "u1"), ("bound", "<f4")])  # kept for each part of a vector


@dataclass
class _History:
    """The codebooks of vectors of one length after each round, as arrays of (part, entry, component)."""

    books: list[np.ndarray]

    def drifts(self) -> np.ndarray:
        """For each past round, part and entry: how far at most any other entry of the part has moved since then."""
        moved = np.stack([np.sqrt(((self.books[-1] - old) ** 2).sum(2)) for old in self.books])
        others = np.repeat(moved[:, :, None], moved.shape[2], axis=2)
        others[:, :, np.arange(moved.shape[2]), np.arange(moved.shape[2])] = 0
        return others.max(3)

    def assign(self, x: np.ndarray, notes: np.ndarray | None, drifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """New notes and squared distances to the nearest entries for vectors cut into parts."""
        book, part = self.books[-1], np.arange(x.shape[1])
        if notes is None:
            notes, own = np.zeros(x.shape[:2], _NOTE), np.zeros(x.shape[:2], np.int64)
            row, of = (i.ravel() for i in np.indices(own.shape))
        else:
            notes, own = notes.copy(), ((x - book[part, notes["code"]]) ** 2).sum(2)
            row, of = np.nonzero(np.sqrt(own) >= notes["bound"] - drifts[notes["round"], part, notes["code"]] - _SLACK)
        apart = ((x[row, of, None] - book[of]) ** 2).sum(2)
        near, each = apart.argmin(1), np.arange(len(row))
        own[row, of] = apart[each, near]
        apart[each, near] = np.iinfo(np.int64).max
        fresh = np.zeros(len(row), _NOTE)
        fresh["code"], fresh["round"], fresh["bound"] = near, len(self.books) - 1, np.nextafter(np.sqrt(apart.min(1)).astype(np.float32), np.float32(0))
        notes[row, of] = fresh
        return notes, own

    def learn(self, totals: np.ndarray) -> None:
        """Add the next codebook: sums and counts (last component) of the parts of each entry; unused entries stay."""
        counts = totals[:, :, -1:]
        self.books.append(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), self.books[-1]))


def _steps(column: pa.Array, size: int, parts: int, scale: int) -> np.ndarray:
    """Vectors of ``size`` components in whole steps, cut into parts; zeros fill up the last one."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    if x.dtype.kind == "f":
        most = 1 << (60 - max(size, 8).bit_length()) // 2  # so that squared distances fit in 64 bits
        x = np.floor(np.clip(x.astype(np.float64) * scale, -most, most))
    return np.pad(x.astype(np.int64), ((0, 0), (0, -size % parts))).reshape(len(x), parts, -1)


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        own = batch.filter(pa.array(sizes == size))
        for k in range(0, own.num_rows, _CHUNK):
            yield size, own.slice(k, _CHUNK)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    width = rows.nbytes // max(1, len(rows))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(rows.tobytes())])


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_column: str = "vec_id", vector_column: str = "embedding", extra: tuple[str, ...] = ()
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of all vectors, and the final codebooks by vector length, as arrays of (part, entry, component).

    The codes have ``vec_id``, the columns ``extra``, the vector's length ``size``,
    ``code`` (a byte for each part) and ``error`` (the squared distance to the
    entries, in steps of ``1 / scale``). Codebooks start as the vectors of smallest
    id, NULL last; of equally near entries the first counts. Vectors that are NULL
    or hold a NULL, NaN or infinity are left out; repeated rows count each. Each
    vector length has codebooks of its own. If it isn't a multiple of ``parts``,
    zeros are added at the end. Components so large that squared distances would
    not fit in 64 bits (beyond 30,000 at 64 components) are held at that limit. An
    empty table gives no rows and no codebooks.
    """
    if not 1 <= entries <= 256 or not 0 <= rounds <= 255 or parts < 1:
        raise ValueError("need 1 to 256 entries, 0 to 255 rounds and at least one part")
    v, spark = F.col("vector"), vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), *extra, F.col(vector_column).alias("vector"))
    rows = rows.where(v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))).withColumn("size", F.size(v))
    history = {}
    for size in sorted(r[0] for r in rows.select("size").distinct().collect()):
        first = rows.where(F.col("size") == size).orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
        history[size] = _History([_steps(first, size, parts, scale).transpose(1, 0, 2)]) if size else _History([np.zeros((parts, 1, 0), np.int64)])
    carried = [f for f in rows.schema.fields if f.name not in ("vector", "size")]
    names = [f.name for f in carried]
    long, integer, binary = T.LongType(), T.IntegerType(), T.BinaryType()
    own = [("size", integer), ("vector", T.ArrayType(integer)), ("notes", binary), ("cell", long), ("total", long)]
    learned = T.StructType([*carried, *(T.StructField(*f) for f in own)])
    coded = T.StructType([*carried, T.StructField("size", integer), T.StructField("code", binary), T.StructField("error", long)])

    def assigned(batches: Iterator[pa.RecordBatch], books) -> Iterator[tuple]:
        """Size, rows, their parts, notes and distances, chunk by chunk."""
        drifts = {size: h.drifts() for size, h in books.value.items()}
        for batch in batches:
            for size, part in _by_size(batch):
                x = _steps(part.column("vector"), size, parts, scale) if size else np.zeros((part.num_rows, parts, 0), np.int64)
                notes = np.frombuffer(b"".join(part.column("notes").to_pylist()), _NOTE).reshape(-1, parts) if "notes" in part.schema.names else None
                yield size, part, x, *books.value[size].assign(x, notes, drifts[size])

    def learn(books):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, kinds = {}, []
            for size, part, x, notes, _ in assigned(batches, books):
                book = books.value[size].books[-1]
                total = totals.setdefault(size, np.zeros((*book.shape[:2], book.shape[2] + 1), np.int64))
                for p in range(parts):
                    for e in np.unique(notes["code"][:, p]):
                        mine = x[notes["code"][:, p] == e, p]
                        total[p, e, :-1] += mine.sum(0)
                        total[p, e, -1] += len(mine)
                n, kinds = part.num_rows, [part.column(c).type for c in names]
                flat = x.reshape(n, -1)[:, :size].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * size), pa.array(flat.ravel()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), part.column("size"), lists, _binary(notes), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], names=learned.names)
            for size, total in totals.items():
                n = total.size
                columns = [pa.array(np.full(n, size, np.int32)), pa.nulls(n, pa.list_(pa.int32())), pa.nulls(n, pa.binary()), pa.array(np.arange(n)), pa.array(total.ravel())]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(n, k) for k in kinds), *columns], names=learned.names)

        return run

    def code(books):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, part, _, notes, apart in assigned(batches, books):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), part.column("size"), _binary(np.ascontiguousarray(notes["code"])), pa.array(apart.sum(1))], names=coded.names)

        return run

    for _ in range(rounds if history else 0):
        noted = stored(rows.mapInArrow(learn(spark.sparkContext.broadcast(history)), learned), "vector-parts")
        sums = noted.where("cell is not null").groupBy("size", "cell").agg(F.sum("total").alias("total")).toPandas()
        for size, own_sums in sums.groupby("size"):
            book = history[size].books[-1]
            history[size].learn(own_sums.sort_values("cell")["total"].to_numpy().reshape(*book.shape[:2], -1))
        rows = noted.where("cell is null").drop("cell", "total")
    codes = stored(rows.mapInArrow(code(spark.sparkContext.broadcast(history)), coded), "vector-codes")
    return codes, {size: h.books[-1] for size, h in history.items()}


def with_group_sums(rows: DataFrame, group: str, value: str, into: str, most: int = 1000) -> DataFrame:
    """``rows`` with ``into``: the sum of ``value`` over all rows with an equal ``group``, NULLs together.

    A group with over one in ``most`` rows would crowd one task of a shuffle; there
    are fewer than ``most`` such groups, so their sums are sent to the rows. A sum
    that doesn't fit in a BIGINT is NULL.
    """
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.try_sum(value).alias(into), F.count(F.lit(1)).alias("_n"))
    least = rows.count() / most
    same = F.col(group).eqNullSafe(F.col("_group"))
    common = rows.join(F.broadcast(sums.where(F.col("_n") > least)), same, "left")
    rest = common.where("_n is null").select(*rows.columns).join(sums.where(F.col("_n") <= least).hint("merge"), same)
    return common.where("_n is not null").unionByName(rest).select(*rows.columns, into)
