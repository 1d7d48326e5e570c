"""Remove word passages that already occur earlier in the corpus, exactly.

A window is ``size`` consecutive words of one document. A word goes if some
window over it has occurred before: in a document of smaller id, or earlier in
its own. Most windows occur once, so a count-min sketch sorts those out first:

1. Every slice of the corpus writes down sketch cells for its windows. Each
   window is represented by its rarest-looking inner word group (the one of
   smallest hash), which neighbouring windows share, so a sixth of the cells
   serves. Cells are added up by cell range; what stays are two bits for each
   cell: whether its count is two or more, and whether it is high. Counts can only be
   too high.
2. Windows whose cells are all set are grouped by hashes of their words, 160 bits in all.
   Within a slice only the first of equal windows is passed on, so even a passage
   that half the corpus shares sends few rows to any group. Windows travel together
   by their word group, but where many texts share that group, such as a common
   phrase, each window goes its own way.
3. Documents get the starts of their repeated windows and are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from privara.llm.arrays import RangeHash, covered, inner_windows, text_bytes, text_slices, windows, words

_ROWS = 2  # of the sketch; each uses a hash function of its own
_ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]
_SHARD = 20  # log2 of the cells that are merged as one array
_LAST = (1 << 63) - 1
_COMMON = 250  # from this count on a word group is a common one


class _Slice:
    """The windows of one slice of texts and the sketch cells of each window."""

    def __init__(self, column: pa.Array, size: int, hasher: RangeHash):
        self.data, offsets = text_bytes(column)
        self.begin, self.end, self.first = words(self.data, offsets)
        self.hashes = hasher(self.data, self.begin, self.end)
        self.starts, self.text = inner_windows(self.first, size)
        group = max(1, size // 2)
        inner = windows(self.hashes, group)
        least, at = inner[self.starts].copy(), self.starts.copy()
        for k in range(1, size - group + 1):
            other = inner[self.starts + k]
            less = other < least
            least[less] = other[less]
            at[less] = self.starts[less] + k
        self.least, self.at = least, at

    def cells(self, bits: int, least: np.ndarray) -> list[np.ndarray]:
        return [(least * odd) >> np.uint64(64 - bits) for odd in _ODD]


def _sketch(docs: DataFrame, size: int, bits: int) -> np.ndarray:
    """For each row of the sketch and each cell two bits: at least two word groups fell into it, and at least ``_COMMON``."""
    shards = 1 << max(0, bits - _SHARD)
    width = 1 << min(bits, _SHARD)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHash(1)
        for batch in batches:
            for part in text_slices(batch, limit=1 << 22):
                s = _Slice(part.column("text"), size, hasher)
                new = np.ones(len(s.at), bool)
                new[1:] = s.at[1:] != s.at[:-1]
                ids, cells = [], []
                for row, cell in enumerate(s.cells(bits, s.least[new])):
                    cell.sort()
                    cuts = np.searchsorted(cell, np.arange(1, shards, dtype=np.uint64) * np.uint64(width))
                    for shard, own in enumerate(np.split((cell & np.uint64(width - 1)).astype(np.uint32), cuts)):
                        if len(own):
                            ids.append(row * shards + shard)
                            cells.append(own.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(cells, pa.binary())], names=["shard", "cells"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(cells.as_buffer(), np.uint32)
                counts = total.setdefault(shard, np.zeros(width, np.uint8))
                cell, times = np.unique(own, return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, _COMMON)
        for shard, counts in total.items():
            found = np.packbits([counts > 1, counts >= _COMMON], axis=1).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([found], pa.binary())], names=["shard", "bits"])

    noted = docs.select("text").mapInArrow(note, "shard int, cells binary").repartition("shard")
    out = np.zeros((2, _ROWS * shards, (width + 7) // 8), np.uint8)
    for shard, found in noted.mapInArrow(add_up, "shard int, bits binary").toLocalIterator():
        out[:, shard] = np.frombuffer(found, np.uint8).reshape(2, -1)
    return out.reshape(2, _ROWS, -1)


def _repeats(docs: DataFrame, size: int, bits: int, sketch) -> DataFrame:
    """Windows that may be repeated, and per text those already known to be repeats (``known``).

    A row has the hashes ``h1``, ``h2`` of successive windows with one word group
    (``group``), or of one window if that group is common (then ``group`` is ``h1``), and where the first begins: its word number in the upper half of
    ``pos``, the text's checksum in the lower.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, second, seen = RangeHash(1), RangeHash(2), sketch.value
        for batch in batches:
            for part in text_slices(batch, limit=1 << 22):
                s = _Slice(part.column("text"), size, hasher)
                maybe, common = np.ones((2, len(s.starts)), bool)
                for row, cell in enumerate(s.cells(bits, s.least)):
                    for flags, marks in zip((maybe, common), seen, strict=True):
                        flags &= (marks[row][cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                starts, text, at, group, common = (x[maybe] for x in (s.starts, s.text, s.at, s.least, common))
                if not len(starts):
                    continue
                h1 = windows(s.hashes, size)[starts]
                h2 = windows(second(s.data, s.begin, s.end), size, 0xD6E8FEB86659FD93)[starts]
                doc, mark = part.column("doc_id").to_numpy(), part.column("mark").to_numpy()
                pos = (starts - s.first[text]) << 32 | mark[text]
                order = np.lexsort((pos, doc[text], h2, h1))
                a, b = order[:-1], order[1:]
                same = (h1[a] == h1[b]) & (h2[a] == h2[b])
                head = np.concatenate([[True], ~same])
                lead = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
                later = (doc[text[order]] != doc[text[lead]]) | (pos[order] != pos[lead])
                firsts, known = np.sort(order[head]), np.sort(order[later])
                owner, cut = np.unique(text[known], return_index=True)
                lists = [x.astype("<i4").tobytes() for x in np.split((pos[known] >> 32), cut[1:])] if len(owner) else []
                # Neighbours that share their word group travel as one row.
                new = np.ones(len(firsts), bool)
                new[1:] = (starts[firsts[1:]] != starts[firsts[:-1]] + 1) | (at[firsts[1:]] != at[firsts[:-1]]) | common[firsts[1:]]
                group = np.where(common, h1, group)
                lead = firsts[new]
                borders = pa.array(np.append(np.flatnonzero(new), [len(firsts)] * (1 + len(owner))), pa.int32())
                hashes = [pa.ListArray.from_arrays(borders, pa.array(x)) for x in (h1[firsts].view(np.int64), h2[firsts].view(np.int64).astype(np.int32))]
                columns = [(group[lead].view(np.int64), doc[owner] * 0x9E3779B9 + owner), (doc[text[lead]], doc[owner]), (pos[lead], mark[owner])]
                lists = pa.array([None] * len(lead) + lists, pa.binary())
                yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in columns), *hashes, lists], names=["group", "doc_id", "pos", "h1", "h2", "known"])

    return docs.select("doc_id", "mark", "text").mapInArrow(run, "group long, doc_id long, pos long, h1 array<long>, h2 array<int>, known binary")


def _rewrite(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, pos, known in zip(*(batch.column(c) for c in ("text", "pos", "known")), strict=True):
                own = text.as_py()
                parts = (own or "").encode("utf-8", "surrogatepass").split()
                lists = [np.asarray(pos.values, np.int64) >> 32] if pos.is_valid else []
                lists += [np.frombuffer(x.as_buffer(), "<i4") for x in known] if known.is_valid else []
                out = covered(np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64), size, len(parts))
                texts.append(None if own is None else b" ".join(compress(parts, (~out).tolist())))
                totals.append(len(parts))
                gone.append(int(out.sum()))
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), kept, pa.array(totals), pa.array(gone)], names=["doc_id", "text", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, size: int = 20, max_sketch_bits: int = 29) -> DataFrame:
    """``doc_id``, ``text`` (kept words joined by one space), ``n_words`` and ``n_removed`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space and are compared
    unchanged. Texts without a word stay as empty, NULL texts as NULL. Rows with
    a NULL ``doc_id`` count as later than all others. Of rows that repeat id and
    text, none is earlier, so a repeated row loses nothing to its twin; rows that
    share only the id are ordered by a checksum of the text. The sketch has about
    four cells for each group it holds, and at most ``2**max_sketch_bits`` (two
    rows of two bits, 256 MB at the default) as every executor gets a copy; beyond
    that more windows go to the exact grouping, and the result is the same.
    """
    given = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), F.col("text"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("mark"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max_sketch_bits, max(12, int(total // 10).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(_sketch(given, size, bits))
    runs = _repeats(given, size, bits, sketch).repartition("group")
    rows = runs.select("group", "doc_id", "pos", "known", F.posexplode_outer(F.arrays_zip("h1", "h2")).alias("k", "h"))
    rows = rows.select("group", "doc_id", (F.col("pos") + F.shiftleft(F.coalesce("k", F.lit(0)).cast("long"), 32)).alias("pos"), "known", "h.h1", "h.h2")
    own = Window.partitionBy("group", "h1", "h2")  # rows of a group are together already
    rows = rows.withColumn("first", F.min(F.when(F.col("known").isNull(), F.struct("doc_id", "pos"))).over(own))
    rows = rows.where(F.col("known").isNotNull() | (F.struct("doc_id", "pos") > F.col("first")))
    starts = rows.groupBy("doc_id", F.col("pos").bitwiseAND(F.lit(0xFFFFFFFF)).alias("mark")).agg(F.collect_list(F.when(F.col("known").isNull(), F.col("pos"))).alias("pos"), F.collect_list("known").alias("known"))
    both = given.join(starts, ["doc_id", "mark"], "left").select("doc_id", "text", "pos", "known")
    out = both.mapInArrow(_rewrite(size), "doc_id long, text string, n_words long, n_removed long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
