"""Pack tokenized documents into training sequences of one capacity.

Documents are cut so that every piece has a length of ``capacity // j`` for some
whole j. Pieces of one such class fill a sequence in a fixed number, j, with
next to no rest, so a worker only counts pieces: no search for room, no sorting,
and nothing to agree on with other workers. What is left in unfinished sequences
when a worker's documents end is laid end to end and cut once more.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import text_slices
from privara.llm.tokens import END_OF_TEXT, encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def classes(capacity: int) -> np.ndarray:
    """For each number of tokens up to ``capacity``, the longest class length that fits in it."""
    lengths = np.zeros(capacity + 1, np.int64)
    lengths[[capacity // j for j in range(1, capacity + 1)]] = [capacity // j for j in range(1, capacity + 1)]
    return np.maximum.accumulate(lengths)


class _Packer:
    """Places one worker's pieces; rows are (doc_id, start, ids, doc_tokens, sequence_id, offset)."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.fits = classes(capacity).tolist()
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids, total, self.next, offset))
            offset += len(ids)
        self.next += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        total, at = len(ids), 0
        while at < total:
            size = self.fits[min(self.capacity, total - at)]
            waiting = self.open.setdefault(size, [])
            waiting.append((doc, at, ids[at : at + size], total))
            at += size
            if len(waiting) == self.capacity // size:
                self._close(self.open.pop(size))

    def finish(self) -> None:
        """Fill whole sequences with all waiting pieces; the rest gets sequences of falling powers of two."""
        rest = sum(size * len(pieces) for size, pieces in self.open.items())
        room = [self.capacity] * (rest // self.capacity)
        room += [1 << k for k in reversed(range(self.capacity.bit_length())) if rest % self.capacity >> k & 1]
        room, held, free = iter(room), [], 0
        for size in sorted(self.open, reverse=True):
            for doc, start, ids, total in self.open[size]:
                while len(ids):
                    free = free or next(room)
                    held.append((doc, start, ids[:free], total))
                    used = len(ids[:free])
                    start, ids, free = start + used, ids[used:], free - used
                    if not free:
                        self._close(held)
                        held = []
        self.open = {}

    def batch(self) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*self.rows, strict=True) if self.rows else [[]] * 6
        self.rows = []
        columns = [start, [len(x) for x in ids], [x.tobytes() for x in ids], total, sequence, offset]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=names)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0, added: tuple[str, int] = END_OF_TEXT) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    Each document is its token ids followed by ``end_id``. A piece has the
    document's ``doc_id`` and ``doc_tokens``, its ``start`` and ``length`` there,
    its ``ids`` (unsigned 32-bit, little-endian), and a ``sequence_id`` and
    ``offset``. Offsets of a sequence leave no gap; it is meant to be padded to
    ``capacity`` unless its length is a power of two. NULL and empty texts are
    their end id alone; the name of the ``added`` token in a text is one id; repeated rows are packed each; an empty table gives no
    piece. ``vocabulary`` is a file that ``tokens.Encoder`` reads, present on all
    workers.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = functools.partial(encoder(vocabulary).encode_with, added)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for part in text_slices(batch, limit=1 << 22):
                ids, first = encode(part.column("text"))
                for k, doc in enumerate(part.column("doc_id").to_pylist()):
                    packer.add(doc, np.concatenate([ids[first[k] : first[k + 1]], end]))
                yield packer.batch()
        packer.finish()
        yield packer.batch()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)
