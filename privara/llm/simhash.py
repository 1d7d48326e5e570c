"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A 64-bit fingerprint summarises a text's word shingles. To find all pairs
within ``max_bits`` without comparing all pairs, fingerprints are cut into
``max_bits // 2 + 1`` segments: of two that are close enough, some segment
differs by one bit at most. Every segment is therefore indexed once for each of
its bits with that bit deleted, equal index entries bring candidates together,
and only candidates whose full distance is small enough are linked.

Equal fingerprints are one row from the start. Inside one index entry, a search
that removes what it has reached links a large group of near copies in time
close to its size and writes one link for each member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import forest
from privara.llm.components import components
from privara.llm.storage import stored

BITS = 64


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's SimHash: bit i is set if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased; words are runs of characters other than
    ASCII white space. A text of fewer words than ``shingle`` has one shingle,
    a text without words the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    hashes = np.array([digest(data[s:e], 42) for s, e in zip(starts, ends[-n:].tolist(), strict=True)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text", key: Column | None = None) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed BIGINT) of every document, and ``key``, a text, if given; texts are read whole."""
    keys = [] if key is None else [key.alias("key")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), *batch.columns[2:]], names=["doc_id", "fp", *batch.schema.names[2:]])

    given = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *keys)
    return given.mapInArrow(run, "doc_id long, fp long" + ", key string" * len(keys))


def _segments(max_bits: int) -> list[int]:
    """Bit masks of the segments."""
    cuts = [BITS * k // (max_bits // 2 + 1) for k in range(max_bits // 2 + 2)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _reach(fps: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all ``fps`` between which steps of at most ``max_bits`` lead."""
    a, b, rest = [], [], fps
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            found = rest[near]
            if len(found):
                a.append(np.full(len(found), at)), b.append(found)
                todo.extend(found)
                rest = rest[~near]
    return a, b


def _link_equal_entries(max_bits: int):
    """Links among rows (entry, key, fp) that share entry and key; rows come sorted by them."""
    few = 8

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        bit, key, fp = rows
        new = np.ones(len(fp), bool)
        new[1:] = (bit[1:] != bit[:-1]) | (key[1:] != key[:-1])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(fp)))
        group = np.repeat(np.arange(len(first)), sizes)
        small = (sizes <= few)[group]
        a, b = [], []
        for step in range(1, few):
            i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
            i = i[np.bitwise_count(fp[i] ^ fp[i + step]) <= max_bits]
            a.append(fp[i]), b.append(fp[i + step])
        for s, n in zip(first[sizes > few], sizes[sizes > few], strict=True):
            more = _reach(fp[s : s + n], max_bits)
            a += more[0]
            b += more[1]
        node, root = forest(*(np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (a, b)))
        apart = node != root
        return pa.RecordBatch.from_arrays([pa.array(node[apart]), pa.array(root[apart])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        size, full = 0, 1 << 18
        for batch in batches:
            held.append([batch.column(k).to_numpy() for k in (0, 1)] + [batch.column(2).to_numpy().view(np.uint64)])
            size += batch.num_rows
            if size < full:
                continue
            rows = [np.concatenate(x) for x in zip(*held, strict=True)]
            same = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            cut = int(np.argmax(same))  # the last entry may go on in the next batch
            held, size = [[x[cut:] for x in rows]], len(same) - cut
            full = max(1 << 18, 2 * size)
            if cut:
                yield links([x[:cut] for x in rows])
        if size:
            yield links([np.concatenate(x) for x in zip(*held, strict=True)])

    return run


def close_fingerprints(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints ``fp`` within ``max_bits`` of each other, directly or by steps."""
    if not 0 <= max_bits < BITS:
        raise ValueError("max_bits must be from 0 to 63")
    entries = []
    for segment in _segments(max_bits):
        entries += [_signed(segment & ~(1 << k)) for k in range(BITS) if segment >> k & 1]
    index = distinct.select("fp", F.posexplode(F.array([F.col("fp").bitwiseAND(F.lit(m)) for m in entries])).alias("bit", "key"))
    together = index.select("bit", "key", "fp").repartition("bit", "key").sortWithinPartitions("bit", "key")
    return together.mapInArrow(_link_equal_entries(max_bits), "a long, b long").distinct()


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``fp``, ``least`` and ``root``, one fingerprint that names the group, for each row of ``distinct``."""
    roots = components(close_fingerprints(distinct.select("fp"), max_bits))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reached by links between
    fingerprints at most ``max_bits`` apart. Texts that are NULL or hold no word
    have the fingerprint 0 and are linked like any other. Rows with a NULL
    ``doc_id`` are kept; they take part in links but name a component only if no
    other row does. Repeated rows stay repeated, an empty table gives an empty
    result, and other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    of = _rooted(distinct, max_bits)
    least = of.groupBy("root").agg(F.min("least").alias("component_id"))
    named = of.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` from each group that ``near_duplicates`` finds: that of the smallest id, a NULL id last.

    Rows are told apart by id and text together, so ids may be NULL or used for several texts.
    """
    key = F.sha2(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(":"), F.coalesce(F.col(text_column), F.lit(""))), 256)
    prints = stored(fingerprints(docs, shingle, id_column, text_column, key), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = _rooted(prints.groupBy("fp").agg(F.min(row).alias("least")), max_bits).groupBy("root").agg(F.min("least")["key"].alias("key"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(first.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
