"""Quality rules and a likelihood-ratio filter for whole documents.

Two multinomials over hashed character n-grams are compared: one counted on
trusted documents, one on the entire raw corpus. A document's score is the mean
log ratio of its n-grams, so length does not matter. Text of a kind that trusted
documents lack (symbol noise, shouted words, table debris) scores low. The
cut-off is the score that best tells good from bad rated documents; one number
for all, so equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import RangeHash, SPACE, covered, inner_windows, mix, per_text, text_bytes, text_slices, windows, words
from privara.llm.storage import stored

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_WIDTH = 4  # bytes in an n-gram
_CELLS = 1 << 18
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash cell of the n-gram at every byte, and which bytes begin one that stays inside its text."""
    n = max(0, len(data) - _WIDTH + 1)
    code = np.zeros(n, np.uint32)
    for k in range(_WIDTH):
        code |= data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
    code *= np.uint32(0x9E3779B1)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA77)
    inside = np.ones(n, bool)
    for k in range(1, _WIDTH):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n)]] = False
    return code >> np.uint32(32 - 18), inside


def gram_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each n-gram cell occurs in all texts; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                cells, inside = _grams(*text_bytes(part.column("text")))
                total += np.bincount(cells[inside], minlength=_CELLS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at >> 12), pa.array(at & 4095), pa.array(total[at])], names=["range", "cell", "n"])

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "range long, cell long, n long")
    sums = parts.groupBy("range", "cell").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(_CELLS, np.int64)
    out[(sums["range"].to_numpy(np.int64) << 12) + sums["cell"].to_numpy(np.int64)] = sums["n"]
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray, weight: float = 0.5) -> np.ndarray:
    """log(p_trusted / p_raw) of every cell; ``weight`` is added to each count."""
    share = lambda counts: (counts + weight) / (counts.sum() + weight * len(counts))
    return np.log(share(trusted)) - np.log(share(raw))


def _measure(data: np.ndarray, offsets: np.ndarray, hasher: RangeHash, size: int) -> list[np.ndarray]:
    """The columns ``MEASURES`` of each text."""
    begin, end, first = words(data, offsets)
    inside = ~SPACE[data]
    chars = per_text(inside & ((data & 0xC0) != 0x80), offsets)
    symbols = per_text(_SYMBOL[data], offsets)
    # Lines with a word: those from the start of a text or a line feed to the next.
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:] |= data == 10
    cuts = np.flatnonzero(edge)
    at, to = cuts[:-1], cuts[1:].copy()
    to -= data[to - 1] == 10 if len(to) else 0
    full = np.searchsorted(begin, at) < np.searchsorted(begin, to)
    at, to = at[full], to[full]
    text = np.searchsorted(offsets, at, "right") - 1
    _, kept = np.unique(hasher(data, at, to) ^ mix(text.astype(np.uint64)), return_index=True)
    lines = np.bincount(text, minlength=len(offsets) - 1) - np.bincount(text[kept], minlength=len(offsets) - 1)
    # Words in windows that a text has more than once.
    starts, text = inner_windows(first, size)
    keys = windows(hasher(data, begin, end), size)[starts] ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys) + 1, bool)[: len(keys)]
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    repeated = per_text(covered(starts[again], size, len(begin)), first)
    return [np.diff(first), chars, symbols, lines, repeated]


def _scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The mean of ``table`` over the n-grams of each text."""
    cells, inside = _grams(data, offsets)
    total = np.zeros(len(data) + 1)
    np.cumsum(np.where(inside, table[cells], 0), out=total[1 : len(cells) + 1], dtype=np.float64)
    total[len(cells) + 1 :] = total[len(cells)]
    counts = np.maximum(np.diff(offsets) - _WIDTH + 1, 0)
    # Rounding makes equal texts equal: sums depend on what precedes them by far less.
    return np.round((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(counts, 1), 7)


def measured(docs: DataFrame, ratios: np.ndarray, size: int = 8, extra: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``extra`` of every row, then ``MEASURES`` and ``score``, its mean log ratio (0 without an n-gram)."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))
    kinds = [f for f in docs.select(*extra).schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = RangeHash(1), shared.value
        for batch in batches:
            for part in text_slices(batch, "_text"):
                data, offsets = text_bytes(part.column("_text"))
                columns = [pa.array(x.astype(np.int64)) for x in _measure(data, offsets, hasher, size)]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kinds), *columns, pa.array(_scores(data, offsets, table))], names=[*(f.name for f in kinds), *MEASURES, "score"])

    from pyspark.sql import types as T

    schema = T.StructType([*kinds, *(T.StructField(m, T.LongType()) for m in MEASURES), T.StructField("score", T.DoubleType())])
    return docs.select(*extra, F.col("text").alias("_text")).mapInArrow(run, schema)


def scores(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every row, as in ``measured``; texts go no further than this."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_scores(*text_bytes(part.column("text")), shared.value))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def ratings_by_id(ratings: DataFrame, column: str) -> DataFrame:
    """``doc_id`` and ``rating``, the largest ``column`` of each id; rows with a NULL are ignored."""
    return ratings.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(column).cast("int").alias("rating"))


def rated_texts(docs: DataFrame, ratings: DataFrame, column: str, most: int, seed: int = 7) -> DataFrame:
    """``text`` and ``rating`` of at most ``most`` rated documents, chosen by a hash of their id and stored.

    ``ratings`` has ``doc_id`` and ``column``; rows with a NULL are ignored, and
    the largest rating of an id counts. Only this bounded list of ids is broadcast.
    """
    ids = ratings_by_id(ratings, column).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    return stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "rating"), "rated")


def best_cut(scores: DataFrame, steps: int = 4000, reach: float = 4.0) -> float:
    """The ``score`` from which on documents with ``rating`` 1 prevail most; minus infinity if a rating is missing."""
    place = F.greatest(F.lit(0), F.least(F.lit(steps - 1), F.floor((F.col("score") + reach) / (2 * reach) * steps))).cast("int")
    counts = np.zeros((2, steps))
    for row in scores.where("rating in (0, 1)").groupBy("rating", place.alias("place")).count().collect():
        counts[row["rating"], row["place"]] = row["count"]
    if not counts.sum(axis=1).all():
        return float("-inf")
    below = np.cumsum(counts / counts.sum(axis=1, keepdims=True), axis=1)
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 + 1) / steps * 2 * reach - reach


def judge(docs: DataFrame, ratings: DataFrame, extra: tuple[str, ...] = ("doc_id",), min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """The columns ``extra`` of every row of ``docs`` (none named like the new ones), its ``MEASURES``, ``score``, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent``
    percent of them in 8-word windows that the text has more than once. ``kept``:
    not failed, and a score of at least the cut-off. ``ratings`` holds ``doc_id``
    and ``quality`` (1 good, 0 bad); the good ones are the trusted documents. All
    rated documents are used, so small languages and sources weigh what they weigh
    in the corpus; the raw counts are those of all documents. Without a good and a bad rating the score rejects nothing. NULL
    texts have no words; repeated rows get one verdict each, the same for all.
    """
    rated = ratings_by_id(ratings, "quality")
    # The list of ratings grows with the corpus, so it is never broadcast.
    trusted = docs.select("doc_id", "text").join(rated.where("rating = 1").hint("merge"), "doc_id", "left_semi")
    ratios = log_ratios(gram_counts(trusted), gram_counts(docs))
    cut = best_cut(scores(docs.where("doc_id is not null"), ratios).join(rated.hint("merge"), "doc_id"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured(docs, ratios, extra=extra).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= F.lit(cut)))


def keep_good(docs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns, whatever their names."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return judge(rows, ratings, extra=("row",)).where("kept").select("row.*")
