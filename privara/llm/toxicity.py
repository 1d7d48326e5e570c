"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal training gives every coordinate its own learning rate, and its L1
term leaves most weights at exactly zero. The model is therefore a short list
of cells and weights that every executor can hold, whatever the corpus' size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privara.llm.arrays import RangeHash, mix, text_bytes, text_slices, words
from privara.llm.quality import rated_texts

_CELLS = 20  # log2 of the hashed feature space
_LETTER = np.zeros(256, bool)
_LETTER[list(range(48, 58)) + list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Model:
    """Non-zero weights by hash cell, and the intercept."""

    cells: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << _CELLS, np.float32)
        out[self.cells] = self.weights
        return out


def _features(column: pa.Array, hasher: RangeHash) -> tuple[np.ndarray, np.ndarray]:
    """(text, cell) of every word, word pair and pair that skips one word; words are letters and digits, ASCII lower-cased."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    begin, end, first = words(data, offsets, _LETTER)
    h = hasher(data, begin, end)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, of = [h], [text]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        found.append(mix(h[:-gap] * np.uint64(salt) + h[gap:])[same])
        of.append(text[gap:][same])
    return np.concatenate(of), (np.concatenate(found) >> np.uint64(64 - _CELLS)).astype(np.int64)


def _train(examples: list[tuple[int, np.ndarray]], passes: int, alpha: float, beta: float, l1: float, l2: float, batch: int, min_texts: int = 3) -> Model:
    """FTRL-proximal over mini-batches; an example is (label, its distinct cells). The last cell is the intercept, without penalty.

    Cells of fewer than ``min_texts`` examples say nothing about other texts and get no weight.
    """
    n_cells = (1 << _CELLS) + 1
    common = np.zeros(n_cells, np.int64)
    for _, cells in examples:
        common[cells] += 1
    examples = [(label, cells[common[cells] >= min_texts]) for label, cells in examples]
    z, n, w = np.zeros(n_cells), np.zeros(n_cells), np.zeros(n_cells)
    penalty = np.full(n_cells, l1)
    penalty[-1] = 0
    for _ in range(passes):
        for k in range(0, len(examples), batch):
            part = examples[k : k + batch]
            sizes = [len(x) + 1 for _, x in part]
            cells = np.concatenate([np.append(x, n_cells - 1) for _, x in part])
            starts = np.cumsum([0, *sizes[:-1]])
            p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(w[cells], starts), -35, 35)))
            slope = np.repeat(p - np.array([y for y, _ in part]), sizes)
            at, own = np.unique(cells, return_inverse=True)
            g = np.bincount(own, slope)
            more = np.sqrt(n[at] + g * g)
            z[at] += g - (more - np.sqrt(n[at])) / alpha * w[at]
            n[at] += g * g
            w[at] = np.where(np.abs(z[at]) <= penalty[at], 0, (np.sign(z[at]) * penalty[at] - z[at]) / ((beta + more) / alpha + l2))
    at = np.flatnonzero(w[:-1])
    return Model(at, w[at].astype(np.float32), float(w[-1]))


def fit(docs: DataFrame, ratings: DataFrame, max_rated: int = 12_288, passes: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0, batch: int = 32) -> Model:
    """Learn from ``ratings`` (``doc_id``, ``toxic`` 0 or 1) of at most ``max_rated`` documents.

    Features are extracted in parallel; one task then learns from the bounded
    sample and returns the non-zero weights. Without ratings the model scores
    every text 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHash(3)
        for given in batches:
            for part in text_slices(given):
                text, cell = _features(part.column("text"), hasher)
                keys = np.unique(text << _CELLS | cell)
                cuts = np.searchsorted(keys, np.arange(1, part.num_rows) << _CELLS)
                lists = [(x & ((1 << _CELLS) - 1)).astype("<i4").tobytes() for x in np.split(keys, cuts)]
                yield pa.RecordBatch.from_arrays([part.column("rating"), pa.array(lists, pa.binary())], names=["rating", "cells"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(y, x) for given in batches for y, x in zip(*(c.to_pylist() for c in given.columns), strict=True)]
        rows.sort(key=lambda r: (zlib.crc32(r[1]), r[1], r[0]))  # the same order, and so the same model, in every run
        model = _train([(y, np.frombuffer(x, "<i4")) for y, x in rows], passes, alpha, beta, l1, l2, batch)
        yield pa.RecordBatch.from_arrays([pa.array([*model.cells, -1], pa.int64()), pa.array([*map(float, model.weights), model.intercept])], names=["cell", "weight"])

    sample = rated_texts(docs, ratings.where("toxic in (0, 1)"), "toxic", max_rated)
    found = sample.mapInArrow(extract, "rating int, cells binary").repartition(1).mapInArrow(learn, "cell long, weight double").toPandas()
    own = found["cell"] >= 0
    return Model(found["cell"][own].to_numpy(np.int64), found["weight"][own].to_numpy(np.float32), float(found["weight"][~own].sum()))


def score(docs: DataFrame, model: Model, extra: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``extra`` of every row of ``docs`` and ``score``, the probability from 0 to 1 that its text is toxic.

    Each distinct feature of a text counts once. NULL and empty texts get the
    score of the intercept alone; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = list(docs.select(*extra).schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, weights, base = RangeHash(3), shared.value.dense(), shared.value.intercept
        for given in batches:
            for part in text_slices(given, "_text"):
                text, cell = _features(part.column("_text"), hasher)
                used = weights[cell] != 0
                keys = np.unique(text[used] << _CELLS | cell[used])
                margin = base + np.bincount(keys >> _CELLS, weights[keys & ((1 << _CELLS) - 1)], part.num_rows)
                out = 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kinds), pa.array(out)], names=[*(f.name for f in kinds), "score"])

    return docs.select(*extra, F.col("text").alias("_text")).mapInArrow(run, T.StructType([*kinds, T.StructField("score", T.DoubleType())]))
