"""Vector codes against a plain version that searches all entries in every round."""

from __future__ import annotations

import numpy as np
import pytest

from privara.llm import vector_codes


def _plain(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of whole-number vectors in order of their ids."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((x[:, :, None] - book[None]) ** 2).sum(3)
    for _ in range(rounds):
        codes = nearest().argmin(2)
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                mine = x[codes[:, p] == e, p]
                book[p, e] = [sum(c.tolist()) // len(mine) for c in mine.T]
    return nearest().argmin(2), nearest().min(2).sum(1), book


@pytest.mark.parametrize("entries, size", [(16, 24), (5, 13), (1, 8)])
def test_codes_equal_a_full_search(spark, entries, size):
    rng = np.random.default_rng(entries)
    x = (rng.normal(size=(30, size))[rng.integers(0, 30, 4000)] + 0.3 * rng.normal(size=(4000, size))).astype(np.float32)
    x[50:90] = x[3]  # repeated vectors
    x[90:95] = 0
    rows = [(k, v.tolist(), int(k % 3) or None) for k, v in enumerate(x)]
    odd = [None, [None] * size, [float("nan")] * size, [*[0.0] * (size - 1), float("inf")]]
    docs = spark.createDataFrame(rows + [(-1, v, 1) for v in odd], "vec_id long, embedding array<float>, label int").repartition(7)
    codes, books = vector_codes.compress(docs, entries=entries, extra=("label",))
    want_codes, want_errors, want_book = _plain(np.floor(x.astype(np.float64) * 4096).astype(np.int64), 8, entries, 6)
    got = vector_codes.with_group_sums(codes, "label", "error", "label_error").toPandas().sort_values("vec_id")
    assert list(books) == [size] and np.array_equal(books[size], want_book)
    assert got.vec_id.tolist() == list(range(len(x)))
    assert [list(c) for c in got.code] == want_codes.tolist() and got.error.tolist() == want_errors.tolist()
    label = np.arange(len(x)) % 3
    assert got.label_error.tolist() == [int(want_errors[label == k].sum()) for k in label]


def test_lengths_few_rows_and_none(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1e30, -1e30]), (3, []), (4, [0.5] * 9), (5, [0.25] * 9)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    codes, books = vector_codes.compress(docs)
    assert codes.count() == 6 and {s: b.shape for s, b in books.items()} == {0: (8, 1, 0), 2: (8, 3, 1), 9: (8, 2, 2)}
    assert codes.where("error != 0").count() == 0, "each distinct vector has an entry of its own"
    few = vector_codes.with_group_sums(codes, "size", "error", "all_errors", most=2)
    assert few.count() == 6
    codes, books = vector_codes.compress(docs.limit(0))
    assert codes.count() == 0 and not books
