"""Vector links against all pairs, and token counts of flat files against what was written."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from privara.llm.components import components
from privara.llm.token_scan import document_lengths
from privara.llm.vector_links import fit, near_duplicate_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    x = np.concatenate([c + s * rng.normal(size=(12, 24)) for c in centres for s in [rng.choice([0.05, 0.25, 0.6])]]).astype(np.float32)
    x = np.concatenate([x, np.repeat(x[:1], 300, 0), 3 * x[5:9]])
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    while not np.array_equal(new := np.array([root[row].min() for row in close]), root):
        root = new
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(9000 + k, v) for k, v in enumerate(odd)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), chunk=100, deviations=None).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == [*(close.sum(1) - 1), *[0] * len(odd)]
    assert got.component_id.tolist() == [*root, *range(9000, 9000 + len(odd))]
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_each_length_is_linked_and_doubles_keep_their_range(spark):
    long, short = [1.0, 2.0, 3.0, 4.0], [3e-200, -1e-200]
    rows = [(1, long), (2, short), (3, [1e300 * c for c in long]), (4, [2 * c for c in short]), (5, [*short, 0.0]), (6, short)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (2, 2, 2), (3, 1, 1), (4, 2, 2), (5, 0, 5), (6, 2, 2)]


def test_likely_lists_hold_nearly_all_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4000, 64))
    x = (np.repeat(centres, 3, 0) + 0.2 * rng.normal(size=(12000, 64))).astype(np.float32)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    asked = np.arange(0, len(x), 50)
    want = ((unit[asked] @ unit.T) >= 0.95).sum(1) - 1
    got = near_duplicate_vectors(rows).toPandas().set_index("vec_id").n_links[asked].to_numpy()
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum() > 0


def test_an_index_for_many_vectors_is_fitted_in_little_memory(spark):
    rng = np.random.default_rng(5)
    sample = spark.createDataFrame([(v,) for v in rng.normal(size=(9000, 8)).tolist()], "vector array<double>")
    tracemalloc.start()
    index = fit(sample, total=10_000_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.centres) == 4096 and peak < 100e6


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 400)] + [(7, 7)]
    rng = np.random.default_rng(0)
    rows = [links[k] if k % 2 else links[k][::-1] for k in rng.permutation(len(links))]
    got = dict(map(tuple, components(spark.createDataFrame(rows, "x long, y long").repartition(7)).collect()))
    assert got == {**{k: 0 for k in range(1, 51)}, **{k: 100 for k in range(101, 400)}}


@pytest.mark.parametrize("block", [3, 1000])
def test_token_counts(spark, tmp_path, block):
    ends = 7
    files = {"a": [1, 2, ends, ends, 3, 4, 5, 6, 1, 1, ends], "b": [ends, 1, 2], "c": [], "d": [5] * 20}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    got = sorted((r["file"][-1], r["document"], r["start"], r["n_tokens"]) for r in document_lengths(spark, str(tmp_path), ends, block_tokens=block).collect())
    assert got == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 6), ("b", 0, 0, 0), ("b", 1, 1, 2), ("d", 0, 0, 20)]
    (tmp_path / "e").write_bytes(b"abc")
    with pytest.raises(ValueError, match="whole number"):
        document_lengths(spark, str(tmp_path), ends)
