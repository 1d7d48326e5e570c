"""Source weights, quality scores and toxicity weights equal those worked out step by step."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from privara.llm import mixing, quality, toxicity


def _mix(sizes, x, budget):
    """Repeats of each source and the entropy of the weights at exponent ``x``."""
    total = sum(sizes)
    powers = [(n / total) ** x for n in sizes]
    weights = [p / sum(powers) for p in powers]
    size = budget or max(n / w for n, w in zip(sizes, weights, strict=True))
    return [size * w / n for n, w in zip(sizes, weights, strict=True)], -sum(w * math.log(w) for w in weights)


@pytest.mark.parametrize(("most", "entropy", "budget"), [(2.0, None, None), (5.0, None, None), (4.0, 0.9, None), (3.0, None, 5000.0), (1000.0, None, None)])
def test_temperature_is_the_flattest_within_limits(spark, most, entropy, budget):
    sizes = [6000, 2500, 900, 40]
    x, unit = mixing.temperature(spark.createDataFrame([(n,) for n in sizes], "tokens long"), most, entropy, budget)
    fits = lambda y: max(_mix(sizes, y, budget)[0]) <= most + 1e-6 and (entropy is None or _mix(sizes, y, budget)[1] <= entropy + 1e-6)
    assert fits(x) and (x == 0 or not fits(x - 1e-4))
    assert [unit * (n / sum(sizes)) ** x / n for n in sizes] == pytest.approx(_mix(sizes, x, budget)[0])


def test_quality_score_is_the_mean_log_ratio(spark):
    rng = random.Random(2)
    # Made-up texts; those with an even number are the trusted ones.
    texts = ["".join(rng.choices("ab é\n#" if k % 2 else "abc de", k=rng.choice([0, 3, 4, 5, 60]))) for k in range(60)]
    grams = lambda text: [text.encode()[k : k + 4] for k in range(len(text.encode()) - 3)]
    # A text of four bytes gives the cell of its only n-gram.
    cell = {g: int(quality._grams(np.frombuffer(g, np.uint8), np.array([0, 4]))[0][0]) for text in texts for g in grams(text)}
    counts = {name: np.zeros(quality._CELLS) for name in ("trusted", "raw")}
    for k, text in enumerate(texts):
        for g in grams(text):
            counts["raw"][cell[g]] += 1
            counts["trusted"][cell[g]] += k % 2 == 0
    share = {name: (n + 0.5) / (n.sum() + 0.5 * quality._CELLS) for name, n in counts.items()}
    want = {k: sum(math.log(share["trusted"][cell[g]] / share["raw"][cell[g]]) for g in grams(t)) / max(1, len(grams(t))) for k, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratings = spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(60)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.judge(docs, ratings).collect()}
    assert got == pytest.approx(want, abs=1e-5)


def test_training_equals_one_coordinate_at_a_time():
    rng = np.random.default_rng(4)
    examples = [(int(rng.random() < 0.4), np.unique(rng.integers(0, 30, 6))) for _ in range(80)]
    alpha, beta, l1, l2 = 0.7, 1.0, 0.4, 0.1
    z, n, bias = {}, {}, "intercept"

    def weight(c):
        limit = 0 if c == bias else l1
        at = z.get(c, 0.0)
        return 0.0 if abs(at) <= limit else -(at - math.copysign(limit, at)) / ((beta + math.sqrt(n[c])) / alpha + l2)

    for _ in range(3):
        for label, cells in examples:
            used = {c: weight(c) for c in [*cells.tolist(), bias]}
            slope = 1 / (1 + math.exp(-sum(used.values()))) - label
            for c, w in used.items():
                more = n.get(c, 0.0) + slope**2
                z[c] = z.get(c, 0.0) + slope - (math.sqrt(more) - math.sqrt(n.get(c, 0.0))) / alpha * w
                n[c] = more
    model = toxicity._train(examples, 3, alpha, beta, l1, l2, batch=1, min_texts=1)
    want = {c: weight(c) for c in z if c != bias and weight(c)}
    assert dict(zip(model.cells.tolist(), model.weights.tolist(), strict=True)) == pytest.approx(want, rel=1e-4)
    assert model.intercept == pytest.approx(weight(bias))
