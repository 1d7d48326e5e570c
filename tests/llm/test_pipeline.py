"""The stages from raw documents to packed sequences, run on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from privara.llm import packing

WORDS = "river stone quiet morning paper window garden winter letter bridge market summer yellow corner engine travel island bottle silver animal".split()
OWN = {"score": "a", "kept": "b", "n_words": "c", "_text": "d", "_row_key": "e", "mix_epoch": "f", "row": "g", "key": "h"}


def test_any_extra_column_stays_as_it_is(spark, tmp_path):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", "too short", None, texts[2] + " mail jo@example.com"]
    rows = [(k, t, "en", "web" if k % 3 else "books", len(t or ""), *OWN.values()) for k, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in OWN)
    docs = spark.createDataFrame(rows, names)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "personal data", "source mix", "packing"]
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns, name
        assert now.select(*OWN).distinct().collect() == [tuple(OWN.values())], name
        assert all(r["n_chars"] == len(r["text"]) for r in now.collect()), name
    left = {r["doc_id"]: r["text"] for r in now.collect()}
    assert not {40, 42, 43} & set(left) and "jo@example.com" not in " ".join(left.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == [c.split()[0] for c in packing.PIECES.split(", ")]
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)
