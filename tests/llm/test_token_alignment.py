"""Token alignment against whole texts tokenized by the published libraries and compared pair by pair."""

from __future__ import annotations

import collections
import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from privara.llm import token_alignment

# Made-up texts.
TEXTS = [
    None, "", " ", "  ", "a", "Hello world, hello  world", "x\n  y\t z ", "un été à l'école 😀 ", "日本語 の text", "stands for▁a space", "<s> <|endoftext|> <0x41>",
    "don't 12 345 !! ??", "\x00 \x7f nbsp here", "    four = spaces()\n    again", "Hello world, hello  world", "word " * 3000, "é" * 500, "end ", " start", "a " * 3 + " b",
]


def _ends(parts: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for p in parts:
        out.append((at, at := at + len(p)))
    return out


def _plain(folder: str, texts: list) -> list[tuple]:
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that byte-level vocabularies write as themselves
    others = [b for b in range(256) if b not in visible]
    byte = {**{chr(b): b for b in visible}, **{chr(256 + k): b for k, b in enumerate(others)}}
    counts, found = collections.Counter(), []
    for text in texts:
        a, b = [], []
        if text:
            a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
            a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a, b = [], []
        a_at, b_at = (_ends(x) if a else [] for x in ((a_bytes, b_bytes) if a else ((), ())))
        both = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = ";".join(
            ",".join(str(i) for i, (_, e) in zip(a, a_at, strict=True) if s < e <= t) + "|" + ",".join(str(i) for i, (_, e) in zip(b, b_at, strict=True) if s < e <= t)
            for s, t in zip([0, *both], both, strict=False)
        ) if len(a) < 2000 else None
        starts = [[k for k, (s, e) in enumerate(b_at) if s < f and t < e] for t, f in a_at]
        links = [(i, b[k]) for i, ks in zip(a, starts, strict=True) for k in ks]
        counts.update(links)
        found.append((len(a), len(b), len(both), links, groups))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), groups) for n_a, n_b, n_groups, links, groups in found]


@pytest.mark.parametrize("most_pairs", [1 << 22, 60])
def test_alignment_equals_whole_texts(spark, most_pairs):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_best int")
    a_path, b_path = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    got = sorted(map(tuple, token_alignment.align(docs, a_path, b_path, most_pairs).collect()))
    for (doc, *row), want in zip(got, _plain(folder, TEXTS), strict=True):
        assert tuple(row[:6]) == want[:6], (doc, TEXTS[doc])
        assert want[6] is None or row[6] == want[6], (doc, TEXTS[doc])
    assert token_alignment.align(docs.limit(0), a_path, b_path).count() == 0
