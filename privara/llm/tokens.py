"""Token ids of whole text columns under a byte-level BPE vocabulary.

Most words of a batch repeat. The split rule of these vocabularies always starts
a new piece at a single space before a visible character, so texts can be cut
there, each distinct cut encoded once, and the ids put together again.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from privara.llm.arrays import RangeHash, text_bytes

#: How texts are split before merges, as published with the vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: First bytes of characters that are surely not white space: visible ASCII and Latin-1 letters.
VISIBLE = np.zeros(256, bool)
VISIBLE[33:127] = True
VISIBLE[0xC3] = True


#: A token that the published vocabularies add to the ranks: its name in a text, and its id.
END_OF_TEXT = ("<|endoftext|>", 50256)


class Encoder:
    """A vocabulary given as a file of ``base64-token rank`` lines."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: Bytes of each id's token.
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self._hash = RangeHash(5)

    def encode(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text)

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (uint32), and where each text's ids start (one more entry than texts); NULL is empty."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & VISIBLE[data[1:]]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        cut[inner - 1] = False  # a space at the end of a text
        spaced = cut.copy()
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))
        keys = self._hash(data, starts, ends)
        _, at, which = np.unique(keys, return_index=True, return_inverse=True)
        # Pieces that begin with such a space are encoded as one long text; the others begin a text and are encoded alone.
        joined = spaced[starts[at]]
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        raw = data.tobytes()
        pieces = [raw[s:e] for s, e in zip(starts[at][order].tolist(), ends[at][order].tolist(), strict=True)]
        n = int(joined.sum())
        ids = [self.encode(b"".join(pieces[:n]).decode()), *(self.encode(p.decode()) for p in pieces[n:])]
        flat = np.concatenate(ids)
        bounds = np.concatenate([[0], np.cumsum(self.lengths[flat])])
        first = np.searchsorted(bounds, np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        own = place[which]
        counts = np.diff(first)[own]
        begin = np.concatenate([[0], np.cumsum(counts)])
        out = flat[np.repeat(first[own] - begin[:-1], counts) + np.arange(begin[-1])]
        return out, begin[np.searchsorted(starts, offsets)]

    def encode_with(self, added: tuple[str, int], column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_column``, but the name of an ``added`` token in a text is that token, as the published tokenizers have it."""
        name, token = added
        if not pc.any(pc.match_substring(column, name)).as_py():
            return self.encode_column(column)
        parts = pc.split_pattern(pc.fill_null(column, ""), name)
        ids, first = self.encode_column(parts.flatten())
        begin = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        later = np.ones(len(first) - 1, bool)
        later[begin[:-1]] = False  # every other part follows a name
        before = np.concatenate([[0], np.cumsum(later)])
        return np.insert(ids, first[:-1][later], token), first[begin] + before[begin]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for a vocabulary file, read once in each process."""
    return Encoder(path)
