"""How the tokens of two tokenizers lie over each other in every text of a corpus.

Both tokenizers cover a text's bytes without a gap, so the places where tokens end
say everything. A full outer join on those ends has one row for each pair of tokens
that overlap; where both sides end, the text falls into groups that can be
translated into each other. All of this is done on Arrow columns.

Neither tokenizer joins characters across a single space between words. So texts
are cut there, and each distinct cut of a batch is tokenized and aligned once.
What a text needs is then a sum over its cuts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import text_bytes, text_slices
from privara.llm.storage import stored
from privara.llm.tokens import VISIBLE, encoder

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_CARRIED = "doc_id long, text string, n_best long, count_sum long"
_ROWS = 1 << 20  # pair counts that a task holds before it adds equal ones up
_SLICE = 1 << 22  # text bytes that are aligned at a time


class Pieces:
    """A sentencepiece model, with the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        plain = [bytes([int(n[3:5], 16)]) if self._model.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)]
        self.bytes = pa.array(plain, pa.binary())
        self.lengths = np.array([len(p) for p in plain])
        #: Whether every piece with a space begins with it, so that texts can be cut before one.
        self.separable = not any("▁" in n.lstrip("▁") for n in names)

    def encode(self, cuts: pa.Array) -> pa.ListArray:
        """Ids of texts that begin with a space, which the model adds by itself."""
        return pa.array(self._model.encode([c[1:] for c in cuts.to_pylist()], num_threads=1), pa.list_(pa.int32()))


@functools.lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The model of a file, read once in each process."""
    return Pieces(path)


def _cut(texts: pa.Array, separable: bool) -> tuple[pa.Array, np.ndarray]:
    """Texts with a space before them, cut before single spaces between visible characters, and the number of each text's first cut."""
    texts = pc.fill_null(texts, "")
    data, offsets = text_bytes(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")))
    bounds = offsets
    if separable and len(data):
        inner = np.flatnonzero((data[1:-1] == 32) & (data[:-2] != 32) & VISIBLE[data[2:]]) + 1
        bounds = np.union1d(offsets, inner)
    bounds = np.unique(bounds)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(bounds, offsets)


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class _Aligned:
    """The distinct cuts of some texts, and their tokens side by side.

    ``which`` is the cut of each place in the texts, or -1 in texts without
    tokens; ``first`` is where each text's places begin. ``a`` and ``b`` are the
    ids of each link and ``links`` where each cut's links begin.
    """

    def __init__(self, texts: pa.Array, a_path: str, b_path: str):
        a_model, b_model = encoder(a_path), pieces(b_path)
        cuts, self.first = _cut(texts, b_model.separable)
        coded = cuts.dictionary_encode()
        cuts, which = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        ids, begin = a_model.encode_column(cuts)
        a_lists, b_lists = _lists(begin, pa.array(ids.astype(np.int32))), b_model.encode(cuts)
        sound = self._same_bytes(cuts, b_lists, b_model)
        place = np.where(sound, np.cumsum(sound) - 1, -1)
        self.whole = (_sums(~sound[which], self.first) == 0) & (np.diff(self.first) > 0)
        self.which = np.where(np.repeat(self.whole, np.diff(self.first)), place[which], -1)
        self.a_lists, self.b_lists = (x.filter(pa.array(sound)) for x in (a_lists, b_lists))
        self.a_ends = pc.cumulative_sum(pa.array(a_model.lengths[self.a_lists.flatten()]))
        self.b_ends = pc.cumulative_sum(pa.array(b_model.lengths[self.b_lists.flatten()]))
        left = pa.table({"end": self.a_ends, "a": self.a_lists.flatten(), "cut": pc.list_parent_indices(self.a_lists)})
        right = pa.table({"end": self.b_ends, "b": self.b_lists.flatten()})
        both = left.join(right, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        column = lambda name: both.column(name).combine_chunks() if both.num_rows else pa.array([], both.schema.field(name).type)
        filled = lambda name: pc.fill_null_backward(column(name)).to_numpy(zero_copy_only=False).astype(np.int64)
        self.a, self.b = filled("a"), filled("b")
        closed = (pc.is_valid(column("a")).to_numpy(zero_copy_only=False)) & (pc.is_valid(column("b")).to_numpy(zero_copy_only=False))
        cut, every = filled("cut"), np.arange(len(self.a_lists) + 1)
        self.links, self.groups = np.searchsorted(cut, every), np.searchsorted(cut[closed], every)
        self.closed = column("end").to_numpy(zero_copy_only=False)[closed]

    @staticmethod
    def _same_bytes(cuts: pa.Array, lists: pa.ListArray, model: Pieces) -> np.ndarray:
        """Which cuts are equal to the joined bytes of their pieces."""
        flat, bounds = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        sound = _sums(model.lengths[flat], bounds) == pc.binary_length(cuts).to_numpy(zero_copy_only=False)
        fitting = pa.array(sound)
        data, offsets = text_bytes(cuts.filter(fitting))
        joined, _ = text_bytes(model.bytes.take(lists.filter(fitting).flatten()))
        sound[sound] = _sums(data != joined, offsets) == 0
        return sound

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the texts of one number for each cut."""
        return _sums(np.append(values, 0)[self.which], self.first)

    def group_texts(self) -> pa.Array:
        """For each text its groups, such as ``a1,a2|b1;a3|b2,b3``."""

        def joined(lists: pa.ListArray, ends: pa.Array) -> pa.Array:
            bounds = np.append(0, np.searchsorted(ends.to_numpy(), self.closed, "right"))
            return pc.binary_join(_lists(bounds, lists.flatten().cast(pa.string())), ",")

        groups = pc.binary_join_element_wise(joined(self.a_lists, self.a_ends), joined(self.b_lists, self.b_ends), "|")
        cuts = pc.binary_join(_lists(self.groups, groups), ";")
        places = cuts.take(pa.array(self.which, mask=self.which < 0))
        return pc.if_else(pa.array(self.whole), pc.fill_null(pc.binary_join(_lists(self.first, places), ";"), ""), "")


def count_pairs(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``a``, ``b`` and ``n``: how often each pair of ids overlaps in all texts. Tasks add up their own pairs first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        add_up = lambda: pa.concat_tables(held).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")]).rename_columns(["a", "b", "n"])
        for batch in batches:
            for part in text_slices(batch, limit=_SLICE):
                found = _Aligned(part.column("text"), a_path, b_path)
                times = np.bincount(found.which[found.which >= 0], minlength=len(found.a_lists))
                held.append(pa.table({"a": found.a, "b": found.b, "n": np.repeat(times, np.diff(found.links))}))
                rows += len(found.a)
                if rows > _ROWS:
                    held = [add_up()]
                    if (rows := held[0].num_rows) > _ROWS // 2:
                        yield from held.pop().to_batches()
                        rows = 0
        if held:
            yield from add_up().to_batches()

    counts = docs.select("text").mapInArrow(run, "a long, b long, n long").where("n > 0")
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, a_path: str, b_path: str, most_pairs: int = 1 << 22) -> DataFrame:
    """For every row of ``docs`` how the tokens of two tokenizers lie over each other.

    ``a_path`` is a file that ``tokens.Encoder`` reads, ``b_path`` a sentencepiece
    model; both are on all workers. Texts are tokenized with a space before them,
    and names of special tokens are plain text. ``n_a`` and ``n_b`` count tokens,
    ``n_groups`` the stretches between places where both end, ``n_links`` the pairs
    of tokens that share a byte. A pair of ids is as common as all texts have links
    between them: ``count_sum`` adds that up over the links, and ``n_best`` counts
    those whose pair is the commonest of its second id, ties included. ``groups``
    has the ids, such as ``a1,a2|b1;a3|b2,b3``.

    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: all
    is 0 and ``groups`` empty. Repeated rows count each; other columns are left out;
    an empty table gives no rows. Executors get at most ``most_pairs`` pair counts at a
    time. More of them take one more pass over the texts for each such part.
    """
    counts = stored(count_pairs(docs, a_path, b_path), "token-pairs")
    parts = max(1, -(-counts.count() // most_pairs))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # at most one row for each id of a vocabulary
    counts = counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))

    def weigh(pairs, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, n, best = pairs.value
            for batch in batches:
                for part in text_slices(batch, limit=_SLICE):
                    found = _Aligned(part.column("text"), a_path, b_path)
                    own = found.a << 32 | found.b
                    at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                    here = keys[at] == own
                    sums = [pc.add(part.column(name), found.per_text(_sums(np.where(here, x[at], 0), found.links))) for name, x in (("n_best", best), ("count_sum", n))]
                    if last:
                        sizes = [np.diff(x) for x in (found.a_lists.offsets.to_numpy(), found.b_lists.offsets.to_numpy(), found.groups, found.links)]
                        columns = [part.column("doc_id"), *(pa.array(found.per_text(s)) for s in sizes), *sums, found.group_texts()]
                    else:
                        columns = [part.column("doc_id"), part.column("text"), *sums]
                    yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in (ALIGNED if last else _CARRIED).split(", ")])

        return run

    zero = F.lit(0).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", zero.alias("n_best"), zero.alias("count_sum"))
    for k in range(parts):
        table = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == k).toArrow()
        a, b, n, best = (c.to_numpy() for c in table.columns)
        # A last entry that no pair equals keeps the search within the table.
        keys, order = a << 32 | b, np.argsort(a << 32 | b)
        shared = docs.sparkSession.sparkContext.broadcast((np.append(keys[order], np.iinfo(np.int64).max), np.append(n[order], 0), np.append(best[order], False)))
        last = k == parts - 1
        rows = rows.mapInArrow(weigh(shared, last), ALIGNED if last else _CARRIED)
        if not last:
            rows = stored(rows, "token-links")
    return rows
