"""Near-duplicate vectors by cosine similarity, with an inverted index of product-quantised vectors.

Vectors are scaled to length 1 and go to the list of their nearest coarse
centre. What is left after subtracting the centre is cut into subspaces, each kept
as the number of its nearest code word. A query's distance to every code word is
worked out once per list; distances to vectors are then sums of table entries.

Within a list nothing is lost to approximation. Each vector keeps its own
quantisation error, and is reranked by exact cosine unless the approximate distance
rules it out by more than that. Which lists a query visits is a choice. Two vectors
in different lists lie on both sides of the plane between the centres, so the one
can't be further from that plane than the vectors are from each other. To visit all
lists within that distance misses nothing. But a step between two close vectors
hardly ever points straight at the plane: of a step in a random direction, the part
along any one direction is small, the more so the more components there are. So
lists within a few standard deviations of that part have practically all links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privara.llm.arrays import forest
from privara.llm.components import components
from privara.llm.storage import stored

_SLACK = 1e-4  # for single-precision rounding in distances; decisions are made in double precision
_PARTS = 8  # subspaces
_DISTANCES = 1 << 21  # held at once when rows look for their nearest centre: 16 MB
_ASSIGNED = "gid long, n long, vector array<{}>, list int, code binary, error float, probes array<int>"


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in steps that neither overflow nor vanish, padded to whole subspaces."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    return np.pad(v, ((0, 0), (0, -v.shape[1] % _PARTS)))


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each row's nearest centre, in steps that hold the distances of a few rows only."""
    steps = 1 + len(x) * len(centres) // _DISTANCES
    return np.concatenate([_distances(part, centres).argmin(1) for part in np.array_split(x, steps)])


def _centres(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means; a centre that loses all its points moves to a random one."""
    centres = x[rng.choice(len(x), k, replace=len(x) < k)].copy()
    for _ in range(rounds):
        near = _nearest(x, centres)
        counts = np.bincount(near, minlength=k)
        order = np.argsort(near, kind="stable")
        used = counts > 0
        centres[used] = np.add.reduceat(x[order], (np.cumsum(counts) - counts)[used]) / counts[used, None]
        centres[~used] = x[rng.choice(len(x), int((~used).sum()))]
    return centres


@dataclass(frozen=True)
class Index:
    """Coarse centres, and for each subspace its code words."""

    centres: np.ndarray
    words: np.ndarray

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and quantisation error of unit vectors."""
        own = _nearest(x, self.centres)
        rest = (x - self.centres[own]).reshape(len(x), _PARTS, -1)
        codes = np.stack([_nearest(rest[:, m], self.words[m]) for m in range(_PARTS)], axis=1)
        back = self.words[np.arange(_PARTS), codes]
        return own, codes.astype(np.uint8), np.sqrt(((rest - back) ** 2).sum((1, 2)))

    def probes(self, x: np.ndarray, own: np.ndarray, reach: float) -> list[np.ndarray]:
        """The own list and all later ones whose plane is within ``reach``: pairs in two lists meet in the later one."""
        d = _distances(x, self.centres)
        apart = np.sqrt(_distances(self.centres[own], self.centres))
        near = d - d[np.arange(len(x)), own][:, None] <= 2 * apart * (reach + _SLACK) + _SLACK
        near &= np.arange(len(self.centres)) > own[:, None]
        near[np.arange(len(x)), own] = True
        return [np.flatnonzero(row) for row in near]

    def near(self, x: np.ndarray, of: int, codes: np.ndarray, errors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, entry) for every entry of list ``of`` that its table distance doesn't rule out."""
        rest = (x - self.centres[of]).reshape(len(x), _PARTS, -1)
        total = np.zeros((len(x), len(codes)), np.float32)
        for m in range(_PARTS):
            total += _distances(rest[:, m], self.words[m]).astype(np.float32)[:, codes[:, m]]
        return np.nonzero(np.sqrt(total) <= reach + errors + _SLACK)


def fit(vectors: DataFrame, total: int, list_size: int = 256, max_lists: int = 4096, sample: int = 65_536, seed: int = 1) -> Index:
    """Centres and code words learned from at most ``sample`` distinct vectors."""
    rows = vectors.orderBy(F.xxhash64("vector", F.lit(seed))).limit(sample).select("vector").toArrow().column(0).combine_chunks()
    x, rng = _unit(_matrix(rows)), np.random.default_rng(seed)
    centres = _centres(x, max(1, min(max_lists, total // list_size)), rng)
    rest = (x - centres[_nearest(x, centres)]).reshape(len(x), _PARTS, -1)
    return Index(centres, np.stack([_centres(rest[:, m], min(256, len(x)), rng) for m in range(_PARTS)]))


def _compare(index, least: float):
    """Links among rows that come by list and chunk, entries (asks 0) before queries (asks 1)."""
    reach = math.sqrt(max(0.0, 2 - 2 * least))

    def links(of: int, entries: list[tuple], queries: tuple) -> Iterator[pa.RecordBatch]:
        gid, n, vector, codes, errors = (np.concatenate(x) for x in zip(*entries, strict=True))
        units, own = _unit(vector), index.value
        for k in range(0, len(queries[0]), 512):
            q_gid, q_n, q_vector = (x[k : k + 512] for x in queries[:3])
            q_units = _unit(q_vector)
            q, e = own.near(q_units, of, codes, errors, reach)
            fresh = (queries[3][k : k + 512][q] != of) | (q_gid[q] < gid[e])
            q, e = q[fresh], e[fresh]
            close = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", q_units[q[i : i + 65536]], units[e[i : i + 65536]]) >= least for i in range(0, len(q), 65536))])
            q, e = q[close], e[close]
            if len(q):
                node, root = forest(q_gid[q], gid[e])
                who = np.concatenate([q_gid, gid])
                more = np.concatenate([np.bincount(q, n[e], len(q_gid)), np.bincount(e, q_n[q], len(gid))]).astype(np.int64)
                apart, some = node != root, more > 0
                a = np.concatenate([node[apart], who[some]])
                b = pa.array(np.concatenate([root[apart], who[some]]), mask=np.arange(len(a)) >= apart.sum())
                yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate([np.zeros(apart.sum(), np.int64), more[some]]))], names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, entries = None, []
        for batch in batches:
            of, chunk, asks = (batch.column(c).to_numpy() for c in range(3))
            new = np.flatnonzero((of[1:] != of[:-1]) | (chunk[1:] != chunk[:-1]) | (asks[1:] != asks[:-1])) + 1
            for s, e in zip([0, *new.tolist()], [*new.tolist(), len(of)], strict=True):
                if s == e:
                    continue
                if (of[s], chunk[s]) != key:
                    key, entries = (of[s], chunk[s]), []
                part = batch.slice(s, e - s)
                gid, n, vector = part.column("gid").to_numpy(), part.column("n").to_numpy(), _matrix(part.column("vector"))
                if asks[s]:
                    if entries:
                        home = part.column("error").to_numpy().astype(np.int64)
                        yield from links(int(of[s]), entries, (gid, n, vector, home))
                else:
                    codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(-1, _PARTS)
                    entries.append((gid, n, vector, codes, part.column("error").to_numpy()))

    return run


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding", chunk: int = 2048, deviations: float | None = 3.0
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows are linked if the cosine of their vectors, in double precision, is at
    least ``least``. ``n_links`` counts the other rows that a row is linked to,
    ``component_id`` is the smallest id that links lead to, its own included, and
    ``kept`` is whether that is its own. Equal vectors are compared once, whatever
    their number, and vectors of different length never. Vectors that are NULL, empty,
    zero or hold a NULL, NaN or infinity are linked to nothing. A query visits the
    lists within ``deviations`` of a random step between close vectors; with None, all
    that could hold a close vector, so that no link is missed. A list with over
    ``chunk`` vectors is shared out among tasks. An empty table gives no rows.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    v = F.col("vector")
    sound = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("size", F.when(sound, F.size("vector")))
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")]
    out = rows.where("size is null").select("vec_id", *alone)
    for size in sorted(r[0] for r in rows.where("size is not null").select("size").distinct().collect()):
        out = out.unionByName(_linked(rows.where(F.col("size") == size), size, least, chunk, deviations))
    return out


def _linked(rows: DataFrame, size: int, least: float, chunk: int, deviations: float | None) -> DataFrame:
    """The result of ``near_duplicate_vectors`` for sound vectors of one length."""
    kind = "double" if rows.schema["vector"].dataType.elementType.simpleString() == "double" else "float"
    columns = _ASSIGNED.format(kind)
    rows = rows.select("vec_id", F.col("vector").cast(f"array<{kind}>").alias("vector"))
    groups = rows.groupBy("vector").agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.withColumn("gid", F.monotonically_increasing_id()), "vectors")
    index = rows.sparkSession.sparkContext.broadcast(fit(groups, groups.count()))
    reach = math.sqrt(2 - 2 * least) * (1 if deviations is None else min(1, deviations / math.sqrt(size)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                x = _unit(_matrix(part.column("vector")))
                own, codes, errors = index.value.place(x)
                probes = [p.astype(np.int32) for p in index.value.probes(x, own, reach)]
                found = [pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors.astype(np.float32)), pa.array(probes, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column("gid"), part.column("n"), part.column("vector"), *found], names=[c.split()[0] for c in columns.split(", ")])

    assigned = stored(groups.select("gid", "n", "vector").mapInArrow(assign, columns), "lists")
    sizes = assigned.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    entry = assigned.join(sizes, "list").select("list", F.pmod(F.xxhash64("gid"), "chunks").cast("int").alias("chunk"), F.lit(0).alias("asks"), "gid", "n", "vector", "code", "error")
    # A query carries its own list in place of an error.
    query = assigned.select(F.explode("probes").alias("list"), "gid", "n", "vector", F.col("list").cast("float").alias("error")).join(sizes, "list")
    query = query.select("list", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.lit(1).alias("asks"), "gid", "n", "vector", F.lit(None).cast("binary").alias("code"), "error")
    work = entry.unionByName(query).repartition("list", "chunk").sortWithinPartitions("list", "chunk", "asks")
    found = stored(work.mapInArrow(_compare(index, least), "a long, b long, n long"), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("gid")).agg(F.sum("n").alias("more"))
    roots = components(found.where("b is not null").select("a", "b"))
    named = groups.join(roots, groups["gid"] == roots["node"], "left").join(counts, "gid", "left")
    named = named.select("vector", "least", (F.col("n") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("root", "gid").alias("root"))
    least_of = named.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = rows.join(named.join(least_of, "root").select("vector", "n_links", "component_id"), "vector")
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
