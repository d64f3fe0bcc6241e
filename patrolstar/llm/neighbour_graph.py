"""Approximate nearest neighbours with a pruned neighbour graph per shard.

Vectors are dealt into shards.  In each shard greedy searches propose
neighbours for every vector; pruning walks them from near to far and drops
those that a kept neighbour already leads to, with some slack, so that the
kept edges point in different directions.  A query walks the graph of every
shard with a beam of the best vectors seen, and the shards' finds are merged.

Each graph is built and stored once.  Queries are stored in blocks, and every
block meets every graph: a task holds a few graphs and blocks of fixed size,
whatever the size of both tables.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from patrolstar.llm.storage import stored

SHARD_ROWS = 4096
QUERY_ROWS = 4096
DEGREE = 32
BEAM = 64
BATCH = 256


class NeighbourGraph:
    """Directed graph over distinct unit vectors; distance is 1 - cosine."""

    def __init__(self, unit: np.ndarray, slack: tuple[float, ...] = (1.0, 1.2), seed: int = 0):
        self.unit = unit.astype(np.float32)
        n, random = len(unit), np.random.default_rng(seed)
        self.entry = int(np.argmax(self.unit @ self.unit.mean(0)))
        self.edges = random.integers(0, n, (n, min(DEGREE, n)))
        for alpha in slack:
            proposed = np.empty_like(self.edges)
            for rows in self.batches(n):
                near = np.concatenate([self.search(self.unit[rows], BEAM)[0], self.edges[rows]], 1)
                proposed[rows] = self.prune(rows, near, alpha)
            self.edges = proposed
            incoming = self._incoming()
            for rows in self.batches(n):
                proposed[rows] = self.prune(rows, np.concatenate([self.edges[rows], incoming[rows]], 1), alpha)
            self.edges = proposed

    @classmethod
    def restored(cls, unit: np.ndarray, edges: np.ndarray, entry: int) -> NeighbourGraph:
        """A graph that was built before, from its parts."""
        graph = cls.__new__(cls)
        graph.unit, graph.edges, graph.entry = unit.astype(np.float32), edges, entry
        return graph

    @staticmethod
    def batches(n: int) -> list[np.ndarray]:
        return np.array_split(np.arange(n), -(-n // BATCH))

    def _incoming(self) -> np.ndarray:
        """For each vector, the nearest of those that point to it."""
        n, degree = self.edges.shape
        source, target = np.repeat(np.arange(n), degree), self.edges.ravel()
        closeness = np.einsum("ij,ij->i", self.unit[source], self.unit[target])
        order = np.lexsort((-closeness, target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        found = np.repeat(np.arange(n)[:, None], degree, 1)
        keep = place < degree
        found[target[keep], place[keep]] = source[keep]
        return found

    def prune(self, rows: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
        """Keep diverse neighbours; free places repeat the nearest one."""
        vectors = self.unit[candidates]
        distance = 1 - np.einsum("bd,bcd->bc", self.unit[rows], vectors)
        between = 1 - np.einsum("bcd,bed->bce", vectors, vectors)
        distance[candidates == rows[:, None]] = np.inf
        left, at = distance.copy(), np.arange(len(rows))
        kept = np.empty((len(rows), self.edges.shape[1]), np.int64)
        nearest = candidates[at, left.argmin(1)]
        for k in range(kept.shape[1]):
            best = left.argmin(1)
            found = np.isfinite(left[at, best])
            kept[:, k] = np.where(found, candidates[at, best], nearest)
            left[at, best] = np.inf
            left[alpha * between[at, best] <= distance] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The `beam` nearest vectors met by a greedy walk, and their distances."""
        n, at = len(queries), np.arange(len(queries))
        beam = min(beam, len(self.unit))
        ids = np.full((n, beam), self.entry)
        distance = np.full((n, beam), np.inf, np.float32)
        distance[:, 0] = 1 - queries @ self.unit[self.entry]
        open_ = np.isfinite(distance)
        seen = np.zeros((n, len(self.unit)), bool)
        seen[:, self.entry] = True
        while open_.any():
            best = np.where(open_, distance, np.inf).argmin(1)
            going = open_[at, best]
            open_[at, best] = False
            near = np.sort(self.edges[ids[at, best]], 1)
            fresh = going[:, None] & ~seen[at[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[np.nonzero(fresh)[0], near[fresh]] = True
            far = np.where(fresh, 1 - np.einsum("bd,bcd->bc", queries, self.unit[near]), np.inf)
            every = np.concatenate([distance, far], 1)
            order = np.argpartition(every, beam - 1, 1)[:, :beam]
            ids = np.concatenate([ids, near], 1)[at[:, None], order]
            distance = every[at[:, None], order]
            open_ = np.concatenate([open_, fresh], 1)[at[:, None], order] & np.isfinite(distance)
        return ids, distance


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([x.values.to_numpy(zero_copy_only=False) for x in column.combine_chunks()], np.float64)


def _packed(**arrays: np.ndarray) -> bytes:
    file = io.BytesIO()
    np.savez(file, **arrays)
    return file.getvalue()


def build_shard(rows: pa.Table, k: int) -> bytes:
    """The graph over the vectors of one shard, with all that a search needs.

    Equal vectors are one node of the graph; only their k + 1 smallest ids
    can be among a query's k nearest, one of them being the query itself.
    """
    ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    place = np.arange(len(members)) - np.searchsorted(group[members], group[members])
    members = members[place <= k]
    vectors = vectors[first]
    graph = NeighbourGraph(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    single = vectors.astype(np.float32)
    return _packed(vectors=single if (single == vectors).all() else vectors, edges=graph.edges.astype(np.int32), entry=graph.entry,
                   ids=ids[members], bounds=np.searchsorted(group[members], np.arange(len(first) + 1)))


def search_shard(shard: bytes, query_ids: np.ndarray, query_vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query the `k` nearest rows found, as negative exact cosine and id."""
    stored_shard = np.load(io.BytesIO(shard))
    vectors, ids, bounds = stored_shard["vectors"].astype(np.float64), stored_shard["ids"], stored_shard["bounds"]
    length = np.linalg.norm(vectors, axis=1)
    graph = NeighbourGraph.restored(vectors / length[:, None], stored_shard["edges"], int(stored_shard["entry"]))
    found = []
    for batch in NeighbourGraph.batches(len(query_ids)):
        size = np.linalg.norm(query_vectors[batch], axis=1)
        nodes, distance = graph.search((query_vectors[batch] / size[:, None]).astype(np.float32), BEAM)
        for q, norm, near, far in zip(batch, size, nodes, distance, strict=True):
            near = np.unique(near[np.isfinite(far)])
            score = vectors[near] @ query_vectors[q] / (length[near] * norm)
            best = []
            for i in np.flatnonzero(score >= np.sort(score)[-min(k + 1, len(score))]):
                best += [(-float(score[i]), int(v)) for v in ids[bounds[near[i]]:bounds[near[i] + 1]] if v != query_ids[q]]
            found.append(sorted(best)[:k])
    return found


def search_pairs(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search pairs of query block and shard.  While one block follows itself
    its finds are merged, so only the best of several shards leave a task."""
    def finds() -> pa.RecordBatch:
        rows = [(int(q), v, -s) for q, best in zip(query_ids, merged, strict=True) for s, v in best]
        columns = zip(*rows, strict=True) if rows else [[], [], []]
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                               names=["query_id", "vec_id", "score"])

    current, query_ids, query_vectors, merged = None, [], None, []
    for batch in batches:
        for block, queries, shard in zip(*(batch[name] for name in ("block", "queries", "graph")), strict=True):
            if block.as_py() != current:
                if merged:
                    yield finds()
                asked = np.load(io.BytesIO(queries.as_py()))
                current, query_ids, query_vectors = block.as_py(), asked["ids"], asked["vectors"]
                merged = [[] for _ in query_ids]
            found = search_shard(shard.as_py(), query_ids, query_vectors, k)
            merged = [sorted({*old, *new})[:k] for old, new in zip(merged, found, strict=True)]
    if merged:
        yield finds()


def dealt_groups(table: DataFrame, rows: int, group: str) -> GroupedData:
    """Deal a table by vec_id into groups of about `rows` rows, however long it is."""
    n_groups = max(1, -(-table.count() // rows))
    return table.withColumn(group, F.pmod(F.xxhash64("vec_id"), F.lit(n_groups))).groupBy(group)


def query_blocks(queries: DataFrame, rows: int) -> DataFrame:
    """Queries (vec_id, vector) packed into blocks of about `rows`."""
    def pack(key: tuple[pa.Scalar, ...], asked: pa.Table) -> pa.Table:
        packed = _packed(ids=asked["vec_id"].to_numpy(), vectors=_matrix(asked["vector"]))
        return pa.table({"block": [key[0].as_py()], "n_queries": [asked.num_rows], "queries": [packed]})
    return dealt_groups(queries, rows, "block").applyInArrow(pack, "block bigint, n_queries bigint, queries binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = SHARD_ROWS,
                       query_rows: int = QUERY_ROWS) -> DataFrame:
    """The `k` nearest rows of `vectors` found for each row of `queries`.

    Both have vec_id and embedding; other columns are ignored.  A row never
    finds its own id.  Returns query_id, rank from 1, vec_id and score, the
    cosine in double precision; equal scores rank by vec_id.  Rows without id
    and vectors that are null, all zero, or hold a null or non-finite number
    take no part.  All vectors have one length.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), good.alias("good"))
                .where("good and vec_id is not null").where(F.exists("vector", lambda x: x != 0)).drop("good"))

    def build(rows: pa.Table) -> pa.Table:
        return pa.table({"graph": [build_shard(rows, k)]})

    graphs = stored(dealt_groups(usable(vectors), shard_rows, "shard").applyInArrow(build, "graph binary"), "graphs")
    blocks = stored(query_blocks(usable(queries).dropDuplicates(["vec_id"]), query_rows), "queries")
    # Pairs are formed from the stored files, without copies of either table on disk or in a broadcast.
    pairs = blocks.hint("shuffle_replicate_nl").crossJoin(graphs).select("block", "queries", "graph")
    found = pairs.mapInArrow(lambda batches: search_pairs(batches, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
