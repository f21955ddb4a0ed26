"""Approximate nearest neighbours on robust-pruned directed graphs.

Distinct vectors are dealt out to shards.  Each shard inserts its vectors into
a directed graph in growing batches: a greedy search from a fixed entry
proposes neighbours, and pruning keeps an edge only if no kept neighbour is
clearly closer to its end, which leaves diverse edges, some of them long.
Queries visit every shard with a beam search; the best of all shards win.

Every query costs a search in every shard, while a larger graph takes longer to
build and misses a little more.  So shards grow with the number of queries,
between two fixed sizes.

A task holds one shard and a batch of queries.  Equal vectors are one node, so
a very common vector neither fills a shard nor bends the graph.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

# A shard's vectors, if there are few queries and if there are many.
SHARD_VECTORS = 8_192, 32_768
DEGREE = 40
BEAM = 64
RELAXED = 1.2**2
BATCH = 512


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fits & F.exists(vector, lambda x: x != 0), F.lit(False))


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the closest vectors found, nearest first; -1 where fewer."""
    ids = np.full((len(queries), beam), -1, np.int32)
    far = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    ids[:, 0], done[:, 0] = entry, False
    far[:, 0] = 2 - 2 * queries @ vectors[entry]
    rows = np.arange(len(queries))
    while len(rows):
        first = np.argmin(np.where(done[rows], np.inf, far[rows]), axis=1)
        open_ = ~done[rows, first]
        rows, first = rows[open_], first[open_]
        if not len(rows):
            break
        done[rows, first] = True
        near = graph[ids[rows, first]]
        distance = 2 - 2 * np.matmul(vectors[near], queries[rows][:, :, None])[:, :, 0]
        # A neighbour beyond the beam's end can't enter it; one within may be there already.
        known = (near[:, :, None] == ids[rows][:, None, :]).any(axis=2) | (near < 0)
        distance[known] = np.inf
        all_far = np.concatenate([far[rows], distance], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        take = lambda old, new: np.take_along_axis(np.concatenate([old[rows], new], axis=1), order, 1)
        ids[rows] = take(ids, near)
        done[rows] = take(done, known)
        far[rows] = np.take_along_axis(all_far, order, 1)
    ids[np.isinf(far)] = -1
    return ids, far


def prune(vectors: np.ndarray, points: np.ndarray, near: np.ndarray, far: np.ndarray,
          degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point from candidates, nearest first."""
    kept = np.full((len(points), degree), -1, np.int32)
    count = np.zeros(len(points), np.int64)
    chosen = vectors[near]
    apart = 2 - 2 * np.matmul(chosen, chosen.transpose(0, 2, 1))
    alive = (near >= 0) & (near != points[:, None])
    for j in range(near.shape[1]):
        rows = np.flatnonzero(alive[:, j] & (count < degree))
        kept[rows, count[rows]] = near[rows, j]
        count[rows] += 1
        alive[rows] &= RELAXED * apart[rows, j] > far[rows]
    return kept


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Out-neighbours of each unit vector, padded with -1.  Row 0 is the entry."""
    n = len(vectors)
    graph = np.full((n, degree), -1, np.int32)
    begin = 1
    while begin < n:
        points = np.arange(begin, min(n, begin + min(begin, BATCH)))
        near, far = beam_search(vectors, graph, 0, vectors[points], beam)
        graph[points] = prune(vectors, points, near, far, degree)
        source, slot = np.nonzero(graph[points] >= 0)
        target, source = graph[points][source, slot], points[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        ends, first, times = np.unique(target, return_index=True, return_counts=True)
        for at in range(0, len(ends), BATCH):
            end, size = ends[at:at + BATCH], times[at:at + BATCH]
            wide = np.full((len(end), size.max()), -1, np.int32)
            inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            row = np.repeat(np.arange(len(end)), size)
            wide[row, inner] = source[first[at] + np.arange(size.sum())]
            wide = np.concatenate([graph[end], wide], axis=1)
            far = 2 - 2 * np.matmul(vectors[wide], vectors[end][:, :, None])[:, :, 0]
            far[wide < 0] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :2 * degree]
            wide, far = np.take_along_axis(wide, order, 1), np.take_along_axis(far, order, 1)
            full = (wide >= 0).sum(axis=1) > degree
            graph[end[~full]] = wide[~full][:, :degree]
            if full.any():
                graph[end[full]] = prune(vectors, end[full], wide[full], far[full], degree)
        begin = int(points[-1]) + 1
    return graph


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


class Shard:
    """The vectors of one shard, the ids that share each of them, and their graph."""

    def __init__(self, vectors: np.ndarray, owners: list[list[int]]):
        self.vectors, self.owners = vectors, owners
        self.units = unit(vectors)
        self.graph = build_graph(self.units)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int):
        """query, id and cosine of the k nearest rows found for each query."""
        wanted = min(k + 1, len(self.vectors))
        found, _ = beam_search(self.units, self.graph, 0, unit(queries), BEAM)
        for query, vector, near in zip(ids.tolist(), queries, found):
            near = near[near >= 0]
            if len(near) < wanted:
                near = np.arange(len(self.vectors))
            close = self.vectors[near]
            score = close @ vector / (np.linalg.norm(close, axis=1) * np.linalg.norm(vector))
            rows = [(-s, owner) for s, i in zip(score.tolist(), near.tolist())
                    for owner in self.owners[i] if owner != query]
            yield from ((query, owner, -s) for s, owner in sorted(rows)[:k])


def nearest(table: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 5, shard_vectors: tuple[int, int] = SHARD_VECTORS) -> DataFrame:
    """query_id, rank, id and score: the ``k`` nearest rows for each row that ``asked`` selects.

    Nearness is the cosine in double precision, ties go to the smaller id; a
    query is never its own neighbour.  Rows with a null id or an unusable
    vector take no part, and vectors of different lengths never meet.
    ``shard_vectors`` has the smallest and the largest size of a shard.
    """
    rows = table.select(table[id_col].cast("long").alias("id"), asked.alias("asked"),
                        table[vector_col].cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    alike = Window.partitionBy("vector").orderBy("id")
    nodes = stored(rows.select("id", "vector").distinct().withColumn("n", F.row_number().over(alike))
                   .where(F.col("n") <= k + 1).groupBy("vector")
                   .agg(F.sort_array(F.collect_list("id")).alias("owners")))
    least, most = shard_vectors
    shards = max(1, -(-nodes.count() // min(most, max(least, rows.where("asked").count()))))
    dims = F.size("vector").alias("dims")
    placed = nodes.select(dims, F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                          F.lit(0).alias("query"), "owners", "vector")
    sent = (rows.where("asked").select("id", "vector").distinct()
            .select(dims, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                    F.lit(1).alias("query"), F.array("id").alias("owners"), "vector"))

    def run(batches):
        shard, key, held = None, None, []
        for batch in batches:
            marks = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            if not len(marks):
                continue
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for a, b in zip(cuts, cuts[1:]):
                part, mark = batch.slice(a, b - a), tuple(marks[a].tolist())
                if key != mark[:2]:
                    shard, key, held = None, mark[:2], []
                vectors = part.column(4).flatten().to_numpy().reshape(b - a, mark[0])
                if not mark[2]:
                    held.append((vectors, part.column(3).to_pylist()))
                    continue
                if shard is None and held:
                    shard = Shard(np.concatenate([v for v, _ in held]), [o for _, x in held for o in x])
                if shard is not None:
                    ids = part.column(3).flatten().to_numpy()
                    if found := list(shard.search(ids, vectors, k)):
                        query, near, score = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(query, pa.int64()), pa.array(near, pa.int64()),
                             pa.array(score, pa.float64())], names=["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (placed.union(sent).repartitionByRange(shards, "shard")
            .sortWithinPartitions("dims", "shard", "query")
            .mapInArrow(run, "query_id long, id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
