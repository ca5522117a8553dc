"""Nearest vectors by inner product, over robust-pruned directed graphs.

The vectors are spread over shards by a hash of their id: about as many as there
are cores, or more where a shard would outgrow a task's memory. Each
shard links its vectors in a directed graph: a greedy search proposes
neighbours for a new vector, and pruning with a relaxed distance keeps those
that lead in different directions. Every query walks the graph of each shard
with a beam of the best vectors found so far, and the shards' findings are
merged. How wide the beam must be depends on the vectors, so each shard tries it
on some of its own against brute force, and doubles it until it finds enough.

Inner products are turned into distances by one more coordinate that gives all
vectors of a shard the same length. Equal vectors share one node, so copies
neither crowd the graph nor get lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
"""Fewest rows of a shard, if the table has as many."""
SHARD_NUMBERS = 1 << 22
"""Most numbers in a shard's vectors, for larger shards; a task needs about 40 bytes for each."""
LEAST_RECALL = 0.95
TRIED = 64
"""Vectors on which a shard tries its beam."""
BLOCK = 512
ENTRIES = 48


class PrunedGraph:
    """Directed graph over distinct ``points`` of equal length, built and searched in blocks."""

    def __init__(self, points: np.ndarray, degree: int = 24, beam: int = 48, relaxed: float = 1.2, seed: int = 0):
        n, width = points.shape
        self.order = np.random.default_rng(seed).permutation(n)
        # node n stands for "no neighbour"
        self.points = np.vstack([points[self.order], np.zeros((1, width))]).astype(np.float32)
        self.half = np.float32((self.points[0] ** 2).sum())  # half the squared distance of a and b is this less a.b
        self.degree, self.relaxed = degree, np.float32(relaxed**2)
        self.edges = np.full((n + 1, 2 * degree), n, np.int32)
        self.used = np.zeros(n + 1, np.int64)
        self.entries = np.arange(min(n, ENTRIES))
        first = self.entries
        self._link(first, np.where(np.eye(len(first), dtype=bool), n, first))
        start = len(first)
        while start < n:
            new = np.arange(start, min(2 * start, start + BLOCK, n))
            self._link(new, self._walk(self.points[new], beam))
            start += len(new)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Positions in ``points`` of the best vectors found per query, -1 where there are fewer than ``beam``."""
        return np.r_[self.order, -1][self._walk(queries.astype(np.float32), beam)]

    def _walk(self, queries: np.ndarray, beam: int) -> np.ndarray:
        none, rows = len(self.points) - 1, np.arange(len(queries))
        seen = np.zeros((len(queries), none + 1), bool)
        seen[:, self.entries] = seen[:, none] = True
        best = np.full((len(queries), beam), none, np.int32)
        far = np.full(best.shape, np.inf, np.float32)
        start = -queries @ self.points[self.entries].T
        nearest = start.argsort(1)[:, :beam]
        best[:, : nearest.shape[1]] = self.entries[nearest]
        far[:, : nearest.shape[1]] = np.take_along_axis(start, nearest, 1)
        unread = best < none
        while len(rows := rows[unread[rows].any(1)]):
            at = unread[rows].argmax(1)
            unread[rows, at] = False
            reached = self.edges[best[rows, at]]
            new = ~seen[rows[:, None], reached]
            seen[rows[:, None], reached] = True
            away = -(self.points[reached] @ queries[rows][:, :, None])[:, :, 0]
            away = np.hstack([far[rows], np.where(new, away, np.inf)])
            kept = away.argsort(1)[:, :beam]
            far[rows] = np.take_along_axis(away, kept, 1)
            best[rows] = np.take_along_axis(np.hstack([best[rows], np.where(new, reached, none)]), kept, 1)
            unread[rows] = np.take_along_axis(np.hstack([unread[rows], new]), kept, 1)
        return best

    def _prune(self, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
        """Up to ``degree`` of the proposed neighbours; one goes if a nearer one kept is much closer to it."""
        none, rows = len(self.points) - 1, np.arange(len(nodes))
        around = self.points[proposed]
        away = self.half - (around @ self.points[nodes][:, :, None])[:, :, 0]
        between = self.half - around @ around.transpose(0, 2, 1)
        left = proposed < none
        kept = np.full((len(nodes), self.degree), none, np.int32)
        for k in range(self.degree):
            nearest = np.where(left, away, np.inf).argmin(1)
            some = left[rows, nearest]
            if not some.any():
                break
            kept[some, k] = proposed[rows, nearest][some]
            left &= self.relaxed * between[rows, nearest] > away
            left[rows, nearest] = False
        return kept

    def _link(self, nodes: np.ndarray, proposed: np.ndarray) -> None:
        """Give new nodes their neighbours, and these a way back."""
        none = len(self.points) - 1
        kept = self._prune(nodes, proposed)
        self.edges[nodes, : self.degree] = kept
        self.used[nodes] = (kept < none).sum(1)
        target, source = kept.ravel(), np.repeat(nodes, self.degree)
        if nodes[0] == 0:
            return  # the first nodes have seen each other
        order = np.argsort(target, kind="stable")
        order = order[: np.searchsorted(target[order], none)]
        target, source = target[order], source[order]
        while len(target):
            first = np.r_[True, target[1:] != target[:-1]]
            turn = np.arange(len(target)) - np.maximum.accumulate(np.where(first, np.arange(len(target)), 0))
            place = self.used[target] + turn
            fits = place < 2 * self.degree
            self.edges[target[fits], place[fits]] = source[fits]
            np.add.at(self.used, target[fits], 1)
            target, source = target[~fits], source[~fits]
            full = np.unique(target)
            for k in range(0, len(full), BLOCK):
                part = full[k : k + BLOCK]
                kept = self._prune(part, self.edges[part])
                self.edges[part] = none
                self.edges[part, : self.degree] = kept
                self.used[part] = (kept < none).sum(1)


class Shard:
    """Search over one shard's rows, given as ids and vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.r_[True, (vectors[1:] != vectors[:-1]).any(1)]
        self.copies = np.split(ids, np.flatnonzero(first)[1:])  # ids of each distinct vector, smallest first
        self.vectors = vectors[first].astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.scale = 1 / math.sqrt(squares.max())
        even = np.sqrt(np.maximum(squares.max() - squares, 0))
        self.graph = PrunedGraph(np.column_stack([self.vectors, even]) * self.scale)

    def fitting_beam(self, k: int, beam: int) -> int:
        """``beam``, or as many times twice of it as it takes to find ``LEAST_RECALL`` of the ``k`` nearest."""
        tried = self.vectors[np.linspace(0, len(self.vectors) - 1, min(TRIED, len(self.vectors))).astype(int)]
        scores = tried @ self.vectors.T
        k = min(k, len(self.vectors))
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        while beam < len(self.vectors):
            found = self._reach(tried, beam)
            good = (np.take_along_axis(scores, found, 1) >= least) & (found >= 0)
            if good.sum() >= LEAST_RECALL * k * len(tried):
                break
            beam *= 2
        return beam

    def _reach(self, queries: np.ndarray, beam: int) -> np.ndarray:
        unit = queries / np.sqrt((queries**2).sum(1))[:, None]
        return self.graph.search(np.column_stack([unit, np.zeros(len(unit))]), beam)

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int) -> Iterator[tuple[int, int, float]]:
        """``(query id, id, inner product)`` of the ``k`` nearest found per query, not counting its own id."""
        queries = queries.astype(np.float64)
        found = self._reach(queries, beam)
        scores = (self.vectors[found] @ queries[:, :, None])[:, :, 0]
        for own, nodes, score in zip(ids.tolist(), found, scores):
            hits: dict[int, float] = {}
            nodes, score = nodes[nodes >= 0], score[nodes >= 0]
            for node, s in zip(nodes.tolist(), score.tolist()):
                for i in self.copies[node][: k + 1].tolist():
                    hits[i] = max(s, hits.get(i, s))
            hits.pop(own, None)
            for i, s in sorted(hits.items(), key=lambda h: (-h[1], h[0]))[:k]:
                yield own, i, s


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 64, shard_rows: int | None = None) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows to
    search for, against all rows but those with the query's own id. ``score`` is
    the inner product in double precision; ranks start at 1, ties go to the
    smaller id. Rows without id, and vectors that are null, all zero, or hold a
    null or non-finite number take no part; vectors of different lengths are not
    compared. Repeated rows count once, and a repeated query id is searched once,
    by its smallest vector. ``beam`` is the narrowest beam to try, and
    ``shard_rows`` sets the size of the shards.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & sound)
    rows, length = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    even = rows / vectors.sparkSession.sparkContext.defaultParallelism
    shard_rows = shard_rows or max(min(even, SHARD_NUMBERS / (length or 1)), SHARD_ROWS)
    shards = max(math.ceil(rows / shard_rows), 1)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "embedding"]
    stored = usable.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), *columns)
    asked = usable.where(is_query).select(*columns).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), *columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, shard = None, [], None
        for batch in batches:
            place, length, asks, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "length", "asks", "vec_id"))
            changes = np.flatnonzero((np.diff(place) != 0) | (np.diff(length) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(ids)]):
                if start == end:
                    continue
                if (place[start], length[start]) != current:
                    current, held, shard = (place[start], length[start]), [], None
                flat = batch.column("embedding").slice(start, end - start).flatten()
                part = ids[start:end], flat.to_numpy(zero_copy_only=False).reshape(end - start, -1)
                if not asks[start]:
                    held.append(part)
                elif held:
                    if shard is None:
                        shard = Shard(*map(np.concatenate, zip(*held)))
                        fitting = shard.fitting_beam(k, beam)
                    for b in range(0, end - start, BLOCK):
                        hits = list(shard.nearest(part[0][b : b + BLOCK], part[1][b : b + BLOCK], k, fitting))
                        if hits:
                            yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "vec_id", "score"), zip(*hits))))

    routed = stored.unionByName(asked).withColumn("length", F.size("embedding")).repartitionById(shards, "shard")
    hits = routed.sortWithinPartitions("shard", "length", "asks").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
