"""Nearest neighbours by inner product with vantage-point trees, one per shard.

A vantage-point tree splits points by their distance to one of them, again and
again. The triangle inequality then tells how near a query could come to
either side, and sides that can't hold a nearer point than those found are left
out. ``factor`` multiplies that least distance: 1 keeps the search exact, more
leaves out more, at the price of some neighbours.

The largest inner product becomes the smallest distance when every vector gets
one more component that makes all of a shard equally long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class VantageTree:
    """A tree over the rows of ``vectors``; equal scores are ordered by ``ids``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = 256):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.radius = float(np.sqrt(lengths.max()))
        points = np.hstack([vectors, np.sqrt(np.maximum(self.radius**2 - lengths, 0))[:, None]])
        order = np.arange(len(points))
        self.nodes: list[tuple] = []  # (start, end, vantage point, near and far distance of each half), in preorder
        self.halves: list[tuple[int, int]] = []
        todo = [(0, len(points), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            node = len(self.nodes)
            self.halves.append((-1, -1))
            if parent >= 0:
                self.halves[parent] = (node, self.halves[parent][1]) if side == 0 else (self.halves[parent][0], node)
            if end - start <= leaf_rows:
                self.nodes.append((start, end, None, None))
                continue
            own = points[order[start:end]]
            vantage = own[np.argmax(((own - own[0]) ** 2).sum(axis=1))]
            away = np.sqrt(((own - vantage) ** 2).sum(axis=1))
            middle = (end - start) // 2
            split = np.argpartition(away, middle)
            order[start:end] = order[start:end][split]
            near, far = away[split[:middle]], away[split[middle:]]
            self.nodes.append((start, end, vantage, (near.min(), near.max(), far.min(), far.max())))
            todo += [(start + middle, end, node, 1), (start, start + middle, node, 0)]
        self.order, self.vectors, self.ids = order, vectors[order], ids[order]

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the queries, and of the rows found for them: the ``k`` with the largest inner product."""
        scaled = queries * (self.radius / np.sqrt((queries**2).sum(axis=1)))[:, None]
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        home = np.empty(len(queries), dtype=int)

        def look(start: int, end: int, some: np.ndarray) -> None:
            scores = scaled[some] @ self.vectors[start:end].T
            at, column = np.nonzero(scores >= best[some, -1][:, None])
            if not len(at):
                return
            hit = np.unique(at)
            old, place = np.nonzero(rows[some[hit]] >= 0)
            which = np.concatenate([at, hit[old]])
            row = np.concatenate([start + column, rows[some[hit]][old, place]])
            score = np.concatenate([scores[at, column], best[some[hit]][old, place]])
            by = np.lexsort((self.ids[row], -score, which))
            which, row, score = which[by], row[by], score[by]
            rank = np.arange(len(which)) - np.searchsorted(which, which)
            first = rank < k
            best[some[which[first]], rank[first]] = score[first]
            rows[some[which[first]], rank[first]] = row[first]

        def distances(vantage: np.ndarray, some: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 * self.radius**2 - 2 * (scaled[some] @ vantage[:-1]), 0))

        def sides(bounds: tuple, away: np.ndarray) -> list[np.ndarray]:
            return [np.maximum(np.maximum(bounds[i] - away, away - bounds[i + 1]), 0) for i in (0, 2)]

        # First every query looks where it would lie itself, then wherever something nearer can be.
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, some = todo.pop()
            start, end, vantage, bounds = self.nodes[node]
            if vantage is None:
                home[some] = node
                look(start, end, some)
                continue
            near, far = sides(bounds, distances(vantage, some))
            todo += [(half, part) for half, part in zip(self.halves[node], (some[near <= far], some[near > far]), strict=True) if len(part)]
        todo = [(0, np.arange(len(queries)))]
        slack = 1e-6 * self.radius
        while todo:
            node, some = todo.pop()
            start, end, vantage, bounds = self.nodes[node]
            if vantage is None:
                if len(some := some[home[some] != node]):
                    look(start, end, some)
                continue
            for half, least in zip(self.halves[node], sides(bounds, distances(vantage, some)), strict=True):
                reach = np.sqrt(np.maximum(2 * self.radius**2 - 2 * best[some, -1], 0))
                if len(part := some[factor * least <= reach + slack]):
                    todo.append((half, part))
        query, place = np.nonzero(rows >= 0)
        return query, self.order[rows[query, place]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search_shards(k: int, factor: float):
    """Search over rows sorted by shard, with the indexed vectors of a shard before its queries."""
    names = ["k1", "k2", "vec_id", "score"]

    def answer(tree: VantageTree, ids: list[np.ndarray], vectors: np.ndarray, asked: pa.RecordBatch) -> pa.RecordBatch:
        queries = _matrix(asked.column("vector"))
        query, row = tree.search(queries, k, factor)
        score = (queries[query] * vectors[row]).sum(axis=1)
        n = np.array([len(ids[r]) for r in row], dtype=int)
        query, score = np.repeat(query, n), np.repeat(score, n)
        found = np.concatenate([ids[r] for r in row])
        by = np.lexsort((found, -score, query))
        by = by[np.arange(len(by)) - np.searchsorted(query[by], query[by]) < k]
        keys = [asked.column(c).take(pa.array(query[by])) for c in ("k1", "k2")]
        return pa.RecordBatch.from_arrays([*keys, pa.array(found[by], pa.int64()), pa.array(score[by])], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, blocks, vectors = None, None, [], [], None
        for batch in batches:
            shards, is_query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "is_query"))
            sizes = batch.column("dim").to_numpy()
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(sizes) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shards)], strict=True):
                part = batch.slice(start, end - start)
                if (sizes[start], shards[start]) != shard:
                    shard, tree, ids, blocks = (sizes[start], shards[start]), None, [], []
                if not is_query[start]:
                    ids += [np.array(x.as_py()) for x in part.column("ids")]
                    blocks.append(_matrix(part.column("vector")))
                elif blocks:
                    if tree is None:
                        vectors = np.vstack(blocks)
                        tree = VantageTree(vectors, np.array([x[0] for x in ids]))
                    yield answer(tree, ids, vectors, part)

    return run


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, factor: float = 1.0, id_col: str = "vec_id", vector_col: str = "embedding", shard_bytes: int = 2**27
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows of every row for which ``is_query`` holds.

    Nearness is the inner product in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id. Vectors only meet others of their length.
    Repeated rows are one row; too few rows give fewer neighbours.

    Equal vectors are indexed and searched once, with their ``k + 1`` smallest
    ids, so a vector that many rows share costs no more than any other. A shard
    holds ``shard_bytes`` at most; shards get larger with the square root of
    the table, so that copies of the queries don't outgrow it.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    sound = F.size(vector).cast("int") > 0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(f"`{id_col}`").isNotNull() & sound & finite).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"),
        F.col(f"`{vector_col}`").alias("vector"),
        F.size(vector).alias("dim"),
        F.xxhash64(vector).alias("k1"),
        F.xxhash64(F.lit(1), vector).alias("k2"),
        is_query.alias("asks"),
    )
    n, dim = rows.agg(F.count(F.lit(1)), F.coalesce(F.max("dim"), F.lit(1))).first()
    shards = max(1, int(n**0.5 / 64), -(-n * dim * 8 // shard_bytes))

    first = Window.partitionBy("k1", "k2").orderBy("vec_id")
    few = rows.withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1)
    classes = few.groupBy("k1", "k2").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"), F.first("vector").alias("vector"), F.first("dim").alias("dim"))
    indexed = classes.select(F.pmod("k1", F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "*")
    asked = rows.where("asks").groupBy("k1", "k2").agg(F.first("vector").alias("vector"), F.first("dim").alias("dim"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "*", F.lit(None).cast("array<long>").alias("ids"))
    both = indexed.unionByName(asked).repartition(shards, "dim", "shard").sortWithinPartitions("dim", "shard", "is_query")
    found = both.mapInArrow(_search_shards(k + 1, factor), "k1 long, k2 long, vec_id long, score double")

    best = Window.partitionBy("k1", "k2").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).select("k1", "k2", "vec_id", "score")
    queries = rows.where("asks").select("k1", "k2", F.col("vec_id").alias("query_id")).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    other = queries.join(found, ["k1", "k2"]).where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
    return other.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
