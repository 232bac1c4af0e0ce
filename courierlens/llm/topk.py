"""Exact top-k inner-product search: cover trees over blocks of queries and candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates whose trees are searched together in one task.
QUERY_BLOCK, DATA_BLOCK = 2048, 16_384
LEAF = 128


class Node:
    """A ball of rows: its centre, its covering radius, and child balls or, in a leaf, the rows."""

    __slots__ = ("centre", "norm", "radius", "rows", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: int) -> None:
        self.centre, self.rows = points[centre], rows
        self.norm = float(np.linalg.norm(self.centre))
        away = np.linalg.norm(points[rows] - self.centre, axis=1)
        self.radius = float(away.max())
        self.children = self._cover(points, rows, away) if len(rows) > LEAF and self.radius > 0 else []

    def _cover(self, points: np.ndarray, rows: np.ndarray, away: np.ndarray) -> list[Node]:
        """Balls of a smaller radius that cover the rows, each around the row farthest from the centre.

        Where the rows lie so evenly that the balls would be tiny, the node stays a leaf; the search
        then compares it in slices.
        """
        radius, left, out = 0.7 * self.radius, np.arange(len(rows)), []
        while len(left):
            if len(out) > len(rows) // (LEAF // 4):
                return []
            head = left[np.argmax(away[left])]
            near = np.linalg.norm(points[rows[left]] - points[rows[head]], axis=1) <= radius
            out.append((rows[left[near]], rows[head]))
            left = left[~near]
        return [Node(points, r, c) for r, c in out] if len(out) > 1 else []


def _bound(queries: Node, points: Node) -> float:
    """No query below one node has a larger product with a row below the other."""
    inner = float(queries.centre @ points.centre)
    bound = inner + queries.norm * points.radius + points.norm * queries.radius + queries.radius * points.radius
    return bound + 1e-9 * (1.0 + abs(bound))


class Search:
    """Keeps the best ``k`` rows of each query while pairs of nodes are searched or pruned."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def run(self) -> None:
        self._visit(Node(self.queries, np.arange(len(self.queries)), 0), Node(self.points, np.arange(len(self.points)), 0))

    def _visit(self, a: Node, b: Node) -> None:
        if _bound(a, b) < self.scores[a.rows, -1].min():
            return
        if not a.children and not b.children:
            for at in range(0, len(b.rows), 1024):
                self._compare(a.rows, b.rows[at:at + 1024])
        elif not a.children or (b.children and b.radius >= a.radius):
            for child in sorted(b.children, key=lambda c: -_bound(a, c)):
                self._visit(a, child)
        else:
            for child in a.children:
                self._visit(child, b)

    def _compare(self, mine: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[mine] @ self.points[rows].T
        scores[self.query_ids[mine][:, None] == self.ids[rows][None, :]] = -np.inf
        better = scores >= self.scores[mine, -1:]
        hit = better.any(axis=1)
        mine, scores, rows = mine[hit], scores[hit][:, better.any(axis=0)], rows[better.any(axis=0)]
        scores = np.hstack([self.scores[mine], scores])
        found = np.hstack([self.found[mine], np.broadcast_to(self.ids[rows], (len(mine), len(rows)))])
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[mine] = np.take_along_axis(scores, order, axis=1)
        self.found[mine] = np.take_along_axis(found, order, axis=1)


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id, rank, id, score``.

    ``vectors`` holds arrays of whole numbers; ``is_query`` marks the query rows, and all rows other
    than the query's own id are candidates. Ties go to the smaller id; with fewer candidates a query
    gets them all. Queries and candidates are cut into blocks, and each pair of blocks is searched by
    two cover trees. Scores are exact while they stay below 2**53.

    Null vectors and ids take no part, nor do empty vectors or those with a null component. Vectors are
    compared with those of the same length. Repeated ids are each compared. An empty table, or one without queries,
    gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.withColumn("dims", F.size("v")).where(
        F.col("id").isNotNull() & (F.col("dims") > 0) & F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False)))
    sizes = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asks")).first()
    data_blocks, query_blocks = sizes["n"] // DATA_BLOCK + 1, sizes["asks"] // QUERY_BLOCK + 1
    asked = rows.where("asks").withColumn("q", _own_block(query_blocks)).withColumn("d", _every_block(data_blocks))
    known = rows.withColumn("d", _own_block(data_blocks)).withColumn("q", _every_block(query_blocks))

    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or points.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        found = Search(np.stack(queries["v"].to_numpy()), queries["id"].to_numpy(),
                       np.stack(points["v"].to_numpy()), points["id"].to_numpy(), k)
        found.run()
        real = np.isfinite(found.scores)
        return pd.DataFrame({"query_id": np.repeat(queries["id"].to_numpy(), k)[real.ravel()],
                             "id": found.found[real], "score": found.scores[real].astype(np.int64)})

    best = asked.groupBy("q", "d", "dims").cogroup(known.groupBy("q", "d", "dims")).applyInPandas(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
