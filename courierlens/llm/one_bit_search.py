"""Approximate nearest neighbours: one bit per rotated dimension picks the vectors to compare in full."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.tables import store
from courierlens.llm.vectors import matrix, usable

#: Queries and indexed vectors that one task compares, and queries handled at a time.
QUERY_BLOCK, DATA_BLOCK, AT_ONCE = 8192, 16_384, 64


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A random rotation; every task derives the same one."""
    turned, upper = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return turned * np.sign(np.diag(upper))


def encode(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of each rotated vector, and its two correction scalars.

    A rotated vector x is near ``scale`` times its signs. For a query q, ``scale * (signs . q)`` estimates
    ``x . q`` without bias over the rotations, and ``spread * |q|`` is the standard error.
    """
    turned = rows @ rotation(rows.shape[1])
    squares, reach = np.square(turned).sum(axis=1), np.abs(turned).sum(axis=1)
    scale = squares / reach
    dims = rows.shape[1]
    spread = np.sqrt(np.maximum(dims * scale ** 2 - squares, 0.0) / max(dims - 1, 1))
    return np.packbits(turned > 0, axis=1), scale, spread


def build_index(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str) -> DataFrame:
    """Every usable vector with its code: ``id, asks, dims, v, code, scale, spread``."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.col(vector_col).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & usable(F.col("v")) & F.exists("v", lambda x: x != 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("v"))
            for dims in pc.unique(lengths).to_pylist():
                part = batch.filter(pc.equal(lengths, dims))
                codes, scale, spread = encode(matrix(part.column("v")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("asks"), pa.array(np.full(len(part), dims, np.int32)), part.column("v"),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(spread)],
                    ["id", "asks", "dims", "v", "code", "scale", "spread"])

    return rows.mapInArrow(run, "id long, asks boolean, dims int, v array<double>, code binary, scale double, spread double")


class Block:
    """Indexed vectors of one task; only those whose estimate may reach a query's best are compared in full."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        self.ids = rows["id"].to_numpy()
        self.vectors = matrix(rows["v"].combine_chunks())
        dims = self.vectors.shape[1]
        packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(self.ids), -1)
        self.signs = np.unpackbits(packed, axis=1, count=dims).astype(np.float32) * 2 - 1
        self.scale, self.spread = (rows[name].to_numpy().astype(np.float32) for name in ("scale", "spread"))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, errors: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, and the ids and inner products of up to ``k`` vectors."""
        guesses = ((queries @ rotation(queries.shape[1])).astype(np.float32) @ self.signs.T) * self.scale
        for query_id, query, guess in zip(ids, queries, guesses, strict=True):
            others = np.flatnonzero(self.ids != query_id)
            if len(others) > k:
                guess = guess[others]
                likely = others[np.argpartition(-guess, k - 1)[:k]]
                worst = np.einsum("ij,j->i", self.vectors[likely], query).min()
                margin = errors * np.linalg.norm(query) * self.spread[others] + 1e-5 * abs(worst)
                others = np.union1d(likely, others[guess + margin >= worst])
            scores = np.einsum("ij,j->i", self.vectors[others], query)
            best = np.lexsort((self.ids[others], -scores))[:k]
            yield query_id, self.ids[others][best], scores[best]


def nearest_products(vectors: DataFrame, is_query: Column, k: int = 20, errors: float = 3.0, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query: ``query_id, rank, id, score``.

    ``is_query`` marks the query rows. All rows but the query's own id are candidates. Each block
    of the index first compares in full the k vectors with the best estimates; their worst score then rules out every
    vector whose estimate lies more than ``errors`` standard errors below it. With 3, about one true neighbour in a
    thousand is lost. Scores are exact inner products; ties go to the smaller id.

    Null ids take no part, nor do null, empty and zero vectors or those with a null or non-finite component. Vectors are compared
    with those of the same length. A query with fewer candidates gets them all. Repeated ids are each compared;
    queries that share an id share its ranks. An empty table, or one without queries, gives an empty result.
    """
    index = store(build_index(vectors, is_query, id_col, vector_col), "one-bit-index")
    asked, index = index.where("asks").select("id", "dims", "v"), index.drop("asks")
    query_blocks, data_blocks = asked.count() // QUERY_BLOCK + 1, index.count() // DATA_BLOCK + 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(points):
            block = Block(points)
            ids, rows = queries["id"].to_numpy(), matrix(queries["v"].combine_chunks())
            for at in range(0, len(ids), AT_ONCE):
                found += block.nearest(ids[at:at + AT_ONCE], rows[at:at + AT_ONCE], k, errors)
        return pa.table({
            "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found]),
            "id": np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in found)]),
            "score": np.concatenate([np.zeros(0), *(s for _, _, s in found)])})

    keys = ["q", "d", "dims"]
    best = dealt(asked, "q", query_blocks, "d", data_blocks).groupBy(*keys).cogroup(
        dealt(index, "d", data_blocks, "q", query_blocks).groupBy(*keys)).applyInArrow(
        search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
