"""Near-duplicate embeddings: spherical-cap filters from product codes, then exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.graph import block_pairs, components, families
from courierlens.llm.tables import store
from courierlens.llm.vectors import matrix, unit_rows, usable

#: Independent product codes, and the filters of each that a vector exceeds on average and at least.
TABLES, FILTERS_EACH = 8, 4
#: Vectors compared in one task.
BLOCK_VECTORS = 4096
BATCH = 256


class CapFilters:
    """Directions made of one codeword for each half of the dimensions; one threshold for all.

    A vector's score on a direction is the sum of its halves' scores, so all directions above the
    threshold are listed from two short score lists instead of ``codewords**2`` products.
    """

    def __init__(self, dims: int, codewords: int, table: int) -> None:
        rng = np.random.default_rng([dims, codewords, table])
        self.half = dims // 2
        self.codes = [self._codewords(rng, codewords, n) for n in (self.half, dims - self.half)]
        trial = unit_rows(rng.standard_normal((BATCH, dims)))
        best = [np.sort(s, axis=1)[:, -128:] for s in self._scores(trial)]
        sums = (best[0][:, :, None] + best[1][:, None, :]).ravel()
        keep = min(len(sums) - 1, BATCH * FILTERS_EACH)
        self.threshold = np.partition(sums, -keep)[-keep]

    @staticmethod
    def _codewords(rng: np.random.Generator, n: int, dims: int) -> np.ndarray:
        codes = rng.standard_normal((n, dims))
        return (codes / np.maximum(np.linalg.norm(codes, axis=1, keepdims=True), 1e-300)).astype(np.float32)

    def _scores(self, rows: np.ndarray) -> list[np.ndarray]:
        halves = rows[:, :self.half], rows[:, self.half:]
        return [h.astype(np.float32) @ c.T for h, c in zip(halves, self.codes, strict=True)]

    def exceeded(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector, the numbers of all directions it exceeds the threshold on.

        A vector in a thinly covered spot exceeds few or none; its threshold drops to its own
        ``FILTERS_EACH``-th best score.
        """
        left, right = self._scores(rows)
        best = [np.partition(s, -FILTERS_EACH, axis=1)[:, -FILTERS_EACH:] for s in (left, right)]
        sums = (best[0][:, :, None] + best[1][:, None, :]).reshape(len(rows), -1)
        least = np.minimum(np.partition(sums, -FILTERS_EACH, axis=1)[:, -FILTERS_EACH], self.threshold)[:, None]
        close_left = left >= least - best[1].max(axis=1, keepdims=True)
        close_right = right >= least - best[0].max(axis=1, keepdims=True)
        for a, b, keep_a, keep_b, low in zip(left, right, close_left, close_right, least, strict=True):
            i, j = np.flatnonzero(keep_a), np.flatnonzero(keep_b)
            x, y = np.nonzero(a[i][:, None] + b[j][None, :] >= low)
            yield i[x] * len(b) + j[y]


def codewords_for(n_vectors: int, dims: int) -> int:
    """Codewords a half: enough directions that unrelated vectors rarely share one.

    Few dimensions hold few directions that are farther apart than linked vectors are.
    """
    wanted = max(64, math.ceil(math.sqrt(4 * TABLES * FILTERS_EACH ** 2 * max(n_vectors, 1))))
    return min(wanted, 4 + int(1.5 ** min(dims / 2, 64)))


def filter_buckets(vectors: DataFrame, n_vectors: int) -> DataFrame:
    """``id`` and ``buckets``: the keys of the filters that each of ``vectors(id, vector)`` exceeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[tuple[int, int], CapFilters] = {}
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dims))
                rows = unit_rows(matrix(part.column("vector")))
                found: list[list[np.ndarray]] = [[] for _ in range(len(rows))]
                for table in range(TABLES):
                    caps = filters.setdefault((dims, table), None) or CapFilters(
                        int(dims), codewords_for(n_vectors, dims), table)
                    filters[dims, table] = caps
                    for at in range(0, len(rows), BATCH):
                        for k, keys in enumerate(caps.exceeded(rows[at:at + BATCH]), at):
                            found[k].append((keys * TABLES + table) * 65_536 + dims)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([np.concatenate(f) for f in found], pa.list_(pa.int64()))],
                    ["id", "buckets"])

    return vectors.mapInArrow(run, "id long, buckets array<long>")


def _compare(group: pd.DataFrame, least: float) -> list[tuple[int, int, int]]:
    """(id, id, links) for each vector that has any, and (id, other id, 0) to connect the linked ones."""
    ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "side"))
    rows = unit_rows(np.stack(group["vector"].to_numpy()).astype(np.float64))
    whole = bool(group["whole"].iloc[0])
    first = np.arange(len(ids)) if whole else np.flatnonzero(side == 0)
    second = first if whole else np.flatnonzero(side == 1)
    counts, out = np.zeros(len(ids), np.int64), []
    head = np.arange(len(ids))
    for at in range(0, len(first), BATCH):
        mine = first[at:at + BATCH]
        close = rows[mine] @ rows[second].T >= least
        close &= ids[mine][:, None] != ids[second][None, :]
        counts[mine] += close @ copies[second]
        if not whole:
            counts[second] += copies[mine] @ close
        for i, row in zip(mine, close, strict=True):
            others = second[row]
            apart = others[head[others] != head[i]]
            if len(apart):
                heads, at_first = np.unique(head[apart], return_index=True)
                out += [(int(ids[i]), int(ids[j]), 0) for j in apart[at_first]]
                head[np.isin(head, heads)] = head[i]
    tied = counts > 0
    return out + [(int(i), int(i), int(n)) for i, n in zip(ids[tied], counts[tied], strict=True)]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least_cosine: float = 0.95) -> DataFrame:
    """Vectors linked by cosine: id, ``n_links``, ``component_id``, ``kept``.

    Links join vectors of one length with a cosine of at least ``least_cosine`` in double precision.
    ``n_links`` counts the other vectors linked directly, equal copies included; ``component_id`` is
    the smallest id reachable; ``kept`` marks that vector. Equal vectors are compared as one. The
    others meet in spherical-cap filters, and vectors that meet, even through others, are compared
    exactly. A pair at the threshold shares none of its filters with a probability under 1 in 1,000.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing. An
    empty table gives an empty result; a null id gives a kept row with a null component.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    taking_part = rows.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    heads = store(taking_part.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    grouped = families(store(filter_buckets(heads.select("id", "vector"), heads.count()), "vector-filters"))
    members = block_pairs(heads.join(grouped, "id"), F.lit(1), BLOCK_VECTORS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = [x for _, family in group.groupby("family") for x in _compare(family, least_cosine)]
        return pd.DataFrame(out, columns=["a", "b", "n"], dtype="int64")

    found = store(members.groupBy("task").applyInPandas(compare, "a long, b long, n long"), "vector-links")
    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("others")).withColumnRenamed("a", "id")
    reached = components(found.select("a", "b"))
    classes = (heads.join(counts, "id", "left").join(reached, "id", "left")
               .select("vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    linked = taking_part.join(classes, "vector").select("id", "n_links", "component")
    alone = rows.where(~(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)) |
                       F.col("vector").isNull()).select("id", F.lit(0).cast("long"), "id")
    return (linked.union(alone).select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
