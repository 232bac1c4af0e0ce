"""Near-duplicate documents: fast similarity sketches, banding, and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.graph import block_pairs, components, families
from courierlens.llm.shingles import WordHasher, mix, set_key, shingle_sets
from courierlens.llm.tables import store

BANDS, ROWS = 32, 5
#: Shingles whose sets are compared in one task.
BLOCK_SHINGLES = 2_000_000
SKETCH_SCHEMA = "id long, n_shingles long, set_key binary, buckets array<long>"


def sketch(members: np.ndarray, bins: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit hashes.

    In each of the first ``bins`` rounds every member falls into one hashed bin; in the next ``bins``
    rounds all members fall into bin 0, 1, 2 and so on, so that no bin stays empty. A bin keeps its
    smallest (round, hash) value. Two sets agree in a bin with a probability equal to their Jaccard
    similarity, with the concentration of independent samples. Most sets need only a few rounds.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(bins, empty)
    done = 0
    while done < 2 * bins:
        rounds = np.arange(done, min(done + max(1, 4 * bins // len(members)), 2 * bins if done >= bins else bins),
                           dtype=np.uint64)
        h = mix(members[None, :] + mix(rounds + np.uint64(1))[:, None])
        value = (rounds[:, None] << np.uint64(48)) | (h & np.uint64((1 << 48) - 1))
        if done < bins:
            place = ((h >> np.uint64(48)) * np.uint64(bins)) >> np.uint64(16)
            np.minimum.at(out, place.ravel().astype(np.int64), value.ravel())
        else:
            places = rounds.astype(np.int64) - bins
            out[places] = np.minimum(out[places], value.min(1))
        done = int(rounds[-1]) + 1
        if (out != empty).all():
            break
    return out


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of a sketch."""
    rows = values.reshape(bands, -1)
    h = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for k in range(rows.shape[1]):
        h = mix(h * np.uint64(31) + rows[:, k])
    return h.view(np.int64)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Sketch ``docs(id, text)``: set size, set key and band keys of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            counts, keys, buckets = [], [], []
            for members in shingle_sets(batch.column("text"), width, hasher):
                counts.append(len(members))
                keys.append(set_key(members))
                buckets.append(band_keys(sketch(members, BANDS * ROWS), BANDS) if len(members) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "buckets"])

    return docs.select("id", "text").mapInArrow(run, SKETCH_SCHEMA)


def linked(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs (i, j) of the sets with 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in right])
    flat = np.concatenate(right)
    owner = np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    for i, members in enumerate(left):
        low, high = np.searchsorted(flat, members), np.searchsorted(flat, members, side="right")
        spans = high - low
        at = np.repeat(high - np.cumsum(spans), spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(right))
        for j in np.flatnonzero(100 * common >= percent * (len(members) + sizes - common)):
            yield i, int(j)


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, whole: bool,
                   percent: int) -> list[tuple[int, int]]:
    """Enough of the links among the sets to connect all that are connected."""
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = np.arange(len(sets)) if whole else np.flatnonzero(side == 0)
    second = first if whole else np.flatnonzero(side == 1)
    out = []
    if len(first) and len(second):
        for i, j in linked([sets[k] for k in first], [sets[k] for k in second], percent):
            a, b = root(first[i]), root(second[j])
            if a != b:
                parent[a] = b
                out.append((int(ids[first[i]]), int(ids[second[j]])))
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Near-duplicate groups of documents: id, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``width``-word shingles have 100 * intersection >=
    ``percent`` * union; ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    that document. Texts with the same set count as one from the start. The others meet in sketch
    bands; what shares a band, even through others, is compared on its full sets. The chance that
    a linked pair shares no band is under 1 in 100,000 at 80 percent, and falls with similarity.

    A text with fewer words than ``width`` is one shingle of all its words. Null, empty and blank
    texts have no shingles and link with nothing. Rows that repeat an id are judged row by row. A row with a null id comes back as kept, with a null component. An empty table
    gives an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = store(sketch_documents(rows, width), "sketches")
    heads = (sketches.where("n_shingles > 0 and id is not null").groupBy("set_key")
             .agg(F.min("id").alias("head"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n")))
    heads = store(heads, "sketch-heads")
    grouped = families(heads.select(F.col("head").alias("id"), "buckets"))
    members = block_pairs(grouped.join(heads.select(F.col("head").alias("id"), "n"), "id"), F.col("n"), BLOCK_SHINGLES)

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        hasher = WordHasher()
        out = []
        for _, family in group.groupby("family"):
            sets = list(shingle_sets(pa.array(family["text"], pa.large_string()), width, hasher))
            out += spanning_links(family["id"].to_numpy(), sets, family["side"].to_numpy(),
                                  bool(family["whole"].iloc[0]), percent)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    links = members.join(rows.where("text is not null"), "id").groupBy("task").applyInPandas(verify, "a long, b long")
    found = components(links).select(F.col("id").alias("head"), "component")
    least = heads.select("set_key", "head").join(found, "head", "left").select(
        "set_key", F.coalesce("component", "head").alias("component"))
    reached = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (sketches.select("id", "n_shingles", "set_key").join(least, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), reached).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
