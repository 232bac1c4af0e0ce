"""Line dedup over an incremental index: exact reference counts, fronted by cuckoo filters."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.shingles import mix
from courierlens.llm.tables import store

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOTS = 4
#: Keys whose filter is kept together in one shard.
SHARD_KEYS = 200_000
FILTERS = "shard long, filter binary"


class CuckooFilter:
    """A set of 64-bit keys with deletion, at two bytes a slot.

    A key's 16-bit fingerprint lies in one of two buckets. An absent key is taken for present with a
    probability of about 1 in 8,000; a present key is never missed. Keys are placed in bulk: all that
    find a free slot settle at once, and the others push one resident each to its second bucket.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(2, int(len(keys) / SLOTS / 0.8).bit_length())
        while True:
            built = cls(np.zeros((buckets, SLOTS), np.uint16))
            if built._place(*built._spots(keys)[:2]):
                return built
            buckets *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return (bucket ^ mix(print_.astype(np.uint64)).astype(np.int64)) & (len(self.slots) - 1)

    def _spots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = mix(keys.astype(np.uint64))
        prints = ((h >> np.uint64(48)) % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        first = (h & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _place(self, prints: np.ndarray, bucket: np.ndarray) -> bool:
        rng = np.random.default_rng(len(prints))
        for attempt in range(500):
            if not len(prints):
                return True
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            nth = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = self.slots[bucket] == 0
            fits = nth < free.sum(axis=1)
            slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), nth[fits]]
            self.slots[bucket[fits], slot] = prints[fits]
            prints, bucket, nth = prints[~fits], bucket[~fits], nth[~fits]
            if attempt:
                pushes = np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]
                at, slot = bucket[pushes], rng.integers(0, SLOTS, pushes.sum())
                prints[pushes], self.slots[at, slot] = self.slots[at, slot], prints[pushes]
            bucket = self._other(bucket, prints)
        return False

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys that are not yet in; False if the filter is too full and must be built anew."""
        return self._place(*self._spots(keys)[:2])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._spots(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that are in; each gives up one slot with its fingerprint."""
        for print_, *buckets in zip(*self._spots(keys), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == print_)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key, id`` of ``docs(id, text)``: which long lines stand in which documents, each once."""
    keys = F.array_distinct(F.filter(F.transform(F.split("text", "\n", -1), line_key),
                                     lambda k: F.length(k) >= min_chars))
    return docs.where("id is not null").select(F.explode(keys).alias("key"), "id").select(
        _digest(F.col("key")).alias("key"), "id")


@dataclass(frozen=True)
class LineIndex:
    """Which long lines stand in which documents; documents can be added and taken out again.

    ``references(key, id)`` holds one row per line and document, and ``counts(key, documents, last)``
    the exact number of documents with a line and the largest id among them. ``filters(shard, filter)``
    hold the lines found in at least ``min_docs`` documents. They are small, and screen the lines of
    documents, most of which stand nowhere else, before the exact counts are looked up.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
        """Index ``docs(id, text)``. Rows that repeat an id count as one document."""
        references = store(line_references(docs, min_chars).distinct(), "line-references")
        return cls._filled(references, store(_counted(references), "line-counts"), min_docs, min_chars)

    @classmethod
    def _filled(cls, references: DataFrame, counts: DataFrame, min_docs: int, min_chars: int) -> LineIndex:
        """An index whose filters are built from the exact counts."""
        def fill(keys: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": keys["shard"].iloc[:1],
                                 "filter": [CuckooFilter.of(keys["short"].to_numpy()).dump()]})

        shards = counts.count() // SHARD_KEYS + 1
        filters = _sharded(_repeated(counts, min_docs), shards).groupBy("shard").applyInPandas(fill, FILTERS)
        return cls(references, counts, store(filters, "line-filters"), shards, min_docs, min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents in it."""
        return self._with(self.references.union(line_references(docs, self.min_chars)).distinct())

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents ``ids(id)``, as if they had never been added."""
        return self._with(self.references.join(ids.select("id"), "id", "left_anti").select("key", "id"))

    def _with(self, references: DataFrame) -> LineIndex:
        """Take over new references: filters gain and lose the lines that crossed ``min_docs``."""
        def change(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter.load(held["filter"].iloc[0]) if len(held) else CuckooFilter.of(np.zeros(0, np.int64))
            added = keys["added"].to_numpy(bool)
            cuckoo.delete(keys["short"].to_numpy()[~added])
            fits = cuckoo.insert(keys["short"].to_numpy()[added])
            return pd.DataFrame({"shard": [(held if len(held) else keys)["shard"].iloc[0]],
                                 "filter": [cuckoo.dump() if fits else None]})

        references = store(references, "line-references")
        counts = store(_counted(references), "line-counts")
        before, after = _repeated(self.counts, self.min_docs), _repeated(counts, self.min_docs)
        crossed = after.join(before, "key", "left_anti").withColumn("added", F.lit(True)).union(
            before.join(after, "key", "left_anti").withColumn("added", F.lit(False)))
        filters = store(_sharded(crossed, self.shards).groupBy("shard").cogroup(self.filters.groupBy("shard"))
                        .applyInPandas(change, FILTERS), "line-filters")
        if not filters.where("filter is null").isEmpty():
            return self._filled(references, counts, self.min_docs, self.min_chars)
        return replace(self, references=references, counts=counts, filters=filters)

    def repeated(self, keys: DataFrame) -> DataFrame:
        """``key, last`` for those of the distinct ``keys(key)`` that enough documents hold."""
        def screen(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or held.empty:
                return asked[["key"]].iloc[:0]
            return asked.loc[CuckooFilter.load(held["filter"].iloc[0]).contains(asked["short"].to_numpy()), ["key"]]

        likely = _sharded(keys, self.shards).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            screen, "key binary")
        return likely.join(self.counts.where(F.col("documents") >= self.min_docs), "key").select("key", "last")

    def clean(self, docs: DataFrame, indexed: bool = False) -> DataFrame:
        """``docs(id, text, ...)`` without lines that a later document holds too.

        A line found in at least ``min_docs`` indexed documents loses all its places in a document,
        unless that is the largest id that holds it. Other lines stay, joined by line feeds. Adds
        ``n_lines``, the lines before, and ``n_dropped``. A null text becomes one empty line, and a
        document with a null id stays as it is. ``indexed`` says that ``docs`` are the documents of the
        index, whose lines are then not read again.
        """
        held = self.references if indexed else line_references(docs, self.min_chars).distinct()
        repeated = self.repeated(held.select("key").distinct())
        drops = (held.join(repeated, "key").where("id < last").groupBy("id")
                 .agg(F.collect_list("key").alias("_drops")).withColumnRenamed("id", "_id"))
        lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
        stays = F.filter("_lines", lambda line: ~F.array_contains("_drops", _digest(line_key(line))))
        kept = F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(stays)
        return (docs.join(drops, docs["id"] == drops["_id"], "left").withColumn("_lines", lines)
                .withColumn("_kept", kept).withColumn("text", F.array_join("_kept", "\n"))
                .withColumn("n_lines", F.size("_lines").cast("long"))
                .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
                .drop("_lines", "_kept", "_drops", "_id"))


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count("*").alias("documents"), F.max("id").alias("last"))


def _repeated(counts: DataFrame, min_docs: int) -> DataFrame:
    return counts.where(F.col("documents") >= min_docs).select("key")


def _sharded(keys: DataFrame, shards: int) -> DataFrame:
    short = F.xxhash64("key")
    return keys.withColumn("short", short).withColumn("shard", F.pmod(short, F.lit(shards)))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5,
                        min_chars: int = 40) -> DataFrame:
    """All columns of ``docs`` with repeated lines dropped, and ``n_lines`` and ``n_dropped``.

    Columns that already have these two names are replaced.

    Indexes the documents and cleans them by that index; ``LineIndex`` has the rules and odd rows.
    """
    packed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                         F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("_row"))
    cleaned = LineIndex.build(packed, min_docs, min_chars).clean(packed, indexed=True)
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("_row")[c].alias(c)
                            for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped")
