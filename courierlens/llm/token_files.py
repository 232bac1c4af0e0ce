"""Token files: documents as lists of token ids in Parquet, ordered, indexed and read back in parts."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Memory for the ids of words that a Python worker keeps from text to text, and what an entry takes besides its characters.
REMEMBERED_BYTES, ENTRY_BYTES = 96 << 20, 200
#: Texts encoded together, and words that the tokenizer gets as one text.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 1000, 500
#: Small row groups and pages let a reader fetch few documents; ids pack well by dictionary, and
#: ordered document ids by delta encoding.
FILE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "compression": "zstd",
}
#: Marks at the end of a word, after its last letter or digit.
ENDING = re.compile(r"[.,;:!?*%$#&](?<=[^\W_][.,;:!?*%$#&])[.,;:!?*%$#&]*(?![^ \n])")


def _words(text: str | None) -> list[str]:
    """The words of a text in lower case, with the marks after a word on their own; odd texts keep whole words.

    A few letters end in an accent once they are in lower case, and the tokenizer takes an accent and the
    marks after it together; the final form of one letter depends on what follows; and a special token is
    one only as it is written.
    """
    text = text or ""
    low = text.lower()
    if text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)):
        if "<" not in text:
            text = ENDING.sub(r" \g<0>", low)
    return text.replace("\n", " ").split(" ")


class WordEncoder:
    """Encodes texts word by word, and each word once while it is remembered.

    For tokenizers that lower-case, drop white space, and part letters from the marks after them:
    the ids of a text are then those of its words in a row, whatever the word's case, and a word's
    ids are those of its letters, then of its marks. Once the remembered ids fill their share of memory,
    those that were needed only once since the last time are forgotten.
    """

    def __init__(self, definition: str, most: int = REMEMBERED_BYTES) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.needed_again: set[str] = set()
        self.held, self.most = 0, most

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = list(map(_words, texts))
        words = set().union(*split)
        self.needed_again |= words.intersection(self.known)
        if self.held > self.most:
            kept = [(word, self.known[word]) for word in self.needed_again]
            self.known, self.needed_again, self.held = {"": b""}, set(), 0
            self._keep(kept)
        self._learn(words.difference(self.known))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))

    def _keep(self, found: Iterable[tuple[str, bytes]]) -> None:
        for word, ids in found:
            self.known[word] = ids
            self.held += ENTRY_BYTES + len(word) + len(ids)

    def _learn(self, words: set[str]) -> None:
        """Words of letters only are encoded many at a time, as one text, and others one by one."""
        plain = [word for word in words if word.isalpha() and is_normalized("NFC", word)]
        groups = [plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)]
        others = list(words.difference(plain))
        joined = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, joined, strict=True):
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.flatnonzero(np.diff(found.word_ids, prepend=-1)) * 4
            if len(starts) == len(group):
                self._keep(zip(group, (ids[a:b] for a, b in pairwise([*starts, len(ids)])), strict=True))
            else:
                others += group
        for at in range(0, len(others), 10_000):
            part = others[at:at + 10_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self._keep((word, np.array(one.ids, "<u4").tobytes()) for word, one in zip(part, found, strict=True))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of a Python worker, kept with its words from task to task."""
    return WordEncoder(definition)


def encode_texts(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id, ids`` of ``docs(doc_id, text)``; every document ends with ``end_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [found + end for found in encoder(part.column("text").to_pylist())]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)])
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)],
                    ["doc_id", "ids"])

    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> None:
    """Encode every text and write ``doc_id, n_tokens, ids`` to Parquet files in ascending id order.

    ``definition`` is the tokenizer's JSON text; see ``WordEncoder`` for which ones fit. A null or
    empty text has only the end id. Null ids come first; rows that repeat an id each stay. An empty
    table gives files without rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    dealt = rows.repartitionByRange(files, "doc_id") if files else rows.repartitionByRange("doc_id")
    encoded = encode_texts(dealt.sortWithinPartitions("doc_id"), definition, end_id)
    encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids").write.options(
        **FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files; reads only the columns and pages that a query needs."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(path)


def token_starts(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens``: how many ids stand before each document, over all files.

    One row for each row of the files, also where ids are null or repeat. Reads the small columns only,
    unless ``checksums`` asks for ``ids_crc32`` too. Sums each file first, so no task sees more than a
    file's rows.
    """
    rows = read_token_files(spark, path).select("*", F.col("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("place"))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"),
                                     F.count_if(F.col("doc_id").isNull()).alias("without_id"))
    before = Window.orderBy(F.col("without_id") == 0, "first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    if checksums:
        rows = id_checksums(rows, ("doc_id", "n_tokens", "file", "place"))
    inside = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file").select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", *["ids_crc32"] * checksums)


def id_checksums(tokens: DataFrame, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` and ``ids_crc32``: the CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(sums, pa.int64())],
                                             [*columns, "ids_crc32"])

    kept = tokens.select(*columns)
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in kept.schema)
    return tokens.select(*columns, "ids").mapInArrow(run, f"{kinds}, ids_crc32 long")
