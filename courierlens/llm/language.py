"""Language identification: trigram likelihoods, and the mixture of languages of each document."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from courierlens.llm.shingles import mix

UNDETERMINED = "und"
#: Hashed trigrams in each language's table.
BUCKETS = 1 << 17
#: Texts and characters handled at once.
TEXTS, PIECE = 200, 1 << 19
#: Log-likelihood that a further language must add for each logarithm of the number of words.
PENALTY = 3.0
PASSES = 12
SPACE = ord(" ")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each character, or a space where it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(0x110000)], np.uint32)


def word_trigrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram buckets, the first trigram of each word, and each word's text, part by part.

    Words are runs of letters. Each letter gives a trigram with its two neighbours, where all but
    letters count as a space. A long text spans several parts, cut between words.
    """
    codes = [_letters()[np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4")] for t in texts]
    gap = np.full(1, SPACE, np.uint32)
    chars = np.concatenate([gap, *(part for c in codes for part in (c, gap))])
    ends = np.cumsum([len(c) + 1 for c in codes])
    low = 0
    while low < len(chars) - 1:
        high = min(low + PIECE, len(chars) - 1)
        while chars[high] != SPACE:
            high += 1
        part = chars[low:high + 1].astype(np.uint64)
        inner = np.flatnonzero(part[1:-1] != SPACE) + 1
        if len(inner):
            h = mix((part[inner - 1] << np.uint64(42)) | (part[inner] << np.uint64(21)) | part[inner + 1])
            first = np.flatnonzero(part[inner - 1] == SPACE)
            yield ((h & np.uint64(BUCKETS - 1)).astype(np.int64), first,
                   np.searchsorted(ends, inner[first] + low, side="left"))
        low = high


class LanguageModel(NamedTuple):
    """Log-probabilities of hashed trigrams: one row per bucket, one column per language."""

    languages: list[str]
    logs: np.ndarray


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of each language over all rows with a text and a language.

    Every task counts its rows into one fixed-size table per language, and Spark adds the tables up.
    The model takes half a megabyte per language, however large the corpus. Without such rows it
    knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                texts = batch.column("text").filter(pa.array(langs == lang))
                table = tables.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for at in range(0, len(texts), TEXTS):
                    for grams, _, _ in word_trigrams(texts[at:at + TEXTS].to_pylist()):
                        table += np.bincount(grams, minlength=BUCKETS)
        for lang, table in tables.items():
            seen = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(table[seen])],
                                             ["lang", "bucket", "n"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    np.add.at(table, (counts["bucket"].to_numpy(int), np.searchsorted(languages, counts["lang"].to_numpy(str))),
              counts["n"].to_numpy(float))
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _mixture(likes: np.ndarray, first: np.ndarray, counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Language proportions of each text by expectation-maximisation over its words.

    ``likes`` has each word's likelihood by language, ``first`` the first word of each text.
    Languages with a ``start`` of zero stay out.
    """
    shares = start
    for _ in range(PASSES):
        parts = likes * np.repeat(shares, counts, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, first, axis=0) / counts[:, None]
    return shares


def infer_mixtures(logs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Proportions of the languages that each text is written in; the others are zero.

    ``logs`` has each word's log-likelihood by language, text after text, and ``counts`` the words of
    each text. Every text starts with its single best language. It gets the set of 2, 3 or more
    leading languages whose mixture explains it best after the penalty for each further one. Texts
    that no mixture could explain better by the penalty skip the estimation.
    """
    n_langs = logs.shape[1]
    first = np.cumsum(counts) - counts
    single = np.add.reduceat(logs, first, axis=0, dtype=np.float64)
    best, price = single.max(axis=1), PENALTY * np.log(counts + 1)
    shares = np.eye(n_langs)[single.argmax(axis=1)]
    top = logs.max(axis=1)
    most = np.add.reduceat(top, first, dtype=np.float64)
    mixed = np.flatnonzero(most - best > price)
    if not len(mixed):
        return shares
    of_mixed = np.repeat(np.isin(np.arange(len(counts)), mixed), counts)
    likes, counts, most = np.exp(logs[of_mixed] - top[of_mixed, None]) + 1e-30, counts[mixed], most[mixed]
    first, best, price = np.cumsum(counts) - counts, best[mixed], price[mixed]
    every = _mixture(likes, first, counts, np.full((len(mixed), n_langs), 1 / n_langs))
    rank = (-every).argsort(axis=1).argsort(axis=1)
    for size in range(2, n_langs + 1):
        start = np.where(rank < size, every + 1e-6, 0.0)
        found = _mixture(likes, first, counts, start / start.sum(axis=1, keepdims=True))
        words = np.log((likes * np.repeat(found, counts, axis=0)).sum(axis=1))
        value = most + np.add.reduceat(words, first) - (size - 1) * price
        better = value > best
        shares[mixed[better]], best = found[better], np.maximum(value, best)
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, keys: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The languages of each whole text: ``keys``, ``lang_pred``, ``score``, ``languages``.

    ``languages`` maps each language of the text to its proportion of the words; ``lang_pred`` is the
    one with the largest and ``score`` that proportion. A text that is null or has no letter is
    ``und`` with score 0 and no languages, as is every text if the model knows no language. Nothing
    but the text enters the prediction. ``keys`` names the columns to carry along.
    """
    (languages, logs), names = model, list(keys)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                shares = np.zeros((len(part), max(1, len(languages))))
                words = [(np.add.reduceat(logs[grams], first, axis=0), text)
                         for grams, first, text in word_trigrams(part.column("_text").to_pylist())] if languages else []
                if words:
                    texts, counts = np.unique(np.concatenate([t for _, t in words]), return_counts=True)
                    shares[texts] = infer_mixtures(np.concatenate([w for w, _ in words]), counts)
                score, lead = shares.max(axis=1), shares.argmax(axis=1)
                found = [[(languages[k], float(row[k])) for k in np.flatnonzero(row > 0)] for row in shares]
                lang = [languages[k] if s > 0 else UNDETERMINED for k, s in zip(lead, score, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in names), pa.array(lang, pa.string()), pa.array(np.minimum(score, 1.0)),
                     pa.array(found, pa.map_(pa.string(), pa.float64()))], [*names, "lang_pred", "score", "languages"])

    rows = docs.select(*(c.alias(k) for k, c in keys.items()), F.col(text_col).alias("_text"))
    found = StructType([f for f in rows.schema if f.name != "_text"]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, found.add("languages", MapType(StringType(), DoubleType())))
