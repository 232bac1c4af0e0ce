"""Periodic runs: stretches of text in which the same words come round three times or more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 200
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeated(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike; keep only positions whose key occurs again."""
    _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[names] > 1
    return at[again], names[again]


def _progressions(at: np.ndarray, names: np.ndarray, width: int, shortest: int) -> tuple[np.ndarray, ...]:
    """Start, length and period of each stretch whose words repeat at one distance, from factors of ``width`` words.

    Where a factor comes again so soon that both lie within twice its width, its occurrences form an
    arithmetic progression, whose step is the period. Neighbouring positions with the same step belong to
    one stretch, which ends where the next word breaks the period.
    """
    order = np.argsort(names, kind="stable")
    step = np.zeros(len(at), np.int64)
    same = names[order[1:]] == names[order[:-1]]
    step[order[:-1]] = np.where(same, at[order[1:]] - at[order[:-1]], 0)
    near = (step > shortest) & (step <= width)
    at, step = at[near], step[near]
    first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(step) != 0))[:len(at)])
    count = np.diff(np.append(first, len(at)))
    return at[first], count + width - 1 + step[first], step[first]


def find_runs(words: list[bytes], least: int = 24) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and then period.

    A run repeats its smallest period at least three times, has ``least`` words or more, and can't be extended
    on either side. Factors of 1, 2, 4, ... words are numbered from pairs of the ones half as long, and
    only those that occur again are followed up. A run of period p is found by the factors of p to 2p - 1 words (short
    periods: by the narrowest ones looked at), which recur nowhere sooner than after p words; so each run is found once.
    """
    n, width, found = len(words), 1, [np.zeros((0, 3), np.int64)]
    narrowest = 1 << ((2 * least // 3).bit_length() - 1)
    numbers = {word: i for i, word in enumerate(set(words))}
    at, names = _repeated(np.fromiter(map(numbers.__getitem__, words), np.int64, n), np.arange(n))
    while len(at):
        if width >= narrowest:
            start, length, period = _progressions(at, names, width, width // 2 if width > narrowest else 0)
            found.append(np.column_stack([start, length, period])[length >= np.maximum(least, 3 * period)])
        named = np.full(n + width, -1)
        named[at] = names
        after = named[at + width]
        both = after >= 0
        at, names = _repeated(names[both] * n + after[both], at[both])
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """Words without the repetitions: of each run, only the first period stays."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24) -> DataFrame:
    """Find the periodic runs of each text and cut them down to one period: id, ``n_words``, ``runs``, ``text``.

    Words are parted by ASCII white space and compared byte by byte. ``runs`` lists ``start``, ``length`` and
    ``period`` in words, from word 0, by start and then period; see ``find_runs``. ``text`` holds the words
    that stay, joined by single spaces.

    A null or empty text, or one of white space only, has no words, no runs and an empty result text.
    Every row is judged by itself, so null or repeated ids and repeated rows each keep theirs, and an empty table gives
    an empty one. A text of n words takes time in proportion to n log n at most.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                sizes, runs, texts = [], [], []
                for text in part.column("text"):
                    words = text.as_buffer().to_pybytes().split()
                    found = find_runs(words, least)
                    sizes.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found.tolist()])
                    texts.append(b" ".join(collapse(words, found) if len(found) else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array(sizes, pa.int64()), pa.array(runs, RUNS_TYPE),
                     pa.array(texts, pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "text"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, "
                                "runs array<struct<start: long, length: long, period: long>>, text string")
