"""Best-fit packing of documents into sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens.llm.tables import store

LENGTHS = (1024, 2048, 4096, 8192)
#: Cost of a sequence beside its tokens, in tokens: many short sequences aren't free.
OVERHEAD = 32
#: Pieces packed together in one task.
PACK_ROWS = 20_000


def best_length(ascending: list[int], sums: list[int], waiting: int, size: int, lengths: tuple[int, ...]) -> int:
    """The length that costs least for each token placed, for a bin that an item of ``size`` opens.

    The first ``waiting`` of the ``ascending`` sizes are still unplaced, and ``sums`` are their running
    totals. Each length is filled on trial: again and again with the largest waiting items that fit.
    """
    costs = []
    for length in lengths:
        if length < size:
            continue
        room, end = length - size, waiting
        while room and (end := bisect_right(ascending, room, 0, end)):
            first = bisect_left(sums, sums[end] - room, 0, end)
            room -= sums[end] - sums[first]
            end = first
        used = length - room
        shrunk = next(n for n in lengths if n >= used)
        costs.append(((shrunk + OVERHEAD) / max(1, used), length))
    return min(costs)[1]


def pack(sizes: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[int], list[int]]:
    """Each item's bin, and each bin's length, by best fit over bins of several lengths.

    Takes the items from large to small. An item goes to the open bin that it fills best. If none has
    room, it opens a bin of the length that the waiting items would fill at the least cost a token. In
    the end each bin shrinks to the shortest permitted length that holds its contents. ``lengths``
    ascend, and no item may exceed the last.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    ascending = [sizes[i] for i in reversed(order)]
    sums = [0, *accumulate(ascending)]
    bins, filled, room = [0] * len(sizes), [], []
    for done, i in enumerate(order, 1):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free = best_length(ascending, sums, len(order) - done, size, lengths)
            number = len(filled)
            filled.append(0)
        bins[i] = number
        filled[number] += size
        if free > size:
            insort(room, (free - size, number))
    return bins, [next(n for n in lengths if n >= used) for used in filled]


def pack_documents(docs: DataFrame, size: Column, id_col: str = "doc_id", lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Pack documents of ``size`` tokens: id, ``piece``, ``first_token``, ``n_tokens``, ``bin_id``, ``bin_length``.

    A document longer than the largest length is cut into pieces of that length and a rest; each
    piece is a row, and together they cover the document. The pieces are dealt by hash to groups of
    about ``PACK_ROWS``, and each group is packed on its own, so a group wastes a few bins at most.
    A bin never exceeds its length.

    A null or negative size counts as 0; an empty document takes a place without using room. Repeated
    rows and null ids are packed like others. An empty table gives an empty result.
    """
    lengths, longest = tuple(sorted(lengths)), max(lengths)
    tokens = F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0))
    sized = store(docs.select(F.col(id_col).alias("id"), tokens.alias("size")), "packing-sizes")
    last = F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0)).cast("int")
    pieces = sized.select("id", "size", F.explode(F.sequence(F.lit(0), last)).alias("piece")).withColumn(
        "first_token", F.col("piece").cast("long") * longest)
    pieces = pieces.select("id", "piece", "first_token", F.least(F.col("size") - F.col("first_token"), F.lit(longest))
                           .alias("n_tokens"))
    groups = pieces.count() // PACK_ROWS + 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "id", "piece"], ascending=[False, True, True])
        bins, found = pack(group["n_tokens"].tolist(), lengths)
        number = group["part"].iloc[0] * (1 << 32) + pd.Series(bins, index=group.index)
        return group.assign(bin_id=number, bin_length=[found[b] for b in bins]).drop(columns="part")

    kind = sized.schema["id"].dataType.simpleString()
    return (pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups))).groupBy("part")
            .applyInPandas(fill, f"id {kind}, piece int, first_token long, n_tokens long, bin_id long, bin_length int")
            .withColumnRenamed("id", id_col))
