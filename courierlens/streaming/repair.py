"""Adding what a stream had to leave out: results that need rows from behind the watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from courierlens.streaming.versions import VersionedTable


def add_missing(written: DataFrame, expected: DataFrame, late: VersionedTable, day: Column,
                key: str | None = None) -> DataFrame:
    """Everything that should be there: what a stream wrote, and what it missed.

    ``expected`` is the same result computed from the stored feeds, where rows can be as late as they like. Its
    rows that neither ``written`` nor ``late`` hold are appended to ``late``, by ``day``; so a second run adds
    only what came since, and a stop in between adds nothing twice. To repair single days, pass frames
    filtered to those days. With ``key``, rows are the same if it is; else all columns and the number of copies count.
    """
    known = written.unionByName(late.read())
    missing = expected.join(known.select(key), key, "left_anti") if key else expected.exceptAll(known)
    late.append(missing.select(*written.columns), day)
    return written.unionByName(late.read())
