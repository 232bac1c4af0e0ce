"""Starting streaming queries into Parquet tables and live tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courierlens.streaming.versions import VersionedTable, merge_windows


def _with_trigger(writer, trigger: dict | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(**trigger)


def to_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
               partition_by: list[str] | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with its own checkpoint (exactly-once file sink).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (e.g. ``{"processingTime": "5 seconds"}``);
    ``None`` processes everything available now and stops.
    """
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(path)


def each_batch(df: DataFrame, handle: Callable[[DataFrame], None], checkpoint: str, mode: str = "append",
               trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Hand every micro-batch to ``handle``. After a failure the last one may come again."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: handle(batch)))
    return _with_trigger(writer.queryName(name) if name else writer, trigger).start()


def live_table(df: DataFrame, name: str, keys: list[str], path: str, checkpoint: str, mode: str = "update",
               trigger: dict | None = None, newest_days: int = 2) -> StreamingQuery:
    """Publish windowed results as a small current table, replacing a running query of the same name.

    The table lies on shared storage under ``path`` and holds the latest revision of every window of the
    newest days, so neither it nor the driver grows with the stream, and it outlasts both. Anyone can read
    it with :class:`~courierlens.streaming.versions.VersionedTable`; in this session it is also the view
    ``name``, renewed after each batch. ``trigger`` is as in :func:`to_parquet`; a dashboard would pass
    ``{"processingTime": "30 seconds"}``.
    """
    spark = df.sparkSession
    for q in spark.streams.active:
        if q.name == name:
            q.stop()
    table = VersionedTable(spark, path, df.schema, newest_days)
    table.read().drop("revision").createOrReplaceTempView(name)

    def publish(batch: DataFrame) -> None:
        merge_windows(batch, table, keys)
        table.read().drop("revision").createOrReplaceTempView(name)

    return each_batch(df, publish, checkpoint, mode, trigger, name)


def run_to_completion(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Late rows a query's stateful operators dropped, over its recent progress reports."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress
               for op in progress.get("stateOperators", []))
