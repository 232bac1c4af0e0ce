"""Streaming window metrics: landed window tables, live tables and a current-value table.

The seven window metrics run as independent streaming queries over the order and ping streams,
each with its own watermark. Finished windows are appended to Parquet (append mode emits a
window once the watermark passes its end); live tables show every revision in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierlens import schemas as S
from courierlens.operators import windows as W
from courierlens.operators.late import late_rows
from courierlens.operators.tracker import fold_tracking, tracking_rows
from courierlens.streaming.sinks import each_batch, live_table, to_parquet
from courierlens.streaming.versions import VersionedTable, merge_windows

# What identifies a window of each metric.
WINDOW_KEYS = {
    "revenue": ["window_start", "zone_id", "platform"],
    "cancellation": ["window_start", "zone_id"],
    "delivery": ["window_start", "zone_id"],
    "fleet": ["window_start", "zone_id", "vehicle_type"],
    "waiting": ["window_start", "zone_id"],
    "available": ["window_start", "zone_id"],
    "delivery_baseline": ["window_start", "zone_id"],
}
# Metrics whose live table shows only finished windows.
APPEND_ONLY_LIVE = {"delivery_baseline"}


def window_metric_streams(orders: DataFrame, pings: DataFrame, exact: bool = False) -> dict:
    """The seven window metrics over the two streams, by name.

    Couriers are counted by sketches of a fixed size. With ``exact`` the state of an open window holds
    the ids of all its couriers."""
    return {
        "revenue": W.revenue_windows(orders),
        "cancellation": W.cancellation_windows(orders),
        "delivery": W.delivery_windows(orders),
        "fleet": W.fleet_windows(pings, exact=exact),
        "waiting": W.waiting_windows(orders),
        "available": W.available_windows(pings, exact=exact),
        "delivery_baseline": W.delivery_baseline_windows(orders),
    }


def start_window_metrics(orders: DataFrame, pings: DataFrame, out_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None, live: bool = False,
                         exact: bool = False) -> dict[str, StreamingQuery]:
    """Start one append-mode Parquet query per metric and, with ``live``, a live table per metric
    named ``<metric>_live``: update mode (every revision of an open window) except for the
    delivery baseline, whose live table shows finished windows only (append mode)."""
    queries = {}
    for name, df in window_metric_streams(orders, pings, exact).items():
        queries[name] = to_parquet(df, f"{out_dir}/{name}", f"{checkpoint_dir}/{name}", trigger,
                                   name=f"{name}_windows")
        if live:
            mode = "append" if name in APPEND_ONLY_LIVE else "update"
            view = f"{name}_live"
            queries[view] = live_table(df, view, WINDOW_KEYS[name], f"{out_dir}/{view}", f"{checkpoint_dir}/{view}", mode,
                                       trigger)
    return queries


def current_windows(spark: SparkSession, table_path: str) -> VersionedTable:
    """The table that :func:`start_current_window_table` keeps."""
    windows = W.revenue_windows(spark.createDataFrame([], S.ORDER_SCHEMA))
    return VersionedTable(spark, table_path, windows.schema)


def start_current_window_table(orders: DataFrame, table_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep a current table of 5-minute revenue windows: update-mode revisions merged by key."""
    table = current_windows(orders.sparkSession, table_path)
    return each_batch(W.revenue_windows(orders), lambda batch: merge_windows(batch, table, WINDOW_KEYS["revenue"]),
                      checkpoint, "update", trigger)


def read_current_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """The current windows, one row per key; none before the first batch."""
    return current_windows(spark, table_path).read().drop("revision")


def start_late_rows(events: DataFrame, feed: str, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every event that misses a published window of the seven metrics to a side table."""
    return to_parquet(late_rows(events, feed), path, checkpoint, trigger, name=f"late_{feed}")


def start_order_tracker(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tracking state of all orders current; ``events`` are :func:`tracking_rows` of the feeds."""
    table = tracker_table(events.sparkSession, path)
    return each_batch(events, lambda batch: table.merge(fold_tracking(batch), F.col("day"), fold_tracking), checkpoint,
                      trigger=trigger)


def tracker_table(spark: SparkSession, path: str) -> VersionedTable:
    """The tracking state under ``path``; see :func:`~courierlens.operators.tracker.tracked_orders`."""
    return VersionedTable(spark, path, tracking_rows(spark.createDataFrame([], S.ORDER_SCHEMA)).schema)
