"""Rows that arrive after their window was published, for each of the seven window metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import not_flagged
from courierlens.operators.clean import is_valid_delivery
from courierlens.operators.windows import WATERMARKS


def _metrics(feed: str) -> list[tuple[str, Column, int, int]]:
    """Metric, condition on its input rows, and length and slide of its windows in minutes."""
    event, everything = F.col("event_type"), F.lit(True)
    if feed == "pings":
        return [("fleet", everything, 15, 15), ("available", F.col("courier_status") == S.IDLE, 5, 5)]
    return [("revenue", everything, 5, 5),
            ("cancellation", event.isin(S.PLACED, S.CANCELLED), 10, 5),
            ("delivery", is_valid_delivery(), 15, 15),
            ("waiting", event.isin(list(S.WAITING_EVENT_TYPES)), 5, 5),
            ("delivery_baseline", is_valid_delivery(), 5, 5)]


def late_rows(events: DataFrame, feed: str) -> DataFrame:
    """One row per metric, window and event that came too late for it.

    ``feed`` is ``"orders"`` or ``"pings"``. A window is published once its watermark delay has passed
    after its end; an event that arrives at that moment or later is late. Sliding windows each count. Works
    on a batch or a stream without any state, in one pass over the feed, and the result doesn't depend on
    batch sizes. Rows without an event or arrival time are never late.
    """
    micros, arrival = F.unix_micros("event_time"), F.unix_micros("ingestion_time")
    misses = []
    for name, applies, length, slide in _metrics(feed):
        delay = int(WATERMARKS[name].split()[0])
        for back in range(length // slide):
            start = F.floor(micros / (slide * 60_000_000)) * (slide * 60_000_000) - back * slide * 60_000_000
            missed = arrival - (start + (length + delay) * 60_000_000)
            misses.append(F.when(applies & (missed >= 0), F.struct(
                F.lit(f"{name}_windows").alias("metric"), F.timestamp_micros(start).alias("window_start"),
                (missed / 1e6).alias("late_by_s"))))
    listed = events.filter(not_flagged() & (F.col("ingestion_time") > F.col("event_time"))).select(
        "zone_id", "event_id", "event_time", "ingestion_time", F.explode(F.array_compact(F.array(*misses))).alias("_miss"))
    return listed.select("_miss.metric", "_miss.window_start", "zone_id", "event_id", "event_time", "ingestion_time",
                         "_miss.late_by_s")
