"""Streamed tables in every layout, undecodable messages, and jobs that are run again."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from courierlens.plans import streams
from courierlens.plans.windows import revenue_windows
from courierlens.sources import files, messages
from courierlens.sources.tables import read_table
from courierlens.streaming import sinks
from courierlens.streaming.versions import merge_windows
from courierlens.streaming.windows import WINDOW_KEYS, current_windows, read_current_windows
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def _parts(spark, name, folder, low, high):
    """Add the rows of a table whose hash lies in a range as new part files."""
    rows = read_table(spark, SMALL, name).where(F.pmod(F.xxhash64("zone_id" if name != "feed_messages" else "offset",
                                                                  F.col("event_id" if name != "feed_messages" else "partition")),
                                                       F.lit(10)).between(low, high))
    rows.coalesce(2).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return rows.count()


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
@pytest.mark.parametrize("kind", ["file", "folder"])
def test_a_stream_reads_the_whole_table(spark, prefix, kind):
    folder = tempfile.mkdtemp(prefix="layout-")
    if kind == "file":
        shutil.copy(os.path.join(SMALL, "order_events.parquet"), folder)
        shutil.copy(os.path.join(SMALL, "courier_pings.parquet"), folder)
    else:
        _parts(spark, "order_events", folder, 0, 9)
        _parts(spark, "courier_pings", folder, 0, 9)
    whole = read_table(spark, SMALL, "order_events")
    stream = files.stream_table(spark, prefix + folder, "order_events", whole.schema)
    out = tempfile.mkdtemp(prefix="layout-out-")
    sinks.run_to_completion(sinks.to_parquet(stream, f"{out}/rows", f"{out}/checkpoint"))
    assert spark.read.parquet(f"{out}/rows").count() == whole.count()
    recent = streams.scan_recent_files(spark, prefix + folder)
    assert recent.where("feed = 'orders'").count() == whole.count()
    assert recent.where("feed = 'pings'").count() == read_table(spark, SMALL, "courier_pings").count()


def _long(value: int) -> bytes:
    value, out = (value << 1) ^ (value >> 127), b""
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def test_messages_beyond_the_value_range_are_invalid(spark):
    """The bytes are written by hand: a string and a time in Avro's binary form."""
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "event_id", "type": "string"}, {"name": "at", "type": {"type": "long", "logicalType": "timestamp-millis"}}]}
    values = [b"\x02a\x02", b"\x02a" + _long(1 << 60), b"\x02a" + b"\xff" * 9 + b"\x7f", b"\x02a", b"\x02a\x02\x00", None,
              b"\x02a\x01"]
    rows = spark.createDataFrame(list(enumerate(values)), "offset int, value binary")
    got = {r.offset: (r.decode_error is None, r.event_id) for r in messages.decode_messages(rows, schema).collect()}
    assert {k for k, (valid, _) in got.items() if valid} == {0, 6}
    assert got[1][1] is None


@pytest.mark.parametrize("job", ["land_order_events", "land_courier_pings", "enrich_pings_stream"])
def test_a_job_run_again_adds_only_what_is_new(spark, job):
    folder, work = tempfile.mkdtemp(prefix="again-"), tempfile.mkdtemp(prefix="again-work-")
    table = "courier_pings" if job == "enrich_pings_stream" else "feed_messages"
    for name in ("couriers", "zones"):
        shutil.copy(os.path.join(SMALL, f"{name}.parquet"), folder)
    seen = []
    for low, high in ((0, 4), (5, 9)):
        _parts(spark, table, folder, low, high)
        seen.append(getattr(streams, job)(spark, folder, work).count())
    once = getattr(streams, job)(spark, folder)
    again = getattr(streams, job)(spark, folder, work)
    assert 0 < seen[0] < seen[1] == once.count()
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_the_current_table_keeps_one_row_per_window(spark):
    folder, work = tempfile.mkdtemp(prefix="current-"), tempfile.mkdtemp(prefix="current-work-")
    orders, counts = read_table(spark, SMALL, "order_events"), []
    for part in range(4):
        twelve_hours = F.floor((F.unix_seconds("event_time") - F.unix_seconds(F.lit("2026-03-02").cast("timestamp"))) / 43200)
        orders.where(twelve_hours == part).coalesce(1).write.mode("append").parquet(f"{folder}/order_events.parquet")
        current = streams.current_window_table(spark, folder, work)
        assert current.groupBy("window_start", "zone_id", "platform").count().where("count > 1").isEmpty()
        counts.append(current.count())
    assert counts == sorted(set(counts)) and counts[-1] <= revenue_windows(spark, folder).count()
    assert len(read_current_windows(spark, f"{work}/current").inputFiles()) <= 8


def test_merging_a_batch_twice_changes_nothing(spark):
    table = tempfile.mkdtemp(prefix="merge-")
    windows = revenue_windows(spark, SMALL)
    half = windows.where("minute(window_start) < 30")
    rows = []
    for batch in (windows, half, half):
        merge_windows(batch, current_windows(spark, table), WINDOW_KEYS["revenue"])
        rows.append(sorted(map(str, read_current_windows(spark, table).select(windows.columns).collect())))
    assert rows[0] == rows[1] == rows[2] == sorted(map(str, windows.collect()))
