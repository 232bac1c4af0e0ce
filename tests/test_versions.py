"""Tables kept as versions: interrupted merges, live views, order tracking, and rows behind the watermark."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.operators import clean, lifecycle, windows
from courierlens.operators.late import late_rows
from courierlens.operators.tracker import fold_tracking, tracked_orders, tracking_rows
from courierlens.plans import streams
from courierlens.streaming import sinks
from courierlens.streaming.versions import KEPT_VERSIONS, VersionedTable, _Storage, merge_windows
from courierlens.streaming.windows import WINDOW_KEYS, current_windows, read_current_windows
from tests.conftest import data_root
from tests.rows import at, orders, pings

SMALL = os.path.join(data_root(), "sf0.001")
KEYS = WINDOW_KEYS["revenue"]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("broken", ["publish", "remove"])
def test_an_interrupted_merge_loses_no_window(spark, tmp_path, monkeypatch, broken):
    path = str(tmp_path)
    rows = [dict(order_id=f"o{i}", event_time=at(minutes=40 * i)) for i in range(60)]
    first, all_windows = (windows.revenue_windows(orders(spark, part)) for part in (rows[:40], rows))
    merge_windows(first, current_windows(spark, path), KEYS)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(_Storage, broken, stop)
        with pytest.raises(OSError, match="stopped"):
            merge_windows(all_windows, current_windows(spark, path), KEYS)
    assert _same(read_current_windows(spark, path), first if broken == "publish" else all_windows)
    merge_windows(all_windows, current_windows(spark, path), KEYS)
    assert _same(read_current_windows(spark, path), all_windows)


def test_a_version_stays_readable_and_old_files_go(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    day = F.to_date(F.lit("2026-03-02"))
    table.append(spark.range(5), day)
    before = table.read()
    for _ in range(KEPT_VERSIONS - 1):
        table.merge(spark.range(3, 9), day, lambda rows: rows.distinct())
    assert before.count() == 5 and table.read().count() == 9
    for _ in range(6):
        table.merge(spark.range(1), day, lambda rows: rows.distinct())
    assert len(os.listdir(tmp_path / "data")) == KEPT_VERSIONS
    assert len([f for f in os.listdir(tmp_path / "versions") if f.endswith(".json")]) == KEPT_VERSIONS
    table.append(spark.range(0), day)
    assert table.read().count() == 9 and table.read(["2026-03-01"]).isEmpty() and table.read(["2026-03-02"]).count() == 9


def test_a_live_table_keeps_the_newest_days(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), newest_days=2)
    for day in range(12):
        minutes = [24 * 60 * day + 5, 24 * 60 * day + 5 - 24 * 60]
        merge_windows(windows.revenue_windows(orders(spark, [dict(event_time=at(minutes=m)) for m in minutes])), table, KEYS)
    assert [r.window_start.day for r in table.read().orderBy("window_start").collect()] == [12, 13]


def test_empty_topics_and_feeds_give_empty_tables(spark, tmp_path):
    for name in ("feed_messages", "order_events", "courier_pings", "legacy_pings"):
        rows = spark.read.parquet(f"{SMALL}/{name}.parquet")
        rows.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    for job in (streams.land_order_events, streams.land_courier_pings, streams.broker_to_metrics, streams.current_window_table,
                streams.late_stream_rows, streams.order_tracker, streams.join_order_pings_stream, streams.dedup_pings_stream,
                streams.streaming_revenue_windows, streams.scan_recent_files):
        assert job(spark, folder).isEmpty(), job.__name__


def test_one_empty_topic(spark, tmp_path):
    messages = spark.read.parquet(f"{SMALL}/feed_messages.parquet")
    messages.where(F.col("topic") == S.PING_TOPIC).write.parquet(f"{tmp_path}/feed_messages.parquet")
    assert {r.use_case for r in streams.broker_to_metrics(spark, str(tmp_path)).select("use_case").distinct().collect()} <= {"UC4", "UC5"}
    assert streams.land_order_events(spark, str(tmp_path)).isEmpty()


def test_late_rows_at_the_moment_of_publication(spark):
    """A placed event at minute 1 is due by minute 7 for revenue, 8 for waiting, and 13 or 8 for its two cancellation windows."""
    def late(seconds, **values):
        frame = orders(spark, [dict(event_time=at(minutes=1), ingestion_time=at(seconds=seconds), **values)])
        return sorted((r.metric, round(r.late_by_s, 3)) for r in late_rows(frame, "orders").collect())

    assert late(7 * 60 - 0.001) == []
    assert late(7 * 60) == [("revenue_windows", 0)]
    assert late(8 * 60) == [("cancellation_windows", 0), ("revenue_windows", 60), ("waiting_windows", 0)]
    assert late(13 * 60) == [("cancellation_windows", 0), ("cancellation_windows", 300), ("revenue_windows", 360), ("waiting_windows", 300)]
    assert late(13 * 60, is_duplicate=True) == []
    assert [m for m, _ in late(20 * 60, event_type=S.DELIVERED, delivery_duration_seconds=60)] == [
        "delivery_baseline_windows", "delivery_windows", "revenue_windows"]


def test_jobs_with_late_rows_agree_with_batch_and_resume(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    o, p = (spark.read.parquet(f"{SMALL}/{name}.parquet") for name in ("order_events", "courier_pings"))
    half = "pmod(xxhash64(event_id), 2) = {}"
    for part in (0, 1):
        # The second half comes after the watermark has passed nearly all of it.
        o.where(half.format(part)).coalesce(1).write.mode("append").parquet(f"{source}/order_events.parquet")
        p.where(half.format(part)).coalesce(1).write.mode("append").parquet(f"{source}/courier_pings.parquet")
        pairs = streams.join_order_pings_stream(spark, source, f"{work}/pairs")
        unique = streams.dedup_pings_stream(spark, source, f"{work}/unique")
        late = streams.late_stream_rows(spark, source, f"{work}/late")
    assert _same(pairs, lifecycle.join_order_pings(o, p))
    assert unique.count() == p.select("event_id").distinct().count() == clean.dedup_events(p).count()
    assert _same(late, late_rows(o, "orders").union(late_rows(p, "pings")))
    assert _same(streams.join_order_pings_stream(spark, source, f"{work}/pairs"), pairs)


def test_tracking_does_not_depend_on_order_or_repeats(spark):
    o = orders(spark, [
        dict(order_id="a", event_time=at(0)), dict(order_id="a", event_time=at(60), event_type=S.ASSIGNED, courier_id="c2"),
        dict(order_id="a", event_time=at(60), event_type=S.PICKED_UP, courier_id="c1"),
        dict(order_id="a", event_time=at(90), event_type=S.CANCELLED, is_duplicate=True), dict(order_id="b", event_time=at(5))])
    p = pings(spark, [
        dict(event_id="loc_1", order_id="a", courier_id="c1", event_time=at(70), latitude=1.0),
        dict(event_id="loc_2", order_id="a", courier_id="c1", event_time=at(70), latitude=2.0),
        dict(event_id="loc_3", order_id="a", courier_id="c1", event_time=at(80), latitude=0.0, longitude=0.0),
        dict(event_id="loc_4", order_id="a", courier_id="c2", event_time=at(90)), dict(order_id="", courier_id="c1"),
        dict(order_id="x", courier_id="c1")])
    states = tracking_rows(o, p)
    want = {("a", S.CANCELLED, "c1", 2.0), ("b", S.PLACED, None, None)}
    folded = fold_tracking(fold_tracking(states.limit(4)).union(fold_tracking(states)).union(states))
    for rows in (states, folded):
        assert {(r.order_id, r.status, r.courier_id, r.latitude) for r in tracked_orders(rows).collect()} == want


def test_order_tracker_resumes(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    for name in ("courier_pings", "legacy_pings"):
        os.makedirs(source, exist_ok=True)
        shutil.copy(f"{SMALL}/{name}.parquet", source)
    events = spark.read.parquet(f"{SMALL}/order_events.parquet")
    for part in (1, 0):
        events.where(f"pmod(xxhash64(event_id), 2) = {part}").coalesce(1).write.mode("append").parquet(f"{source}/order_events.parquet")
        tracked = streams.order_tracker(spark, source, work)
    assert _same(tracked, streams.order_tracker(spark, SMALL))
    assert tracked.count() == events.select("order_id").distinct().count()


def test_live_view_can_be_read_after_its_query(spark, tmp_path):
    stream = streams._stream(spark, SMALL, "order_events")
    sinks.run_to_completion(sinks.live_table(windows.revenue_windows(stream), "revenue_view", KEYS, f"{tmp_path}/live",
                                             f"{tmp_path}/checkpoint", newest_days=9))
    stored = VersionedTable(spark, f"{tmp_path}/live").read().drop("revision")
    assert stored.count() > 0 and _same(stored, spark.table("revenue_view"))
    assert _same(stored, windows.revenue_windows(spark.read.parquet(f"{SMALL}/order_events.parquet")))
