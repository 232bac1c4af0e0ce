"""Streaming behaviour: watermark drops, append-mode emission, stream equals batch, restarts,
the merged current table and stream deduplication. Input files are written one micro-batch each,
with increasing modification times, and replayed with one file per trigger."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.operators import clean, windows
from courierlens.sources import files, messages, tables
from courierlens.streaming import landing, sinks
from courierlens.streaming import windows as SW
from tests.conftest import data_root
from tests.rows import at, orders, pings


def _write_batches(spark, frames, folder):
    """Write each frame as one Parquet file in ``folder``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames):
        staging = tempfile.mkdtemp(prefix="stage-")
        df.coalesce(1).write.parquet(os.path.join(staging, "part"))
        (part,) = glob.glob(os.path.join(staging, "part", "*.parquet"))
        target = os.path.join(folder, f"batch-{i:04d}.parquet")
        shutil.copyfile(part, target)
        os.utime(target, (1_000_000 + i * 10, 1_000_000 + i * 10))


def _naive(moment):
    return moment.replace(tzinfo=None)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_late_row_dropped_and_append_emits_closed_windows_only(spark):
    src = tempfile.mkdtemp(prefix="late-")
    minutes = [1, 2, 20, 21, 3]
    _write_batches(spark, [orders(spark, [dict(order_id=f"o{m}", event_time=at(minutes=m))])
                           for m in minutes], src)
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    q = sinks.to_parquet(windows.revenue_windows(_stream(spark, src, S.ORDER_SCHEMA)),
                         out, ck)
    sinks.run_to_completion(q)
    rows = spark.read.parquet(out).collect()
    assert [(r.window_start, r.order_count) for r in rows] == [(_naive(at()), 2)]
    assert sinks.rows_dropped_by_watermark(q) == 1


def test_stream_equals_batch_for_closed_windows(spark):
    src = tempfile.mkdtemp(prefix="same-")
    rows = [dict(order_id=f"o{i}", event_time=at(seconds=37 * i), platform=["IOS", "WEB"][i % 2],
                 order_value_cents=800 + 13 * i, payment_method=["CASH", "DEBIT_CARD"][i % 3 == 0])
            for i in range(120)]
    frames = [orders(spark, rows[i:i + 20]) for i in range(0, 120, 20)]
    _write_batches(spark, frames, src)
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    sinks.run_to_completion(sinks.to_parquet(
        windows.revenue_windows(_stream(spark, src, S.ORDER_SCHEMA)), out, ck))
    streamed = spark.read.parquet(out)
    batch = windows.revenue_windows(orders(spark, rows))
    closed = batch.join(streamed.select("window_start").distinct(), "window_start")
    assert streamed.count() > 0
    assert streamed.exceptAll(closed).count() == 0 and closed.exceptAll(streamed).count() == 0


def test_landing_restart_neither_loses_nor_repeats(spark):
    raw = tables.feed_messages(spark, os.path.join(data_root(), "sf0.001"))
    first, second = raw.filter("offset % 2 = 0"), raw.filter("offset % 2 = 1")
    src = tempfile.mkdtemp(prefix="msgs-")
    _write_batches(spark, [first], src)
    landed, ck = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="ck-")
    schema = raw.schema

    def run():
        sinks.run_to_completion(landing.land_feed(
            spark.readStream.schema(schema).parquet(src), S.PING_TOPIC, landed, ck))

    run()
    run()
    more = tempfile.mkdtemp(prefix="more-")
    _write_batches(spark, [second], more)
    target = os.path.join(src, "batch-0001.parquet")
    shutil.copyfile(os.path.join(more, "batch-0000.parquet"), target)
    os.utime(target, (2_000_000, 2_000_000))
    run()
    got = landing.read_landed(spark, landed, S.PING_TOPIC)
    want = (messages.decode_topic(raw, S.PING_TOPIC).filter("valid")
            .select(*landing.wire_columns(S.PING_TOPIC)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = landing.read_quarantine(spark, landed).count()
    assert quarantined == messages.decode_topic(raw, S.PING_TOPIC).filter(~F.col("valid")).count()


def test_current_table_merges_revisions_by_key(spark):
    src = tempfile.mkdtemp(prefix="cur-")
    _write_batches(spark, [
        orders(spark, [dict(order_id="a", event_time=at(minutes=1))]),
        orders(spark, [dict(order_id="b", event_time=at(minutes=2)),
                       dict(order_id="c", event_time=at(minutes=7))]),
        orders(spark, [dict(order_id="d", event_time=at(minutes=3), is_duplicate=True)]),
    ], src)
    table, ck = tempfile.mkdtemp(prefix="table-"), tempfile.mkdtemp(prefix="ck-")
    sinks.run_to_completion(SW.start_current_window_table(
        _stream(spark, src, S.ORDER_SCHEMA), table, ck))
    current = SW.read_current_windows(spark, table)
    got = {(r.window_start, r.order_count) for r in current.collect()}
    assert got == {(_naive(at()), 2), (_naive(at(minutes=5)), 1)}
    assert "batch_id" not in current.columns


def test_stream_dedup_keeps_one_copy(spark):
    src = tempfile.mkdtemp(prefix="dup-")
    _write_batches(spark, [
        pings(spark, [dict(event_id="loc_1", event_time=at(0)), dict(event_id="loc_2", event_time=at(15))]),
        pings(spark, [dict(event_id="loc_1", event_time=at(0), is_duplicate=True),
                      dict(event_id="loc_3", event_time=at(30))]),
    ], src)
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    sinks.run_to_completion(sinks.to_parquet(
        clean.dedup_events(_stream(spark, src, S.PING_SCHEMA)), out, ck))
    ids = sorted(r.event_id for r in spark.read.parquet(out).collect())
    assert ids == ["loc_1", "loc_2", "loc_3"]


def test_stream_table_reads_a_single_file_table(spark):
    folder = os.path.join(data_root(), "sf0.001")
    schema = tables.order_events(spark, folder).schema
    s = files.stream_table(spark, folder, "order_events", schema)
    out, ck = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    sinks.run_to_completion(sinks.to_parquet(s, out, ck))
    assert spark.read.parquet(out).count() == tables.order_events(spark, folder).count()


def test_landed_days_are_pruned_by_scope(spark):
    from datetime import datetime, timezone
    from courierlens.operators import clean as C
    raw = tables.feed_messages(spark, os.path.join(data_root(), "sf0.001"))
    src = tempfile.mkdtemp(prefix="msgs-")
    _write_batches(spark, [raw], src)
    landed, ck = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="ck-")
    sinks.run_to_completion(landing.land_feed(spark.readStream.schema(raw.schema).parquet(src),
                                              S.PING_TOPIC, landed, ck))
    assert any(d.startswith("event_date=") for d in os.listdir(os.path.join(landed, "quarantined=false")))
    rows = landing.read_landed(spark, landed, S.PING_TOPIC, keep_date=True)
    scoped = C.scope(rows, datetime(2026, 3, 4, tzinfo=timezone.utc), None, 24)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = scoped._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "event_date" in filters and "2026-03-03" in filters
    plain = C.scope(landing.read_landed(spark, landed, S.PING_TOPIC),
                    datetime(2026, 3, 4, tzinfo=timezone.utc), None, 24)
    assert scoped.drop("event_date").exceptAll(plain).count() == 0
    assert plain.count() == scoped.count()


def test_pipeline_lands_once_then_windows_from_landed_tables(spark):
    from courierlens.operators import windows as W
    from courierlens.streaming import pipeline
    raw = tables.feed_messages(spark, os.path.join(data_root(), "sf0.01"))
    src = tempfile.mkdtemp(prefix="msgs-")
    _write_batches(spark, [raw], src)
    root = tempfile.mkdtemp(prefix="pipe-")
    sinks.run_to_completion(*pipeline.start_landing(
        spark.readStream.schema(raw.schema).parquet(src), f"{root}/landed", f"{root}/ck").values())
    queries = pipeline.start_windows_from_landed(spark, f"{root}/landed", f"{root}/windows",
                                                 f"{root}/ck")
    sinks.run_to_completion(*queries.values())
    landed_pings = landing.read_landed(spark, f"{root}/landed/{S.PING_TOPIC}", S.PING_TOPIC)
    batch = W.fleet_windows(landed_pings)
    streamed = spark.read.parquet(f"{root}/windows/fleet")
    closed = batch.join(streamed.select("window_start").distinct(), "window_start")
    assert streamed.count() > 0
    assert streamed.exceptAll(closed).count() == 0


def test_live_tables_publish_window_revisions(spark):
    from courierlens.streaming import windows as SWin
    src = tempfile.mkdtemp(prefix="live-")
    _write_batches(spark, [orders(spark, [dict(order_id="a", event_time=at(minutes=1),
                                               event_type=S.DELIVERED, delivery_duration_seconds=600)]),
                           orders(spark, [dict(order_id="b", event_time=at(minutes=30),
                                               event_type=S.DELIVERED,
                                               delivery_duration_seconds=900)])], src)
    pings_src = tempfile.mkdtemp(prefix="livep-")
    _write_batches(spark, [pings(spark, [dict(event_time=at(minutes=1))])], pings_src)
    root = tempfile.mkdtemp(prefix="liveout-")
    queries = SWin.start_window_metrics(_stream(spark, src, S.ORDER_SCHEMA),
                                        _stream(spark, pings_src, S.PING_SCHEMA),
                                        f"{root}/w", f"{root}/ck", live=True)
    sinks.run_to_completion(*queries.values())
    revenue_live = spark.sql("SELECT * FROM revenue_live").count()
    baseline_live = spark.sql("SELECT * FROM delivery_baseline_live").count()
    assert revenue_live >= 2 and baseline_live == 1


def _subset(streamed, batch):
    return streamed.exceptAll(batch).count() == 0


def test_streaming_jobs_agree_with_their_batch_twins(spark):
    from courierlens.plans.registry import JOBS
    folder = os.path.join(data_root(), "sf0.01")
    pairs = [("streaming_revenue_windows", "revenue_windows", False),
             ("courier_utilisation_stream", "courier_utilisation", False),
             ("courier_sessions_stream", "courier_sessions", False),
             ("join_order_pings_stream", "join_order_pings", True),
             ("enrich_pings_stream", "enrich_pings", True),
             ("current_window_table", "revenue_windows", True)]
    for stream_job, batch_job, whole in pairs:
        streamed = JOBS[stream_job](spark, folder)
        batch = JOBS[batch_job](spark, folder).select(*streamed.columns)
        assert streamed.count() > 0, stream_job
        assert _subset(streamed, batch), stream_job
        if whole:
            assert _subset(batch, streamed), stream_job


def test_stream_dedup_job_keeps_one_copy_per_event(spark):
    from courierlens.plans.registry import JOBS
    folder = os.path.join(data_root(), "sf0.01")
    unique = JOBS["dedup_pings_stream"](spark, folder)
    p = tables.courier_pings(spark, folder)
    assert unique.count() == unique.select("event_id").distinct().count()
    assert unique.count() == p.select("event_id").distinct().count()
    assert _subset(unique, p)


def test_recent_file_scan_reads_the_newest_files(spark):
    from courierlens.plans.registry import JOBS
    folder = os.path.join(data_root(), "sf0.01")
    recent = JOBS["scan_recent_files"](spark, folder)
    o = tables.order_events(spark, folder)
    for feed, events in (("orders", o), ("pings", tables.courier_pings(spark, folder))):
        read = recent.filter(F.col("feed") == feed)
        events = events.select(*read.columns[2:])
        read = read.select(*events.columns)
        assert _subset(read, events) and _subset(events, read)
    many = tempfile.mkdtemp(prefix="recent-")
    _write_batches(spark, [o.filter(F.col("zone_id") == z) for z in ("old_town", "riverside", "eastgate")],
                   many)
    newest = files.scan_recent_files(spark, many, max_files=2)
    assert newest.filter(F.col("zone_id") == "old_town").count() == 0
    assert newest.count() == o.filter(F.col("zone_id") != "old_town").count()


def test_all_streamed_window_metrics_match_batch(spark):
    from courierlens.operators import windows as W
    from courierlens.streaming import windows as SWin
    folder = os.path.join(data_root(), "sf0.01")
    o, p = tables.order_events(spark, folder), tables.courier_pings(spark, folder)
    root = tempfile.mkdtemp(prefix="seven-")
    queries = SWin.start_window_metrics(
        files.stream_table(spark, folder, "order_events", o.schema),
        files.stream_table(spark, folder, "courier_pings", p.schema),
        f"{root}/w", f"{root}/ck")
    sinks.run_to_completion(*queries.values())
    batch = {"revenue": W.revenue_windows(o), "cancellation": W.cancellation_windows(o),
             "delivery": W.delivery_windows(o), "fleet": W.fleet_windows(p),
             "waiting": W.waiting_windows(o), "available": W.available_windows(p),
             "delivery_baseline": W.delivery_baseline_windows(o)}
    for name, expected in batch.items():
        streamed = spark.read.parquet(f"{root}/w/{name}")
        assert streamed.count() > 0, name
        assert _subset(streamed, expected.select(*streamed.columns)), name


def test_streamed_sketch_counts_stay_within_bounds(spark):
    from courierlens.operators import windows as W
    folder = os.path.join(data_root(), "sf0.01")
    p = tables.courier_pings(spark, folder)
    root = tempfile.mkdtemp(prefix="sketch-")
    stream = files.stream_table(spark, folder, "courier_pings", p.schema)
    sinks.run_to_completion(sinks.to_parquet(W.available_windows(stream, exact=False),
                                             f"{root}/available", f"{root}/ck"))
    streamed = spark.read.parquet(f"{root}/available").alias("s")
    exact = W.available_windows(p).alias("e")
    rows = streamed.join(exact, ["window_start", "zone_id"]).select(
        F.col("s.couriers_available").alias("a"), F.col("e.couriers_available").alias("e")).collect()
    assert len(rows) == streamed.count() > 0
    errors = [abs(r.a - r.e) / r.e for r in rows]
    assert max(errors) <= 0.25 and sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
