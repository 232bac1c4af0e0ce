"""Hand-made cases for courier workload, tracks, feed checks, revisions and reports (all values made up)."""

import shutil

import pytest
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import utc_date
from courierlens.operators import lifecycle as L
from courierlens.operators import trips
from courierlens.operators import windows as W
from courierlens.plans import dashboard, streams, windows as window_jobs
from courierlens.sources import files, messages, tables
from tests.rows import at, orders, pings


def _intervals(spark, rows):
    return spark.createDataFrame([(f"ord_{i}", c, at(minutes=a), at(minutes=b)) for i, (c, a, b) in enumerate(rows)],
                                 "order_id string, courier_id string, assigned_at timestamp, busy_until timestamp")


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


@pytest.mark.parametrize("bucket_seconds", [600, 3600, 86400])
def test_workload_counts_overlaps_once_and_splits_at_touching_ends(spark, bucket_seconds):
    rows = [("overlap", 0, 30), ("overlap", 20, 50), ("touching", 0, 30), ("touching", 30, 40),
            ("long", 5, 500), ("long", 100, 110), ("long", 300, 310), ("backwards", 10, 5), ("backwards", 9, 9)]
    got = _by_key(trips.courier_workload(_intervals(spark, rows), bucket_seconds), "courier_id")
    result = {c: (r.orders, r.busy_min, r.peak_orders, r.peak_at) for c, r in got.items()}
    local = {m: spark.range(1).select(F.lit(at(minutes=m))).first()[0] for m in (0, 20, 100)}
    assert result == {"overlap": (2, 50.0, 2, local[20]), "touching": (2, 40.0, 1, local[0]),
                      "long": (3, 495.0, 2, local[100]), "backwards": (2, 0.0, 0, None)}


def test_trip_skips_gps_faults_and_foreign_pings(spark):
    one = dict(order_id="ord_0", courier_id="c", latitude=0.0)
    current = pings(spark, [
        dict(one, event_id="loc_a", event_time=at(0), longitude=1.0),
        dict(one, event_id="loc_b", event_time=at(10), longitude=0.0),
        dict(one, event_id="loc_b", event_time=at(10), longitude=0.0),
        dict(one, event_id="loc_d", event_time=at(601), longitude=9.0),
        dict(one, event_id="loc_e", event_time=at(20), longitude=9.0, courier_id="other"),
        dict(one, event_id="loc_f", event_time=at(20), longitude=9.0, is_duplicate=True)])
    legacy = pings(spark, [dict(one, event_id="loc_c", event_time=at(600), longitude=3.0)])
    intervals = _intervals(spark, [("c", 0, 10), ("idle", 0, 10)])
    got = _by_key(trips.delivery_trips(intervals, current, legacy), "order_id")
    assert (got["ord_0"].pings, got["ord_0"].longest_gap_s) == (3, 590.0)
    assert got["ord_0"].distance_km == pytest.approx(222.0)
    assert (got["ord_1"].pings, got["ord_1"].longest_gap_s, got["ord_1"].distance_km) == (0, None, 0.0)


def test_trips_sort_their_pings_once(spark):
    feed = pings(spark, [dict(order_id="ord_0")])
    plan = trips.delivery_trips(_intervals(spark, [("c", 0, 10)]), feed, feed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_feeds_are_reconciled_per_order(spark):
    assigned = dict(event_type=S.ASSIGNED, courier_id="c")
    events = orders(spark, [dict(assigned, order_id=o) for o in ("fine", "foreign", "silent")]
                    + [dict(order_id="open", courier_id="c")])
    sent = [("fine", "c", "p1"), ("fine", "c", "p1"), ("foreign", "c", "p2"), ("foreign", "x", "p3"),
            ("foreign", "y", "p3"), ("silent", "x", "p4"), ("lost", "c", "p5"), ("", "c", "p6"), (None, "c", "p7")]
    current = pings(spark, [dict(order_id=o, courier_id=c, event_id=e) for o, c, e in sent])
    got = trips.reconcile_feeds(events, current, current.limit(0)).collect()
    assert {tuple(r) for r in got} == {
        ("fine", 1, 0, "ok"), ("foreign", 1, 1, "foreign_pings"), ("silent", 0, 1, "no_own_pings"),
        ("open", 0, 0, "unassigned"), ("lost", 0, 1, "unknown_order")}


def test_funnel_counts_skipped_steps_and_the_step_of_cancellation(spark):
    events = [("a", S.PLACED, 0), ("a", S.CONFIRMED, 2), ("a", S.PREPARING, 3), ("a", S.DELIVERED, 30),
              ("b", S.PLACED, 0), ("b", S.CONFIRMED, 5), ("b", S.CANCELLED, 6), ("c", S.CANCELLED, 1)]
    feed = orders(spark, [dict(order_id=o, event_type=t, event_time=at(minutes=m)) for o, t, m in events])
    got = _by_key(L.lifecycle_funnel(L.order_lifecycles(feed)), "step")
    assert {s: (r.reached, r.cancelled, r.p50_min) for s, r in got.items()} == {
        "placed": (2, 0, None), "confirmed": (2, 1, 3.5), "preparing": (1, 0, 1.0), "assigned": (1, 0, None),
        "picked_up": (1, 0, None), "delivered": (1, 0, None)}
    assert got["placed"].reached_pct == pytest.approx(200 / 3)


def test_revisions_list_only_windows_with_late_rows(spark):
    def event(minute, arrival, **more):
        return dict(event_time=at(minutes=minute), ingestion_time=at(minutes=arrival), **more)
    feed = orders(spark, [event(1, 1), event(2, 7), event(2, 9, is_duplicate=True), event(6, 11.99),
                          event(11, 60, zone_id="harbor", order_value_cents=250)])
    got = _by_key(W.late_window_revisions(feed), "zone_id")
    assert {z: tuple(r)[3:7] for z, r in got.items()} == {"old_town": (1, 2, 10.0, 20.0), "harbor": (0, 1, 0.0, 2.5)}


def test_revision_counts_agree_with_the_revenue_windows(spark, sf001):
    keys = ["window_start", "zone_id", "platform"]
    revised, revenue = window_jobs.late_window_revisions(spark, sf001), window_jobs.revenue_windows(spark, sf001)
    both = revised.join(revenue, keys)
    assert both.count() == revised.count() > 0
    assert both.filter("final_count <> order_count").count() == 0


def test_partition_load_takes_each_peak_on_its_own(spark):
    rows = [("t", 0, at(0.1), b"k", b"12345"), ("t", 0, at(0.9), None, None), ("t", 0, at(1.0), b"k", b"1" * 999),
            ("t", 1, at(0), None, None)]
    sent = spark.createDataFrame(rows, "topic string, partition int, timestamp timestamp, key binary, value binary")
    got = _by_key(messages.partition_load(sent), "partition")
    assert tuple(got[0])[2:] == (3, 75.0, 2, 1000, 500.0)
    assert tuple(got[1])[2:] == (1, 25.0, 1, 0, 1000.0)


def test_tables_written_by_date_keep_every_value(spark, tmp_path):
    feed = orders(spark, [dict(zone_id=z, event_time=at(minutes=m)) for z in ("", " A ", "a", None) for m in (0, 1440)]
                  + [dict(event_id="same")] * 2)
    files.write_by_date(feed, str(tmp_path / "orders"))
    back = files.scan_landed(spark, str(tmp_path / "orders"))
    assert back.filter(F.col("event_date") != utc_date("event_time")).count() == 0
    back = back.drop("event_date")
    assert back.schema == feed.schema
    assert back.exceptAll(feed).count() == feed.exceptAll(back).count() == 0


def test_report_repeats_the_panels(spark, sf001):
    zones = [r.zone_id for r in tables.zones(spark, sf001).collect()]
    report = dashboard.dashboard_report(spark, sf001, zones=zones, hours_back=24 * 365).cache()
    keys = ["panel", "item", "sub_item", "measure"]
    assert report.select(*keys).distinct().count() == report.count()
    figures = {tuple(r)[:4]: r.value for r in report.collect()}
    for r in dashboard.fleet_status_by_zone(spark, sf001).collect():
        assert figures["fleet_status_by_zone", r.zone_id, r.courier_status, "couriers"] == r.couriers
    hour = dashboard.orders_per_hour(spark, sf001).select(
        F.date_format("event_hour", "yyyy-MM-dd HH:mm:ss").alias("hour"), "placed_orders").first()
    assert figures["orders_per_hour", hour.hour, "", "placed_orders"] == hour.placed_orders
    assert figures["headline_kpis", "", "", "revenue_eur"] == dashboard.headline_kpis(spark, sf001).first().revenue_eur


def test_use_case_tables_resume_after_new_messages(spark, sf001, tmp_path):
    source = tmp_path / "in"
    all_messages = tables.feed_messages(spark, sf001)
    for part in (0, 1):
        all_messages.filter(F.col("offset") % 2 == part).write.parquet(str(tmp_path / str(part)))
    shutil.copytree(tmp_path / "0", source / "feed_messages.parquet")
    work = str(tmp_path / "work")
    first = streams.broker_to_metrics(spark, str(source), work).count()
    for file in (tmp_path / "1").glob("part-*"):
        shutil.copy(file, source / "feed_messages.parquet" / f"more-{file.name}")
    resumed = streams.broker_to_metrics(spark, str(source), work)
    whole = streams.broker_to_metrics(spark, sf001)
    assert first < whole.count()
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0
