"""Hand-made cases for waiting orders, late deliveries, dispatching, demand and feed promises (all values made up)."""

import re

import pytest

from courierlens import schemas as S
from courierlens.operators.dispatch import _nearest, courier_places, dispatch_review
from courierlens.operators.forecast import demand_forecast
from courierlens.operators.review import handoff_check, late_delivery_causes, order_backlog
from tests.rows import at, orders, pings


def test_backlog_counts_each_waiting_order_in_each_window(spark):
    steps = [("a", S.PLACED, 1), ("a", S.PLACED, 1), ("a", S.ASSIGNED, 3), ("b", S.PLACED, 3), ("b", S.CANCELLED, 5),
             ("lost", S.PLACED, 4), ("never placed", S.ASSIGNED, 1), ("backwards", S.PLACED, 9), ("backwards", S.ASSIGNED, 8),
             ("z", S.CONFIRMED, 1002)]
    got = {r.window_start: r for r in order_backlog(orders(spark, [
        dict(order_id=o, event_type=t, event_time=at(minutes=m)) for o, t, m in steps])).collect()}
    first, *rest = [got[k] for k in sorted(got)]
    assert len(got) == 201
    assert (first.avg_waiting, first.peak_waiting, first.longest_wait_min) == (1.0, 2, 2.0)
    assert [(r.avg_waiting, r.peak_waiting, r.longest_wait_min) for r in rest] == [
        *((1.0, 1, 5.0 * k + 1) for k in range(1, 200)), (pytest.approx(0.4), 1, 998.0)]


def test_cause_is_the_step_that_took_longest_against_the_zone(spark):
    late = spark.createDataFrame([("o1", 11.0), ("o1", 12.0), ("tie", 15.0), ("bare", 20.0)], "order_id string, breach_min double")
    names = ["placed", "confirmed", "preparing", "assigned", "picked_up", "delivered"]
    times = {"o1": [0, 1, 8, None, 20, 49], "tie": [0, 4, 12, 20, 30, 50], "bare": [None, 5, None, 6, None, 40]}
    lives = spark.createDataFrame([(o, "z", *(None if m is None else at(minutes=m) for m in t)) for o, t in times.items()],
                                  "order_id string, zone_id string, " + ", ".join(f"{n}_at timestamp" for n in names))
    funnel = spark.createDataFrame([("z", n, m) for n, m in zip(names, [None, 1.0, 5.0, 5.0, 10.0, 20.0])],
                                   "zone_id string, step string, p50_min double")
    got = {r.order_id: (r.zone_id, r.breach_min, r.cause, r.excess_min) for r in late_delivery_causes(late, lives, funnel).collect()}
    assert got == {"o1": ("z", 12.0, "delivered", 9.0), "tie": ("z", 15.0, "confirmed", 3.0), "bare": ("z", 20.0, None, None)}


def test_nearest_idle_courier_within_half_a_minute(spark):
    kitchens = spark.createDataFrame([("near", 47.0, 7.0), ("pole", 89.0, 0.0)], "restaurant_id string, lat double, lon double")
    ask = dict(event_type=S.ASSIGNED, courier_id="own", event_time=at(60), restaurant_id="near")
    events = orders(spark, [dict(ask, event_id="e1"), dict(ask, event_id="e1", is_duplicate=True), dict(ask, event_id="e2", event_time=at(95)),
                            dict(ask, event_id="e3", restaurant_id="pole"), dict(ask, event_id="e4", restaurant_id="closed"),
                            dict(ask, event_id="e5", courier_id=None)])
    feed = pings(spark, [
        dict(courier_id="own", event_time=at(30), latitude=47.01, longitude=7.0),
        dict(courier_id="own", event_time=at(61), latitude=47.5, longitude=7.0),
        dict(courier_id="old", event_time=at(29.999), latitude=47.0, longitude=7.0),
        dict(courier_id="left", event_time=at(50), latitude=47.0, longitude=7.0),
        dict(courier_id="left", event_time=at(60), latitude=47.0, longitude=7.0, courier_status=S.OFFLINE),
        dict(courier_id="fault", event_time=at(50), latitude=0.0, longitude=0.0),
        dict(courier_id="b", event_time=at(55), latitude=47.0, longitude=10.0),
        dict(courier_id="a", event_time=at(55), latitude=47.0, longitude=4.0),
        dict(courier_id="close", event_time=at(70), latitude=47.001, longitude=7.0)])
    got = {r.event_id: r for r in dispatch_review(events, kitchens, feed).collect()}
    assert sorted(got) == ["e1", "e2", "e3", "e4"]
    assert got["e1"].courier_km == pytest.approx(1.11) and got["e1"].nearest_courier_id == "a"
    assert got["e2"].courier_km is None and got["e2"].nearest_km == pytest.approx(0.111)
    assert got["e3"].nearest_courier_id == "a"
    assert (got["e4"].courier_km, got["e4"].nearest_courier_id, got["e4"].nearest_km) == (None, None, None)


def test_place_is_the_last_ping_of_its_moment(spark):
    one = dict(courier_id="c", event_time=at(29))
    feed = pings(spark, [dict(one, event_id="b", latitude=2.0), dict(one, event_id="b", latitude=2.0), dict(one, event_id="a", latitude=1.0),
                         dict(one, event_id="c", latitude=3.0, is_duplicate=True), dict(one, event_id="d", event_time=at(31), latitude=4.0)])
    got = courier_places(feed).orderBy("since").collect()
    assert [(r.lat, r.until - r.since) for r in got] == [(2.0, 1_999_999), (4.0, 30_000_000)]


def test_pairs_of_assignments_and_couriers_are_neither_sorted_nor_broadcast(spark, tmp_path):
    asked, idle = f"{tmp_path}/asked", f"{tmp_path}/idle"
    spark.sql("select 'e' event_id, 'own' courier_id, 5L at, array(0L, -1L) slots, 47D r_lat, 7D r_lon, 0.682D r_cos").write.parquet(asked)
    spark.sql("select 'c' courier_id, 0L slot, 0L since, 9L until, 47D lat, 7D lon").write.parquet(idle)
    for radius in (2.0, None):
        best = _nearest(spark.read.parquet(asked), spark.read.parquet(idle), radius)
        plan = best._jdf.queryExecution().executedPlan().toString()
        assert re.search(r" HashAggregate\(keys=\[event_id#\d+\], functions=\[partial_min\(", plan)
        assert len(re.findall(r"SortMergeJoin \[slot#", plan)) == 2
        assert [tuple(r) for r in best.collect()] == [("e", 0.0, "c")]


def test_forecast_learns_from_earlier_days_only(spark):
    zones = spark.createDataFrame([("old_town",), ("quiet",)], "zone_id string")
    def day(d, hour, n, zone="old_town"):
        return [dict(order_id=f"{d}-{hour}-{i}-{zone}", zone_id=zone, event_time=at(minutes=1440 * d + 60 * hour + i)) for i in range(n)]
    past = [*day(0, 12, 30), *day(1, 12, 34), *day(1, 3, 9, "elsewhere")]
    some, other = (demand_forecast(orders(spark, past + today), zones).orderBy("zone_id", "hour_start").collect()
                   for today in (day(2, 20, 5) + day(2, 20, 5), day(2, 1, 50)))
    assert len(some) == 48 and [r.forecast_orders for r in some] == [r.forecast_orders for r in other]
    assert [r.actual_orders for r in some] == [0] * 20 + [5] + [0] * 27
    assert sum(r.forecast_orders for r in some[:24]) == pytest.approx(32, abs=0.5)
    assert max(range(24), key=lambda h: some[h].forecast_orders) == 12 and {r.forecast_orders for r in some[24:]} == {0}
    assert {r.forecast_orders for r in demand_forecast(orders(spark, day(0, 1, 3)), zones).collect()} == {None}
    assert demand_forecast(orders(spark, []), zones).isEmpty()


def test_broken_promises_by_column(spark):
    bad = orders(spark, [dict(courier_id="c"), dict(event_type=S.ASSIGNED, event_time=at(9)), dict(event_type=None, platform="FAX"),
                         dict(event_type=S.CANCELLED, customer_rating=6, cancellation_reason="")])
    feed = pings(spark, [dict(order_id="", courier_status=S.IDLE), dict(battery_pct=5, speed_kmh=200.0, heading_degrees=360.0),
                         dict(battery_pct=4, speed_kmh=None, heading_degrees=-0.1, event_time=at(5))])
    got = {(r.feed, r.column_name): r.violations for r in handoff_check(bad, feed).collect()}
    assert len(got) == 16
    assert {k for k, n in got.items() if n} == {
        ("orders", c) for c in ("courier_id", "prep_duration_seconds", "event_type", "platform", "customer_rating")} | {
        ("pings", c) for c in ("order_id", "battery_pct", "speed_kmh", "heading_degrees")}
    assert handoff_check(orders(spark, []), pings(spark, [])).where("violations = 0 and latest_at is null").count() == 16
