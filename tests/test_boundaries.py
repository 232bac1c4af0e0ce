"""Hand-written boundary cases: thresholds, null rules, empty inputs and feed quirks."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import round_ratio_sql
from courierlens.functions.stats import exact_quantiles
from courierlens.operators import clean, lifecycle, metrics, quality, rollups, windows
from tests.rows import at, orders, pings


def test_round_ratio_is_exact_half_away_from_zero(spark):
    cases = [(1005, 1000, 2, 1.01), (-125, 1000, 2, -0.13), (125, 1000, 2, 0.13),
             (1, 3, 2, 0.33), (2, 3, 2, 0.67), (-2, 3, 1, -0.7), (5, 0, 2, None), (0, 7, 2, 0.0),
             (7, -2, 0, -4.0)]
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    got = df.select(*[F.expr(round_ratio_sql("n", "d", k)).alias(f"r{k}") for k in (0, 1, 2)]) \
        .collect()
    for row, (_, _, k, want) in zip(got, cases):
        assert row[f"r{k}"] == want


def test_drop_flagged_and_dedup_copies(spark):
    df = orders(spark, [
        dict(event_id="evt_a", is_duplicate=False, ingestion_time=at(5)),
        dict(event_id="evt_a", is_duplicate=True, ingestion_time=at(1)),
        dict(event_id="evt_b", is_duplicate=True),
        dict(event_id="evt_b", is_duplicate=True),
        dict(event_id="evt_c", is_duplicate=None),
    ])
    kept = clean.drop_flagged(df).select("event_id", "is_duplicate").collect()
    assert sorted((r.event_id, r.is_duplicate) for r in kept) == [("evt_a", False), ("evt_c", None)]
    one = {r.event_id: r.is_duplicate for r in clean.dedup_events(df).collect()}
    assert one == {"evt_a": False, "evt_b": True, "evt_c": None}


def test_valid_deliveries_bounds(spark):
    durations = [None, -30, 0, 1, 3599, 3600]
    df = orders(spark, [dict(event_type=S.DELIVERED, delivery_duration_seconds=d) for d in durations])
    kept = sorted(r.delivery_duration_seconds for r in clean.valid_deliveries(df).collect())
    assert kept == [1, 3599]


def test_classify_speed_limit(spark):
    df = pings(spark, [dict(speed_kmh=150.0), dict(speed_kmh=150.1)])
    got = [r.speed_class for r in clean.classify_speed(df).orderBy("speed_kmh").collect()]
    assert got == ["Normal", "Anomalous"]


def test_offline_mid_delivery_needs_an_order(spark):
    df = pings(spark, [dict(courier_status=S.OFFLINE, order_id=None),
                       dict(courier_status=S.OFFLINE, order_id=""),
                       dict(courier_status=S.OFFLINE, order_id="ord_9"),
                       dict(courier_status=S.OFFLINE, order_id="  "),
                       dict(courier_status=S.DELIVERING, order_id="ord_8")])
    got = sorted(r.order_id for r in clean.offline_mid_delivery(df).collect())
    assert got == ["  ", "ord_9"]


def test_revenue_window_edges_and_repeated_events(spark):
    rows = [dict(event_type=t, event_time=at(minutes=1)) for t in S.EVENT_TYPES[:6]]
    rows += [dict(order_id="ord_2", event_time=at(seconds=299.999)),
             dict(order_id="ord_3", event_time=at(seconds=300))]
    df = orders(spark, rows)
    w = windows.revenue_windows(df).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.order_count) for r in w] == [(0, 7), (5, 1)]
    assert w[0].total_revenue_eur == 70.0
    placed = windows.revenue_windows(df.filter(F.col("order_id") == "ord_1"),
                                     event_types=[S.PLACED]).collect()
    assert [(r.order_count, r.total_revenue_eur) for r in placed] == [(1, 10.0)]


def test_cancellation_without_placement(spark):
    df = orders(spark, [dict(event_type=S.CANCELLED, event_time=at(minutes=7),
                             cancellation_reason="RESTAURANT_CLOSED")])
    w = windows.cancellation_windows(df).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.cancellation_rate_pct, r.cancelled_restaurant) for r in w] == \
        [(0, 100.0, 1), (5, 100.0, 1)]
    roll = rollups.cancellation_rollup(windows.cancellation_windows(df)).collect()[0]
    assert roll.cancellation_rate_pct == 0.0 and roll.other == 0.0 and roll.band == "green"


def test_delivery_windows_null_prep_and_estimate(spark):
    df = orders(spark, [dict(event_type=S.DELIVERED, delivery_duration_seconds=600),
                        dict(event_type=S.DELIVERED, delivery_duration_seconds=900,
                             customer_rating=4)])
    r = windows.delivery_windows(df).collect()[0]
    assert (r.delivered_orders, r.avg_delivery_min, r.avg_prep_min, r.avg_customer_rating,
            r.late_deliveries) == (2, 12.5, None, 4.0, 0)


def test_fleet_low_battery_threshold(spark):
    df = pings(spark, [dict(battery_pct=14, courier_id="c1"), dict(battery_pct=15, courier_id="c2"),
                       dict(battery_pct=15, courier_id="c2", speed_kmh=21.0)])
    r = windows.fleet_windows(df).collect()[0]
    assert (r.low_battery_pings, r.unique_couriers, r.total_pings, r.avg_battery_pct,
            r.avg_speed_kmh) == (1, 2, 3, 14.7, 20.33)


def test_prep_times_bounds_and_percentiles(spark):
    rows = []
    for i, minutes in enumerate([0, 30, 60]):
        rows += [dict(order_id=f"o{i}", event_type=S.PREPARING, event_time=at(minutes=1)),
                 dict(order_id=f"o{i}", event_type=S.PICKED_UP, event_time=at(minutes=1 + minutes))]
    rows.append(dict(order_id="o9", event_type=S.PREPARING))
    got = [r.prep_min for r in metrics.prep_times(orders(spark, rows)).collect()]
    assert got == [30.0]
    values = spark.createDataFrame([("z", float(v)) for v in (10, 20, 30, 40)], "zone_id string, v double")
    q = exact_quantiles(values, ["zone_id"], "v", {"p50": 0.5, "p90": 0.9}).collect()[0]
    assert q.p50 == pytest.approx(25.0) and q.p90 == pytest.approx(37.0)


def test_exact_quantiles_against_brute_force(spark):
    import random
    rng = random.Random(7)
    data = [(g, float(rng.choice([rng.randint(-50, 400), 5, 5, 5])) + rng.random() * (g == "b"))
            for g in ("a", "b", "c") for _ in range(rng.randint(1, 300))]
    df = spark.createDataFrame(data, "g string, v double")
    qs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, bucket_width=7.0).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for gg, v in data if gg == g)
        for name, q in qs.items():
            pos = q * (len(vals) - 1)
            lo = int(pos)
            hi = min(lo + 1, len(vals) - 1)
            want = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert getattr(got[g], name) == pytest.approx(want), (g, name)


def test_late_arrival_boundary(spark):
    df = orders(spark, [dict(ingestion_time=at(seconds=60)),
                        dict(ingestion_time=at(seconds=60.001))])
    rate = {r.feed: r for r in quality.late_arrival_rate(df, pings(spark, [])).collect()}
    assert rate["orders"].late_pct == 50.0 and rate["pings"].rows == 0


def test_surge_bands_without_idle_couriers(spark):
    rows = []
    for zone, n in (("a", 1), ("b", 2), ("c", 3)):
        rows += [dict(zone_id=zone, order_id=f"{zone}{i}", event_time=at(minutes=10)) for i in range(n)]
    rows.append(dict(zone_id="a", order_id="old", event_time=at(minutes=-40)))
    got = {r.zone_id: (r.recent_orders, r.surge_score, r.status)
           for r in metrics.surge_score(orders(spark, rows), pings(spark, [])).collect()}
    assert got == {"a": (1, 2.0, "Normal"), "b": (2, 4.0, "Warning"), "c": (3, 6.0, "Critical")}


def test_demand_supply_status_from_rounded_ratio(spark):
    waiting = spark.createDataFrame([(at(), "a", 100), (at(), "b", 200), (at(), "c", 201)],
                               "window_start timestamp, zone_id string, orders_waiting long")
    available = spark.createDataFrame([(at(), "a", 100), (at(), "b", 100), (at(), "c", 100)],
                               "window_start timestamp, zone_id string, couriers_available long")
    got = {r.zone_id: (r.demand_supply_ratio, r.status)
           for r in rollups.demand_supply(waiting, available).collect()}
    assert got == {"a": (1.0, "HEALTHY"), "b": (2.0, "STRESSED"), "c": (2.01, "OVERLOADED")}


def test_delivery_spikes(spark):
    baseline = spark.createDataFrame(
        [(at(minutes=5 * i), at(minutes=5 * i + 5), "z", 1, m) for i, m in enumerate([10.0, 15.0, 22.6])],
        "window_start timestamp, window_end timestamp, zone_id string, delivered_count long,"
        " avg_delivery_min double")
    rows = rollups.delivery_spikes(baseline).orderBy("window_start").collect()
    assert [r.is_anomaly for r in rows] == [False, False, True]
    assert [r.pct_change for r in rows] == [0.0, 50.0, 50.7]
    assert rows[0].prev_avg == 0.0
    latest = rollups.latest_change(rollups.delivery_spikes(baseline)).collect()[0]
    assert latest.band == "red"


def test_sessions_split_after_gap(spark):
    df = pings(spark, [dict(event_time=at(seconds=s)) for s in (0, 30, 61)])
    got = sorted(r.pings for r in lifecycle.courier_sessions(df).collect())
    assert got == [1, 2]


def test_empty_feeds_give_one_row(spark):
    o, p = orders(spark, []), pings(spark, [])
    k = metrics.headline_kpis(o, p).collect()
    assert len(k) == 1 and (k[0].orders_placed, k[0].revenue_eur, k[0].avg_delivery_min) == (0, 0.0, None)
    f = metrics.feed_freshness(o, datetime(2026, 3, 4, tzinfo=timezone.utc)).collect()
    assert len(f) == 1 and f[0].status == "No data" and f[0].age_min is None


def test_order_lifecycle_flags(spark):
    rows = [dict(order_id="o1", event_type=S.PLACED, event_time=at(minutes=0)),
            dict(order_id="o1", event_type=S.PREPARING, event_time=at(minutes=2)),
            dict(order_id="o1", event_type=S.ASSIGNED, event_time=at(minutes=1)),
            dict(order_id="o2", event_type=S.PLACED, event_time=at(minutes=0)),
            dict(order_id="o2", event_type=S.CANCELLED, event_time=at(minutes=3))]
    got = {r.order_id: r for r in lifecycle.order_lifecycles(orders(spark, rows)).collect()}
    assert got["o1"].missing_steps == ["confirmed"] and got["o1"].is_illegal
    assert got["o1"].final_state == "IN_FLIGHT"
    assert got["o2"].missing_steps == [] and not got["o2"].is_illegal
    assert got["o2"].final_state == "CANCELLED"


def test_conform_accepts_schema_variants(spark):
    # A made-up event in the variant shape: arrival column named processing_time, delivery
    # times as timestamps, no customer_rating, an extra schema_version column.
    variant = spark.createDataFrame(
        [("evt_1", "ord_1", "rest_1", None, "harbor", S.DELIVERED, at(), at(seconds=5), 900, 199, 2,
          "CASH", "WEB", False, at(minutes=30), at(minutes=31), 300, 1200, None, "2.0")],
        "event_id string, order_id string, restaurant_id string, courier_id string, zone_id string,"
        " event_type string, event_time timestamp, processing_time timestamp,"
        " order_value_cents int, delivery_fee_cents int, item_count int, payment_method string,"
        " platform string, is_duplicate boolean, estimated_delivery_time timestamp,"
        " actual_delivery_time timestamp, prep_duration_seconds int,"
        " delivery_duration_seconds int, cancellation_reason string, schema_version string")
    out = clean.conform_order_events(variant)
    row = out.collect()[0]
    assert out.columns == S.ORDER_COLUMNS + ["event_hour"]
    assert row.ingestion_time.second == 5 and row.customer_rating is None
    assert row.actual_delivery_time.minute == 31
    landed = orders(spark, [dict(estimated_delivery_time=1772409600123)])
    back = clean.conform_order_events(landed).select(
        F.unix_millis("estimated_delivery_time").alias("ms")).collect()[0].ms
    assert back == 1772409600123


def test_conform_pings_maps_legacy_network_types(spark):
    legacy = pings(spark, [dict(network_type=n) for n in ("FIVE_G", "FOUR_G", "THREE_G", "NO_SIGNAL")])
    legacy = legacy.withColumnRenamed("ingestion_time", "processing_time") \
        .withColumn("schema_version", F.lit("1.0.0"))
    out = clean.conform_courier_pings(pings(spark, [dict(network_type="5G")]), legacy)
    got = sorted((r.source, r.network_type) for r in out.collect())
    assert got == [("current", "5G"), ("legacy", "3G"), ("legacy", "4G"), ("legacy", "5G"),
                   ("legacy", "NO_SIGNAL")]
    assert out.filter(F.col("ingestion_time").isNull()).count() == 0


def _brute_force_sessions(rows, gap):
    out = []
    by_courier = {}
    for courier, t, status in rows:
        by_courier.setdefault(courier, []).append((t, status))
    for courier, items in by_courier.items():
        items.sort()
        start, last, n, d = None, None, 0, 0
        for t, status in items:
            if start is not None and t - last > gap:
                out.append((courier, start, last + gap, n, d))
                start, n, d = None, 0, 0
            if start is None:
                start = t
            last, n, d = t, n + 1, d + (status == S.DELIVERING)
        out.append((courier, start, last + gap, n, d))
    return sorted(out)


def test_sessions_match_brute_force_across_buckets(spark):
    import random
    from datetime import timedelta
    rng = random.Random(3)
    rows = []
    for courier in ("c1", "c2", "c3"):
        t = at(seconds=rng.randint(0, 50))
        for _ in range(400):
            t = t + timedelta(seconds=rng.choice([0, 1, 15, 29, 30, 30, 31, 45, 120, 0.5]))
            rows.append((courier, t, rng.choice([S.IDLE, S.DELIVERING])))
    df = pings(spark, [dict(courier_id=c, event_time=t, courier_status=s) for c, t, s in rows])
    for bucket in (61, 300, 3600):
        got = sorted((r.courier_id, r.session_start, r.session_end, r.pings, r.delivering_pings)
                     for r in lifecycle.courier_sessions(df, 30, bucket).collect())
        want = _brute_force_sessions(rows, timedelta(seconds=30))
        want = [(c, s.replace(tzinfo=None), e.replace(tzinfo=None), n, d) for c, s, e, n, d in want]
        assert got == want, bucket


def test_event_id_dedup_keeps_events_whose_copies_are_all_flagged(spark):
    df = orders(spark, [dict(event_id="evt_a", is_duplicate=True, order_id="a"),
                        dict(event_id="evt_a", is_duplicate=True, order_id="a"),
                        dict(event_id="evt_b", is_duplicate=False, order_id="b")])
    by_flag = windows.revenue_windows(df).collect()[0].order_count
    by_id = windows.revenue_windows(df, dedup="event_id").collect()[0].order_count
    assert (by_flag, by_id) == (1, 2)


def test_surge_supply_window(spark):
    o = orders(spark, [dict(zone_id="a", event_time=at(minutes=60))])
    p = pings(spark, [dict(zone_id="a", courier_id="old", event_time=at(minutes=0)),
                      dict(zone_id="a", courier_id="new", event_time=at(minutes=50))])
    every = metrics.surge_score(o, p).collect()[0]
    recent = metrics.surge_score(o, p, supply_minutes=30).collect()[0]
    assert (every.idle_couriers, recent.idle_couriers) == (2, 1)


@pytest.mark.parametrize("layout", ["three", "random", "lattice", "line", "one", "clustered"])
def test_assign_zone_matches_all_distances(spark, layout):
    rng = np.random.default_rng(3)
    at = {"three": [[0, 0], [1, 1], [2, 2]], "random": rng.normal(46, 0.2, (3000, 2)), "one": [[46.5, 7.5]] * 2,
          "lattice": [[i, j] for i in range(20) for j in range(20)], "line": [[46, j] for j in range(50)],
          "clustered": np.vstack([rng.normal(46, 1e-4, (200, 2)), [[0, 0], [90, 180]]])}[layout]
    at = np.array(at, float)
    names = np.array([f"z{i:05d}" for i in rng.permutation(len(at))])
    spots = np.vstack([at[:100], at[:100] + 0.5, rng.uniform(at.min(axis=0) - 1, at.max(axis=0) + 1, (400, 2)),
                       [[0, 0], [-90, 180], [90, -180], [0.9, 1.2]]])
    zones = spark.createDataFrame([(str(n), *map(float, c)) for n, c in zip(names, at)], "zone_id string, lat double, lon double")
    p = pings(spark, [dict(event_id=f"loc_{i}", latitude=float(x), longitude=float(y), zone_id="z00000") for i, (x, y) in enumerate(spots)])
    got = {r.event_id: (r.derived_zone_id, r.matches) for r in lifecycle.assign_zone(p, zones).collect()}
    by_name = np.argsort(names)
    for i, spot in enumerate(spots):
        away = spot - at[by_name]
        nearest = str(names[by_name][np.argmin(away[:, 0] * away[:, 0] + away[:, 1] * away[:, 1])])
        assert got[f"loc_{i}"] == (nearest, nearest == "z00000")


def test_assign_zone_without_zones_or_place(spark):
    zones = spark.createDataFrame([("a", 0.0, 0.0), ("b", None, 1.0)], "zone_id string, lat double, lon double")
    p = pings(spark, [dict()]).withColumn("latitude", F.lit(None).cast("double"))
    assert [r.derived_zone_id for r in lifecycle.assign_zone(p, zones).collect()] == [None]
    assert [r.derived_zone_id for r in lifecycle.assign_zone(pings(spark, [dict()]), zones.limit(0)).collect()] == [None]


def test_pivot_takes_its_columns_from_the_events(spark):
    df = spark.createDataFrame([("z", f"v{i}", 1.0) for i in range(3)], "zone_id string, k string, m double")
    assert rollups.pivot_measure(df, "zone_id", "k", "m", known=["a"]).columns == ["zone_id", "a", "v0", "v1", "v2"]
    assert rollups.pivot_measure(df, "zone_id", "k", "m", rows=df.where("k <> 'v1'")).columns == ["zone_id", "v0", "v2"]


def test_delay_distribution_has_a_row_for_an_empty_feed(spark):
    p = pings(spark, [dict()])
    for exact in (True, False):
        got = {r.feed: (r.rows, r.p50_s is None) for r in quality.delay_distribution(orders(spark, []), p, exact).collect()}
        assert got == {"orders": (0, True), "pings": (1, False)}


def test_zone_alerts_by_hand(spark):
    prep = spark.createDataFrame([("b", 5.0, 9.0), ("a", 1.0, 5.0), ("c", 3.0, 4.0)], "zone_id string, p50 double, p90 double")
    rates = spark.createDataFrame([("a", 10.0), ("b", 9.0)], "zone_id string, cancel_pct double")
    surges = spark.createDataFrame([("a", 2.5)], "zone_id string, surge_score double")
    got = [tuple(r) for r in metrics.zone_alerts(prep, rates, surges).collect()]
    assert got == [("prep_gap", "a", 4.0, False), ("cancel_pct", "a", 10.0, False), ("surge_score", "a", 2.5, True)]
    assert metrics.zone_alerts(prep, rates.limit(0), surges.limit(0)).count() == 1


def test_dedup_laws_on_odd_rows(spark):
    from courierlens.sources import tables
    from tests.conftest import odd_root
    o = tables.order_events(spark, odd_root())
    d = clean.dedup_events(o)
    assert d.count() == o.select("event_id").distinct().count()
    assert d.exceptAll(o).count() == 0
    flagged_only = (o.groupBy("event_id").agg(F.min(F.coalesce("is_duplicate", F.lit(False)).cast("int"))
                                              .alias("all_flagged")).filter("all_flagged = 1").count())
    assert d.filter("is_duplicate").count() == flagged_only


def test_cluster_conf_sizes_partitions():
    from courierlens.session import cluster_conf
    big = cluster_conf(100 << 40, 8000)
    assert big["spark.sql.shuffle.partitions"] == str(409_600)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
    small = cluster_conf(1 << 20, 8, large_state=False)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert "spark.sql.streaming.stateStore.providerClass" not in small
