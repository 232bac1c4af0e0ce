"""Per-order and per-courier views: lifecycles, assignments, sessions, joins and scorecards.

Per-order results are grouped aggregates (``min``/``max`` of conditional values), never window
functions over an order's rows, so an order or courier with very many events is pre-aggregated
in every task. Dimension joins are plain equi-joins: Spark broadcasts a dimension when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join,
with adaptive skew splitting, when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import non_empty, one_if_zero_sql, utc_date
from courierlens.functions.nearest import with_nearest
from courierlens.functions.stats import exact_quantiles
from courierlens.operators.clean import drop_flagged
from courierlens.operators.metrics import prep_times

# Lifecycle steps in order: (short name used in column names and missing_steps, event type).
LIFECYCLE_STEPS = [
    ("placed", S.PLACED),
    ("confirmed", S.CONFIRMED),
    ("preparing", S.PREPARING),
    ("assigned", S.ASSIGNED),
    ("picked_up", S.PICKED_UP),
    ("delivered", S.DELIVERED),
]


def assignment_intervals(orders: DataFrame, tail_seconds: int = TH.BUSY_TAIL_SECONDS) -> DataFrame:
    """Per assigned order: the courier and the span it keeps the courier busy.

    ``assigned_at`` is the latest assignment with a courier (ties: smaller courier_id);
    ``busy_until`` is ``tail_seconds`` after the latest delivery, else the latest cancellation,
    else the assignment itself. Out-of-order steps can make it precede ``assigned_at``.
    """
    et, t = F.col("event_type"), F.col("event_time")
    assigned = (et == S.ASSIGNED) & F.col("courier_id").isNotNull()
    latest_first = F.struct((-F.unix_micros(t)).alias("k"), F.col("courier_id"), t.alias("t"))
    agg = drop_flagged(orders).groupBy("order_id").agg(
        F.min(F.when(assigned, latest_first)).alias("_a"),
        F.max(F.when(et == S.DELIVERED, t)).alias("_d"),
        F.max(F.when(et == S.CANCELLED, t)).alias("_c"))
    tail = F.expr(f"INTERVAL {int(tail_seconds)} SECONDS")
    return agg.filter(F.col("_a").isNotNull()).select(
        "order_id", F.col("_a.courier_id").alias("courier_id"), F.col("_a.t").alias("assigned_at"),
        (F.coalesce("_d", "_c", "_a.t") + tail).alias("busy_until"))


def order_lifecycles(orders: DataFrame) -> DataFrame:
    """One row per order: earliest time of each step, skipped steps, final state, illegal flag.

    ``missing_steps`` lists absent steps that come before the latest present step. An order is
    illegal when a present step is earlier than an earlier step, when it is both delivered and
    cancelled, or when any step time is after the cancellation.
    """
    et, t = F.col("event_type"), F.col("event_time")
    agg = drop_flagged(orders).groupBy("order_id").agg(
        F.min(F.struct(t.alias("t"), F.col("zone_id"))).alias("_first"),
        *[F.min(F.when(et == etype, t)).alias(f"{name}_at") for name, etype in LIFECYCLE_STEPS],
        F.min(F.when(et == S.CANCELLED, t)).alias("cancelled_at"))
    at = [F.col(f"{name}_at") for name, _ in LIFECYCLE_STEPS]
    last_present = F.coalesce(*[F.when(c.isNotNull(), F.lit(i))
                                for i, c in reversed(list(enumerate(at)))])
    missing = F.array_compact(F.array(*[
        F.when(c.isNull() & (last_present > i), F.lit(name))
        for i, ((name, _), c) in enumerate(zip(LIFECYCLE_STEPS, at))]))
    out_of_order = F.lit(False)
    for j in range(1, len(at)):
        earlier = at[0] if j == 1 else F.greatest(*at[:j])
        out_of_order = out_of_order | F.coalesce(at[j] < earlier, F.lit(False))
    cancelled = F.col("cancelled_at")
    both = F.col("delivered_at").isNotNull() & cancelled.isNotNull()
    after_cancel = F.coalesce(F.greatest(*at) > cancelled, F.lit(False))
    final = (F.when(cancelled.isNotNull(), F.lit("CANCELLED"))
             .when(F.col("delivered_at").isNotNull(), F.lit("DELIVERED")).otherwise(F.lit("IN_FLIGHT")))
    return agg.select(
        "order_id", F.col("_first.zone_id").alias("zone_id"),
        *[f"{name}_at" for name, _ in LIFECYCLE_STEPS], "cancelled_at",
        missing.alias("missing_steps"), final.alias("final_state"),
        (out_of_order | both | after_cancel).alias("is_illegal"))


def lifecycle_funnel(lifecycles: DataFrame) -> DataFrame:
    """Per zone and lifecycle step: orders that reached it, were cancelled at it, and its median minutes.

    ``lifecycles`` are the rows of :func:`order_lifecycles`. An order reached a step if it has a time for
    that step or a later one, so skipped steps count. ``cancelled`` counts cancelled orders whose last
    reached step it is. ``p50_min`` is the exact median time since the previous step, over orders with
    both times; it is null where there are none.
    """
    names = [name for name, _ in LIFECYCLE_STEPS]
    last = F.coalesce(*[F.when(F.col(f"{name}_at").isNotNull(), i) for i, name in reversed(list(enumerate(names)))])
    cancelled = F.col("final_state") == "CANCELLED"
    counts = lifecycles.withColumn("_last", last).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.array(*[F.struct(F.lit(name).alias("step"), F.count_if(F.col("_last") >= i).alias("reached"),
                           F.count_if(cancelled & (F.col("_last") == i)).alias("cancelled"))
                  for i, name in enumerate(names)]).alias("_steps"))
    spans = F.array(*[
        F.struct(F.lit(name).alias("step"),
                 ((F.unix_micros(f"{name}_at") - F.unix_micros(f"{before}_at")) / 60e6).alias("minutes"))
        for before, name in zip(names, names[1:])])
    medians = exact_quantiles(lifecycles.select("zone_id", F.inline(spans)), ["zone_id", "step"], "minutes",
                              {"p50_min": 0.5}).drop("_n", "_max")
    steps = counts.select("zone_id", "_orders", F.inline("_steps"))
    return steps.join(medians, ["zone_id", "step"], "left").select(
        "zone_id", "step", "reached", (100.0 * F.col("reached") / F.col("_orders")).alias("reached_pct"),
        "cancelled", "p50_min")


def _assignments(orders: DataFrame) -> DataFrame:
    return (drop_flagged(orders)
            .filter((F.col("event_type") == S.ASSIGNED) & F.col("courier_id").isNotNull())
            .select("order_id", "courier_id", "zone_id", F.col("event_time").alias("assigned_at")))


def _ping_side(pings: DataFrame) -> DataFrame:
    return drop_flagged(pings).select(
        "order_id", "courier_id", F.col("event_id").alias("ping_event_id"),
        F.col("event_time").alias("ping_time"), "courier_status", "latitude", "longitude")


def join_order_pings(orders: DataFrame, pings: DataFrame, within: str = "1 hour",
                     watermark: str = "15 minutes") -> DataFrame:
    """Each courier assignment with that courier's pings for that order within ``within`` after
    the assignment (bounds inclusive). An equi-join on (order_id, courier_id) with a time-range
    condition; repeated assignment rows multiply the pairs.

    On streams both sides get a ``watermark`` on their event time; with the time-range condition
    Spark can then drop join state once no future row can match.
    """
    a, p = _assignments(orders), _ping_side(pings)
    if a.isStreaming:
        a = a.withWatermark("assigned_at", watermark)
    if p.isStreaming:
        p = p.withWatermark("ping_time", watermark)
    a, p = a.alias("a"), p.alias("p")
    cond = [
        F.col("a.order_id") == F.col("p.order_id"),
        F.col("a.courier_id") == F.col("p.courier_id"),
        F.col("p.ping_time") >= F.col("a.assigned_at"),
        F.col("p.ping_time") <= F.col("a.assigned_at") + F.expr(f"INTERVAL {within}"),
    ]
    return a.join(p, cond).select(
        "a.order_id", "a.courier_id", "a.zone_id", "a.assigned_at", "p.ping_event_id",
        "p.ping_time", "p.courier_status", "p.latitude", "p.longitude")


def enrich_order_events(orders: DataFrame, restaurants: DataFrame, couriers: DataFrame,
                        zones: DataFrame) -> DataFrame:
    """Order events with restaurant, courier and zone attributes; unmatched keys give nulls."""
    o = drop_flagged(orders).select("event_id", "order_id", "restaurant_id", "courier_id",
                                    "zone_id", "event_type", "event_time", "order_value_cents")
    r = restaurants.select("restaurant_id", F.col("name").alias("restaurant_name"),
                           F.col("lat").alias("restaurant_lat"), F.col("lon").alias("restaurant_lon"))
    c = couriers.select("courier_id", F.col("vehicle_type").alias("courier_vehicle_type"),
                        F.col("zone_id").alias("courier_home_zone_id"))
    z = zones.select("zone_id", F.col("lat").alias("zone_lat"), F.col("lon").alias("zone_lon"))
    joined = o.join(r, "restaurant_id", "left").join(c, "courier_id", "left").join(z, "zone_id", "left")
    return joined.select("event_id", "order_id", "restaurant_id", "courier_id", "zone_id",
                         "event_type", "event_time", "order_value_cents", "restaurant_name",
                         "restaurant_lat", "restaurant_lon", "courier_vehicle_type",
                         "courier_home_zone_id", "zone_lat", "zone_lon")


def enrich_pings(pings: DataFrame, couriers: DataFrame, zones: DataFrame) -> DataFrame:
    """Every ping (repeats included) with its courier's home zone and vehicle and the reported
    zone's centre; unmatched keys give nulls. On a stream this is a stream-static join."""
    p = pings.select("event_id", "courier_id", "zone_id", "event_time", "courier_status",
                     "latitude", "longitude")
    c = couriers.select("courier_id", F.col("zone_id").alias("home_zone_id"),
                        F.col("vehicle_type").alias("home_vehicle_type"))
    z = zones.select("zone_id", F.col("lat").alias("zone_lat"), F.col("lon").alias("zone_lon"))
    joined = p.join(c, "courier_id", "left").join(z, "zone_id", "left")
    return joined.select("event_id", "courier_id", "zone_id", "event_time", "courier_status",
                         "latitude", "longitude", "home_zone_id", "home_vehicle_type",
                         "zone_lat", "zone_lon")


def assign_zone(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Each unflagged ping's nearest zone centre beside its reported zone.

    Squared degree distance; ties go to the smaller zone_id. Any number of zones: a ping looks up its cell
    of a grid and compares only the centres that can be nearest there, usually one.
    """
    centres = [tuple(r) for r in zones.select("zone_id", "lat", "lon").dropna().collect()]
    rows = drop_flagged(pings).select("event_id", "courier_id", "event_time", F.col("zone_id").alias("reported_zone_id"),
                                      "latitude", "longitude")
    return (with_nearest(rows, centres, "latitude", "longitude", "derived_zone_id").drop("latitude", "longitude")
            .withColumn("matches", F.col("reported_zone_id") == F.col("derived_zone_id")))


def courier_sessions(pings: DataFrame, gap_seconds: int = TH.SESSION_GAP_SECONDS, bucket_seconds: int = 3600,
                     watermark: str | None = "5 minutes") -> DataFrame:
    """Per courier, activity sessions that break where the gap between pings exceeds
    ``gap_seconds`` (a gap of exactly that length stays in the session). ``session_end`` is the
    last ping plus the gap.

    In batch, sessions are first built per (courier, time bucket of ``bucket_seconds``), so one
    courier account with a huge number of pings is spread over as many tasks as it has active
    buckets. Only a bucket's first and last session can touch a neighbouring bucket; those edge
    sessions (at most two per courier and bucket, a number bounded by the time span rather than
    the data) are merged again across buckets. On a stream, a plain session window with a
    watermark is used, and append mode emits a session once the watermark passes its end.
    """
    df = drop_flagged(pings)
    gap = f"{int(gap_seconds)} seconds"
    delivering = F.count_if(F.col("courier_status") == S.DELIVERING)
    if df.isStreaming:
        if watermark:
            df = df.withWatermark("event_time", watermark)
        agg = df.groupBy("courier_id", F.session_window("event_time", gap).alias("_s")).agg(
            F.count(F.lit(1)).alias("pings"), delivering.alias("delivering_pings"))
        return agg.select("courier_id", F.col("_s.start").alias("session_start"),
                          F.col("_s.end").alias("session_end"), "pings", "delivering_pings")
    if bucket_seconds <= 2 * gap_seconds:
        raise ValueError("bucket_seconds must exceed twice the gap")
    bucket_us, gap_us = int(bucket_seconds) * 1_000_000, int(gap_seconds) * 1_000_000
    # Phase one: sessions inside each (courier, bucket), numbered by a running count of gaps.
    in_bucket = Window.partitionBy("courier_id", "_b").orderBy("event_time")
    prev = F.lag("event_time").over(in_bucket)
    starts = F.when(prev.isNull() | (F.unix_micros("event_time") - F.unix_micros(prev)
                                     > F.lit(gap_us)), 1).otherwise(0)
    numbered = (df.withColumn("_b", F.expr(f"unix_micros(event_time) div {bucket_us}"))
                .withColumn("_start", starts)
                .withColumn("_sid", F.sum("_start").over(
                    in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    local = numbered.groupBy("courier_id", "_b", "_sid").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("pings"), delivering.alias("delivering_pings"))
    bucket_start = F.col("_b") * F.lit(bucket_us)
    edge = ((F.unix_micros("_first") - bucket_start <= F.lit(gap_us))
            | (bucket_start + F.lit(bucket_us) - F.unix_micros("_last") <= F.lit(gap_us)))
    # Phase two, one pass: every local session becomes a span [first, last + gap). Interior
    # sessions keep their own (bucket, number) key and pass through alone; edge sessions share a
    # null key per courier, so touching spans across bucket boundaries merge.
    span = F.expr(f"make_interval(0, 0, 0, 0, 0, 0,"
                  f" CAST((unix_micros(_last) - unix_micros(_first) + {gap_us}) AS DECIMAL(18, 0))"
                  f" / 1000000)")
    merged = (local.withColumn("_edge", edge)
              .groupBy("courier_id", F.when(~F.col("_edge"), F.col("_b")).alias("_kb"),
                       F.when(~F.col("_edge"), F.col("_sid")).alias("_ks"),
                       F.session_window("_first", span).alias("_m"))
              .agg(F.sum("pings").alias("pings"), F.sum("delivering_pings").alias("delivering_pings")))
    return merged.select("courier_id", F.col("_m.start").alias("session_start"),
                         F.col("_m.end").alias("session_end"), "pings", "delivering_pings")


def restaurant_performance(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Per restaurant (including those without events): distinct placed, cancelled and
    closed-cancelled orders and the exact median prep minutes of its orders."""
    et = F.col("event_type")
    closed = (et == S.CANCELLED) & (F.col("cancellation_reason") == "RESTAURANT_CLOSED")
    # Distinct orders per flag, as one two-level aggregation: per (restaurant, order) first, so a
    # busy restaurant is spread over its orders, then per restaurant.
    per_order = drop_flagged(orders).filter(F.col("order_id").isNotNull()).groupBy(
        "restaurant_id", "order_id").agg(
        F.max((et == S.PLACED).cast("int")).alias("_placed"),
        F.max((et == S.CANCELLED).cast("int")).alias("_cancelled"),
        F.max(closed.cast("int")).alias("_closed"))
    counts = per_order.groupBy("restaurant_id").agg(
        F.sum("_placed").alias("placed_orders"), F.sum("_cancelled").alias("cancelled_orders"),
        F.sum(F.coalesce("_closed", F.lit(0))).alias("closed_cancellations"))
    medians = exact_quantiles(prep_times(orders, with_restaurant=True), ["restaurant_id"],
                              "prep_min", {"p50_prep_min": 0.5}).drop("_n", "_max")
    joined = (restaurants.select("restaurant_id", "name", "zone_id")
              .join(counts, "restaurant_id", "left").join(medians, "restaurant_id", "left"))
    return joined.select(
        "restaurant_id", "name", "zone_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("placed_orders", "cancelled_orders", "closed_cancellations")],
        "p50_prep_min")


def courier_daily_activity(current: DataFrame, legacy: DataFrame | None = None,
                           low_battery_pct: int = TH.LOW_BATTERY_PCT) -> DataFrame:
    """Per courier and UTC day over current and old-schema pings: pings, distinct orders carried,
    offline pings, low-battery pings and top speed (anomalies included)."""
    cols = ["courier_id", "order_id", "event_time", "courier_status", "battery_pct", "speed_kmh"]
    both = drop_flagged(current).select(*cols)
    if legacy is not None:
        both = both.unionByName(drop_flagged(legacy).select(*cols))
    # Two levels: per (courier, day, order) first, so a busy courier account is spread over its
    # orders and the distinct count needs no row expansion; then per (courier, day).
    carried = F.when(non_empty("order_id"), F.col("order_id"))
    per_order = both.groupBy("courier_id", utc_date("event_time").alias("activity_date"),
                             carried.alias("_order")).agg(
        F.count(F.lit(1)).alias("_pings"),
        F.count_if(F.col("courier_status") == S.OFFLINE).alias("_offline"),
        F.count_if(F.col("battery_pct") < low_battery_pct).alias("_low"),
        F.max("speed_kmh").alias("_max"))
    return per_order.groupBy("courier_id", "activity_date").agg(
        F.sum("_pings").alias("pings"),
        F.count("_order").alias("orders_carried"),
        F.sum("_offline").alias("offline_pings"),
        F.sum("_low").alias("low_battery_pings"),
        F.max("_max").alias("max_speed_kmh"))


def zone_scorecard(zones: DataFrame, orders: DataFrame, pings: DataFrame,
                   grace_millis: int = TH.SLA_GRACE_MILLIS) -> DataFrame:
    """One row per zone: placed orders, cancellation percent, valid deliveries and their mean
    minutes, SLA breaches and distinct idle couriers. Zones without events get zero counts."""
    et, d = F.col("event_type"), F.col("delivery_duration_seconds")
    valid = (et == S.DELIVERED) & (d > 0) & (d < TH.MAX_DELIVERY_SECONDS)
    breach = (et == S.DELIVERED) & (F.col("actual_delivery_time")
                                    > F.col("estimated_delivery_time") + F.lit(grace_millis))
    o = drop_flagged(orders).groupBy("zone_id").agg(
        F.count_if(et == S.PLACED).alias("_placed"),
        F.count_if(et == S.CANCELLED).alias("_cancelled"),
        F.count_if(valid).alias("_deliveries"),
        F.sum(F.when(valid, d)).alias("_dsum"),
        F.count_if(breach).alias("_sla"))
    idle = (drop_flagged(pings).filter(F.col("courier_status") == S.IDLE)
            .groupBy("zone_id").agg(F.count_distinct("courier_id").alias("_idle")))
    joined = zones.select("zone_id").join(o, "zone_id", "left").join(idle, "zone_id", "left")
    placed = F.coalesce("_placed", F.lit(0)).cast("long")
    deliveries = F.coalesce("_deliveries", F.lit(0)).cast("long")
    return joined.select(
        "zone_id", placed.alias("placed_orders"),
        (F.lit(100.0) * F.coalesce("_cancelled", F.lit(0))
         / F.expr(one_if_zero_sql("_placed"))).alias("cancel_pct"),
        deliveries.alias("deliveries"),
        (F.col("_dsum") / (F.lit(60.0) * F.nullif(F.col("_deliveries"), F.lit(0))))
        .alias("avg_delivery_min"),
        F.coalesce("_sla", F.lit(0)).cast("long").alias("sla_breaches"),
        F.coalesce("_idle", F.lit(0)).cast("long").alias("idle_couriers"))
