"""What couriers did with their orders: workload, GPS tracks and a check that both feeds fit together.

A shared courier account can hold a large part of all orders and pings. Its rows are therefore split
by hour or by order, and one task never has to hold all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import non_empty
from courierlens.operators.clean import drop_flagged

# Kilometres in one degree of latitude, as the operations dashboard counts them.
KM_PER_DEGREE = 111.0


def courier_workload(intervals: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per courier: orders, minutes with at least one order, and the most orders at once.

    ``intervals`` are the rows of :func:`courierlens.operators.lifecycle.assignment_intervals`; each
    counts from ``assigned_at`` up to, but not including, ``busy_until``. ``peak_at`` is the earliest
    instant with the most orders. An interval that ends before it begins counts in ``orders`` only.

    Every interval adds one order at its start and takes one away at its end, so a running sum gives
    the load. The sum runs per courier and time bucket, from the load with which the bucket begins.
    """
    start, end = F.unix_micros("assigned_at"), F.unix_micros("busy_until")
    step = F.when(end > start, 1).otherwise(0)
    changes = F.array(F.struct(start.alias("t"), step.alias("change"), F.lit(1).alias("orders")),
                      F.struct(end.alias("t"), (-step).alias("change"), F.lit(0).alias("orders")))
    points = (intervals.select("courier_id", F.inline(changes)).groupBy("courier_id", "t")
              .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
              .withColumn("bucket", F.expr(f"t div {int(bucket_seconds) * 1_000_000}")))
    earlier = Window.partitionBy("courier_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (points.groupBy("courier_id", "bucket").agg(F.sum("change").alias("change"))
               .select("courier_id", "bucket", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy("courier_id", "bucket").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    loads = (points.join(buckets, ["courier_id", "bucket"])
             .withColumn("load", F.col("carried") + F.sum("change").over(so_far)))
    before, moment = F.col("load") - F.col("change"), F.col("t").cast("decimal(20,0)")
    # A busy spell ends where the load falls to zero and begins where it leaves zero.
    busy = (F.when((before > 0) & (F.col("load") == 0), moment)
            .when((before == 0) & (F.col("load") > 0), -moment).otherwise(F.lit(0)))
    peak = F.max(F.struct("load", (-F.col("t")).alias("minus_t")))
    totals = loads.groupBy("courier_id").agg(F.sum("orders").alias("orders"), F.sum(busy).alias("busy"),
                                             peak.alias("peak"))
    return totals.select(
        "courier_id", "orders", (F.col("busy").cast("double") / 60e6).alias("busy_min"),
        F.col("peak.load").alias("peak_orders"),
        F.when(F.col("peak.load") > 0, F.timestamp_micros(-F.col("peak.minus_t"))).alias("peak_at"))


def delivery_trips(intervals: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per assigned order: its courier's pings for it, the longest signal gap and the distance.

    ``intervals`` are the rows of :func:`courierlens.operators.lifecycle.assignment_intervals`. A ping
    belongs to the track if it names the order, comes from its courier and lies between ``assigned_at``
    and ``busy_until``, both included. Identical pings count once. Positions at exactly (0, 0) are GPS
    faults: they count as pings, but not as places. An order without pings has ``pings`` 0, a null gap
    and distance 0.

    Each interval is put before the pings of its order and courier, so that one sort serves for finding
    the track, its repeated pings and its steps.
    """
    columns = ["order_id", "courier_id", "event_id", "event_time", "latitude", "longitude", "is_duplicate"]
    pings = (drop_flagged(current).select(*columns).unionByName(drop_flagged(legacy).select(*columns))
             .filter(non_empty("order_id")).dropna(subset=["courier_id", "event_time"]))
    spans = intervals.select("order_id", "courier_id", F.struct("assigned_at", "busy_until").alias("span"))
    ping = columns[2:]
    in_order = Window.partitionBy("order_id", "courier_id").orderBy("event_time", *[c for c in ping if c != "event_time"])
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only intervals have no event time.
    track = (spans.unionByName(pings, allowMissingColumns=True)
             .withColumn("span", F.last("span", ignorenulls=True).over(so_far))
             .withColumn("before", F.lag(F.struct(*ping)).over(in_order))
             .where(F.col("event_time").isNull() | F.col("event_time").between(F.col("span.assigned_at"), F.col("span.busy_until"))
                    & ~F.col("before").eqNullSafe(F.struct(*ping))))
    place = F.when((F.col("latitude") != 0) | (F.col("longitude") != 0), F.struct("latitude", "longitude"))
    last_place = F.last("place", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = (track.withColumn("place", place)
             .withColumn("from", last_place)
             .withColumn("gap_us", F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(in_order))))
    north = F.col("place.latitude") - F.col("from.latitude")
    east = (F.col("place.longitude") - F.col("from.longitude")) * F.cos(F.radians("from.latitude"))
    return steps.groupBy("order_id", "courier_id", F.col("span.assigned_at").alias("assigned_at")).agg(
        F.count("event_id").alias("pings"), (F.max("gap_us") / 1e6).alias("longest_gap_s"),
        F.coalesce(F.sum(KM_PER_DEGREE * F.sqrt(north * north + east * east)), F.lit(0.0)).alias("distance_km"))


def reconcile_feeds(orders: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Per order of either feed: pings from its own couriers, pings from others, and what is wrong.

    All rows count, flagged ones too. An order's couriers are those of its assignment events. The
    status is the first that applies: ``unknown_order`` (only pings name it), ``unassigned`` (no
    courier), ``no_own_pings``, ``foreign_pings``, else ``ok``.
    """
    courier = F.when(F.col("event_type") == S.ASSIGNED, F.col("courier_id"))
    couriers = (orders.select("order_id", courier.alias("courier_id")).where("courier_id IS NOT NULL").distinct()
                .withColumn("own", F.lit(True)))
    known = orders.groupBy("order_id").agg((F.count(courier) > 0).alias("assigned"))
    columns = ["order_id", "courier_id", "event_id"]
    pings = (current.select(*columns).unionByName(legacy.select(*columns))
             .filter(non_empty("order_id")).distinct())
    # An event id counts once on each side, even if several couriers sent it.
    sides = (pings.join(couriers, ["order_id", "courier_id"], "left")
             .select("order_id", "event_id", F.coalesce("own", F.lit(False)).alias("own")).distinct())
    counts = sides.groupBy("order_id").agg(
        F.count(F.when(F.col("own"), F.col("event_id"))).alias("own_pings"),
        F.count(F.when(~F.col("own"), F.col("event_id"))).alias("other_pings"))
    status = (F.when(F.col("assigned").isNull(), "unknown_order").when(~F.col("assigned"), "unassigned")
              .when(F.col("own_pings") == 0, "no_own_pings").when(F.col("other_pings") > 0, "foreign_pings")
              .otherwise("ok"))
    return (known.join(counts, "order_id", "full").fillna(0, ["own_pings", "other_pings"])
            .select("order_id", "own_pings", "other_pings", status.alias("status")))
