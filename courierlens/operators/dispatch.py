"""Was a nearer courier idle when an order was assigned?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import not_flagged
from courierlens.operators.clean import dedup_events
from courierlens.session import new_work_dir

#: A position is known for this long after its ping.
FRESH_MICROS = 30_000_000
KM_PER_DEGREE = 111.0
#: Search radii in km, one after the other; what none of them decides is compared with every idle courier.
RADII_KM = (2.0, 16.0)


def courier_places(*pings: DataFrame) -> DataFrame:
    """Where each courier was: ``courier_id, slot, since, until, lat, lon, idle``.

    A place holds from its ping (``since``, in microseconds) until the courier's next one, or for 30 seconds;
    ``until`` is the last microsecond. ``slot`` numbers the half minute of the ping. Leaves out flagged copies
    and GPS faults at exactly (0, 0). Of pings at the same time the one with the larger event id counts.

    The next ping is looked for within the half minute and the one after it, so that an account with very
    many pings is spread over many tasks. Each task sorts its pings once.
    """
    fields = ["event_id", "courier_id", "event_time", "latitude", "longitude", "courier_status", "is_duplicate"]
    feed = None
    for rows in pings:
        feed = rows.select(fields) if feed is None else feed.unionByName(rows.select(fields))
    fault = F.coalesce((F.col("latitude") == 0) & (F.col("longitude") == 0), F.lit(False))
    slot = F.floor(F.col("since") / FRESH_MICROS)
    seen = feed.where(not_flagged() & ~fault & F.col("courier_id").isNotNull()).select(
        "courier_id", F.unix_micros("event_time").alias("since"), "event_id", F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), F.coalesce(F.col("courier_status") == S.IDLE, F.lit(False)).alias("idle")
    ).withColumn("own", slot).withColumn("slot", F.explode(F.array(slot, slot - 1)))
    in_order = Window.partitionBy("courier_id", "slot").orderBy("since", "event_id", "lat", "lon", "idle")
    until = F.least(F.col("since") + FRESH_MICROS, F.col("following") - 1)
    # Of pings at the same time, only the last is followed by a later one.
    return (seen.withColumn("following", F.lead("since").over(in_order))
            .where("slot = own and (following is null or following > since)")
            .select("courier_id", "slot", "since", until.alias("until"), "lat", "lon", "idle"))


def _km(lat: Column, lon: Column) -> Column:
    """Distance from the restaurant on a plane that touches the earth there."""
    north, east = lat - F.col("r_lat"), (lon - F.col("r_lon")) * F.col("r_cos")
    return F.lit(KM_PER_DEGREE) * F.sqrt(north * north + east * east)


def _others(asked: DataFrame, idle: DataFrame, radius: float | None) -> DataFrame:
    """Each assignment with the other idle couriers in reach of its cells, or anywhere without a ``radius``.

    Assignments are repeated for their cells, so they are shuffled: a broadcast would hold all of that in every task.
    """
    near, keys = asked.withColumn("slot", F.explode("slots")), ["slot"]
    if radius is not None:
        side = radius / KM_PER_DEGREE
        wide = F.lit(side) / F.col("r_cos")
        near = near.withColumn("y", F.explode(F.sequence(
            F.floor((F.col("r_lat") - side) / side), F.floor((F.col("r_lat") + side) / side)))).withColumn(
            "x", F.explode(F.sequence(F.floor((F.col("r_lon") - wide) / side), F.floor((F.col("r_lon") + wide) / side))))
        idle = idle.withColumns({"y": F.floor(F.col("lat") / side), "x": F.floor(F.col("lon") / side)})
        keys = ["slot", "y", "x"]
    return near.hint("merge").join(idle.withColumnRenamed("courier_id", "other"), keys).where(
        "at between since and until and not (other <=> courier_id)").withColumn("km", _km(F.col("lat"), F.col("lon")))


def _nearest(asked: DataFrame, idle: DataFrame, radius: float | None) -> DataFrame:
    """``event_id, nearest_km, nearest_courier_id`` of the assignments with another idle courier within ``radius``.

    The least distance is found first and its courier afterwards. A least number takes a fixed place per
    assignment, while a least courier id would have every pair sorted, and pairs grow faster than the feeds.
    """
    least = _others(asked, idle, radius).groupBy("event_id").agg(F.min("km").alias("nearest_km"))
    if radius is not None:
        least = least.where(F.col("nearest_km") < radius * (1 - 1e-9))
    return _others(asked.join(least, "event_id"), idle, radius).where("km = nearest_km").groupBy(
        "event_id", "nearest_km").agg(F.min("other").alias("nearest_courier_id"))


def dispatch_review(orders: DataFrame, restaurants: DataFrame, *pings: DataFrame) -> DataFrame:
    """Per courier assignment, the courier's distance to the restaurant and the nearest other idle courier.

    Places are those of :func:`courier_places`; what can't be found is null. An assignment is first compared
    with the idle couriers in the cells around the restaurant. Only where none is within the radius that these
    cells cover does it go on to larger ones, and at last to all that were idle in that minute.
    """
    spark, work = orders.sparkSession, new_work_dir(orders.sparkSession, "dispatch")
    courier_places(*pings).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    kitchens = restaurants.where("restaurant_id is not null").groupBy("restaurant_id").agg(
        F.min(F.struct(F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"))).alias("r"))
    slot = F.floor(F.col("at") / FRESH_MICROS)
    fields = ["event_id", "order_id", "restaurant_id", "courier_id", "event_type", "event_time", "ingestion_time", "is_duplicate"]
    assigned = (dedup_events(orders.select(fields)).where((F.col("event_type") == S.ASSIGNED) & F.col("courier_id").isNotNull())
                .join(kitchens, "restaurant_id", "left")
                .select("event_id", "order_id", "courier_id", F.unix_micros("event_time").alias("at"), "r.*")
                .withColumns({"slots": F.array(slot, slot - 1), "r_cos": F.cos(F.radians("r_lat"))}))
    assigned.write.parquet(f"{work}/assigned")
    assigned = spark.read.parquet(f"{work}/assigned")
    own = (assigned.withColumn("slot", F.explode("slots")).join(places, ["courier_id", "slot"])
           .where("at between since and until").select("event_id", _km(F.col("lat"), F.col("lon")).alias("courier_km")))

    idle = places.where("idle and lat is not null and lon is not null").select("courier_id", "slot", "since", "until", "lat", "lon")
    left, found = assigned.where("r_lat is not null and r_lon is not null"), None
    for radius in (*RADII_KM, None):
        # Cells say nothing near the poles, where a degree of longitude is short.
        reach = left if radius is None else left.where("abs(r_lat) < 85")
        step = f"{work}/nearest-{radius or 'all'}"
        _nearest(reach, idle, radius).write.parquet(step)
        best = spark.read.parquet(step)
        found = best if found is None else found.union(best)
        left = left.join(best, "event_id", "left_anti")
    return (assigned.join(own, "event_id", "left").join(found, "event_id", "left")
            .select("event_id", "order_id", "courier_id", "courier_km", "nearest_courier_id", "nearest_km"))
