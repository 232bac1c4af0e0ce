"""Where every order stands: its latest state, its courier, and where that courier was last seen with it.

The tracking state is a table of partial results, one row per order, courier and day. Each is a maximum or
minimum, so partial results can be folded together in any order and any number of times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import non_empty, utc_date

_LATEST = "struct<at: timestamp, rank: int, status: string>"
_CARRIER = "struct<before: bigint, courier_id: string>"
_PLACE = "struct<at: timestamp, event_id: string, unflagged: boolean, latitude: double, longitude: double>"


def tracking_rows(orders: DataFrame, *pings: DataFrame) -> DataFrame:
    """The state that single events stand for. Rows of the order feed have no ``carried_by``.

    Pings without an order, and those at exactly (0, 0), where the receiver had no fix, are left out.
    """
    rank = F.array_position(F.array(*map(F.lit, S.EVENT_TYPES)), F.col("event_type")).cast("int")
    states = orders.select(
        "order_id", F.lit(None).cast("string").alias("carried_by"), utc_date("event_time").alias("day"),
        F.struct(F.col("event_time").alias("at"), rank.alias("rank"), F.col("event_type").alias("status"))
        .cast(_LATEST).alias("latest"),
        F.when(F.col("courier_id").isNotNull(), F.struct((-F.unix_micros("event_time")).alias("before"), "courier_id"))
        .cast(_CARRIER).alias("carrier"), F.lit(None).cast(_PLACE).alias("place"))
    for feed in pings:
        located = feed.filter(non_empty("order_id") & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
        states = states.unionByName(located.select(
            "order_id", F.coalesce("courier_id", F.lit("")).alias("carried_by"), utc_date("event_time").alias("day"),
            F.lit(None).cast(_LATEST).alias("latest"), F.lit(None).cast(_CARRIER).alias("carrier"),
            F.struct(F.col("event_time").alias("at"), "event_id", F.expr("is_duplicate IS NOT TRUE").alias("unflagged"),
                     "latitude", "longitude").cast(_PLACE).alias("place")))
    return states


def fold_tracking(states: DataFrame) -> DataFrame:
    """One row per order, courier and day; the result has the columns of the input."""
    return states.groupBy("order_id", "carried_by", "day").agg(
        F.max("latest").alias("latest"), F.min("carrier").alias("carrier"), F.max("place").alias("place"))


def tracked_orders(states: DataFrame) -> DataFrame:
    """One row per order of the order feed, from its tracking state.

    ``status`` is that of the latest event, ``courier_id`` that of the latest event which names one, and the position is
    this courier's latest with this order. Among events at one time, the later lifecycle step counts, and the smaller
    courier id; among pings, the larger event id.
    """
    orders = states.filter(F.col("carried_by").isNull()).groupBy("order_id").agg(
        F.max("latest").alias("latest"), F.min("carrier").alias("carrier")).select(
        "order_id", F.col("latest.status").alias("status"), F.col("latest.at").alias("updated_at"),
        F.col("carrier.courier_id").alias("courier_id"))
    places = states.filter(F.col("carried_by").isNotNull()).groupBy(
        "order_id", F.col("carried_by").alias("courier_id")).agg(F.max("place").alias("place"))
    return orders.join(places, ["order_id", "courier_id"], "left").select(
        "order_id", "status", "updated_at", "courier_id", "place.latitude", "place.longitude",
        F.col("place.at").alias("seen_at"))
