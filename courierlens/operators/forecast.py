"""Expected orders per zone and hour of a day, learned from the days before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.session import new_work_dir

#: Weight of a day against the day after it, and of the same weekday against others.
FADE, SAME_WEEKDAY = 0.95, 3.0
#: How many days the shared daily curve counts for beside a zone's own hour.
CURVE_DAYS = 4.0
#: With this many orders an hour in the city, its daily curve is smoothed half as much as with none.
SMOOTH_ORDERS = 20.0


def hourly_orders(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Orders placed per known zone, day and hour (both counted from 1970, in UTC): ``zone_id, day, hour, orders``.

    An order counts once, where and when it was first placed.
    """
    placed = orders.where((F.col("event_type") == S.PLACED) & F.col("event_time").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct(F.unix_seconds("event_time").alias("at"), F.unix_micros("event_time"), "zone_id")).alias("first"))
    return (placed.select("first.zone_id", F.floor(F.col("first.at") / 3600).alias("hour"))
            .join(zones.select("zone_id").distinct(), "zone_id", "left_semi")
            .groupBy("zone_id", F.floor(F.col("hour") / 24).alias("day"), "hour").agg(F.count("*").alias("orders")))


def demand_forecast(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Actual and forecast orders of every zone and hour of the newest day with an order.

    Single hours of a zone are few orders and vary by chance. So the forecast mixes the zone's own mean for
    that hour with the zone's share of the whole city's daily curve, which counts more the fewer days
    there are. The curve is smoothed over neighbouring hours where orders are few. Recent days and the same weekday weigh more. Only earlier days enter it; without any it is null.
    """
    spark, work = orders.sparkSession, new_work_dir(orders.sparkSession, "forecast")
    hourly_orders(orders, zones).write.parquet(f"{work}/hours")
    counts = spark.read.parquet(f"{work}/hours")
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, target = span["first"] or 0, span["last"]
    grid = (zones.where("zone_id is not null").select("zone_id").distinct()
            .withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23)))).where(F.lit(target is not None)))
    target = target or 0

    def weight(age):
        return F.pow(F.lit(FADE), age) * F.when(age % 7 == 0, SAME_WEEKDAY).otherwise(1.0)

    days = F.aggregate(F.sequence(F.lit(1), F.lit(max(target - first, 1))), F.lit(0.0), lambda total, age: total + weight(age))
    past = counts.where(F.col("day") < target).groupBy("zone_id", F.pmod("hour", F.lit(24)).alias("h")).agg(
        F.sum(F.col("orders") * weight(F.lit(target) - F.col("day"))).alias("own"))
    by_zone = past.groupBy("zone_id").agg(F.sum("own").alias("zone"))
    total = past.agg(F.sum("own")).first()[0]
    aside = SMOOTH_ORDERS / (SMOOTH_ORDERS + (total or 0) / 24) / 3
    spread = F.array(*[F.struct(F.pmod(F.col("h") + move, F.lit(24)).alias("h"), (F.col("own") * share).alias("own"))
                       for move, share in ((-1, aside), (0, 1 - 2 * aside), (1, aside))])
    by_hour = past.select(F.inline(spread)).groupBy("h").agg(F.sum("own").alias("city"))
    zero = F.lit(0.0)
    curve = F.coalesce("zone", zero) * F.coalesce("city", zero) / F.lit(total).cast("double")
    expected = (F.coalesce("own", zero) + curve / days * CURVE_DAYS) / (days + CURVE_DAYS)
    today = counts.where(F.col("day") == target).select("zone_id", F.pmod("hour", F.lit(24)).alias("h"), "orders")
    return (grid.join(today, ["zone_id", "h"], "left").join(past, ["zone_id", "h"], "left")
            .join(by_zone, "zone_id", "left").join(by_hour, "h", "left")
            .select("zone_id", F.timestamp_seconds((F.lit(target) * 24 + F.col("h")) * 3600).alias("hour_start"),
                    F.coalesce("orders", F.lit(0)).cast("long").alias("actual_orders"), expected.alias("forecast_orders")))
