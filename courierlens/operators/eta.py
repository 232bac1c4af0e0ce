"""Delivery-time model: at every step of an order, the minutes left until it is delivered.

A linear model learns how long each step takes, and how much each kilometre from the restaurant to the
customer adds by vehicle. The restaurant's usual preparation time and how busy the zone is adjust it. Every
feature is known at the moment of its event. The trained model is kept as a folder, so that new events
are predicted without training again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import as_utc
from courierlens.operators import windows as W
from courierlens.operators.clean import dedup_events
from courierlens.operators.metrics import prep_times

OPEN_STEPS = [S.PLACED, S.CONFIRMED, S.PREPARING, S.ASSIGNED, S.PICKED_UP]
#: Longer or negative times are faults of the feed and teach nothing.
MOST_MINUTES = 180.0
FORMULA = "actual_min ~ event_type + km + vehicle + km:vehicle + elapsed_min + prep_min + centre_km + waiting + idle"
IMPUTED = ["km", "prep_min", "centre_km"]


def _minutes(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60e6


def _km(lat: str, lon: str, to_lat: str, to_lon: str) -> Column:
    north, east = F.col(to_lat) - F.col(lat), (F.col(to_lon) - F.col(lon)) * F.cos(F.radians(lat))
    return 111.0 * F.sqrt(north * north + east * east)


def _places(rows: DataFrame, key: str, prefix: str) -> DataFrame:
    """One position per key, as ``<prefix>_lat`` and ``<prefix>_lon``."""
    return rows.groupBy(key).agg(F.min(F.struct("lat", "lon")).alias("p")).select(
        key, F.col("p.lat").alias(f"{prefix}_lat"), F.col("p.lon").alias(f"{prefix}_lon"))


def eta_events(orders: DataFrame, pings: DataFrame, restaurants: DataFrame, couriers: DataFrame, zones: DataFrame,
               dropoffs: DataFrame) -> DataFrame:
    """One row per event of an order under way: its features, and ``actual_min`` where it was delivered.

    The vehicle counts from the courier's assignment on, though many orders name the courier earlier. A zone's
    waiting orders and idle couriers are those of the last 5-minute window that ended before the event.
    """
    events = dedup_events(orders)
    times = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == S.PLACED, F.col("event_time"))).alias("placed_at"),
        F.min(F.when(F.col("event_type") == S.DELIVERED, F.col("event_time"))).alias("delivered_at"))
    later = F.col("window_start") + F.expr("INTERVAL 5 MINUTES")
    waiting = W.waiting_windows(orders).select(later.alias("window_start"), "zone_id", F.col("orders_waiting").alias("waiting"))
    idle = W.available_windows(pings).select(later.alias("window_start"), "zone_id", F.col("couriers_available").alias("idle"))
    vehicles = couriers.groupBy("courier_id").agg(F.min("vehicle_type").alias("vehicle"))
    assigned = F.col("event_type").isin(S.ASSIGNED, S.PICKED_UP)
    rows = (events.where(F.col("event_type").isin(OPEN_STEPS))
            .select("event_id", "order_id", "event_type", "event_time", "restaurant_id", "zone_id",
                    F.when(assigned, F.col("courier_id")).alias("courier_id"))
            .withColumn("window_start", F.window("event_time", "5 minutes").start)
            .join(times, "order_id", "left").join(vehicles, "courier_id", "left")
            .join(_places(restaurants, "restaurant_id", "r"), "restaurant_id", "left")
            .join(_places(dropoffs, "order_id", "d"), "order_id", "left").join(_places(zones, "zone_id", "z"), "zone_id", "left")
            .join(waiting, ["window_start", "zone_id"], "left").join(idle, ["window_start", "zone_id"], "left"))
    elapsed = F.when(F.col("placed_at") <= F.col("event_time"), F.least(_minutes("placed_at", "event_time"), F.lit(MOST_MINUTES)))
    return rows.select(
        "event_id", "order_id", "event_type", "event_time", "restaurant_id", "delivered_at",
        _minutes("event_time", "delivered_at").alias("actual_min"), _km("r_lat", "r_lon", "d_lat", "d_lon").alias("km"),
        _km("z_lat", "z_lon", "r_lat", "r_lon").alias("centre_km"), F.coalesce("vehicle", F.lit("none yet")).alias("vehicle"),
        F.coalesce(elapsed, F.lit(0.0)).alias("elapsed_min"),
        *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("waiting", "idle")))


def train_eta(events: DataFrame, orders: DataFrame, cut: datetime, path: str) -> bool:
    """Learn from what had happened before ``cut``, and save the model in the new folder ``path``.

    Only orders delivered by then teach anything. Without one there is no model, and the result is false.
    """
    before = F.lit(as_utc(cut))
    history = prep_times(orders.where(F.col("event_time") < before), with_restaurant=True)
    history.groupBy("restaurant_id").agg(F.avg("prep_min").alias("prep_min")).write.parquet(f"{path}/restaurants")
    known = events.where((F.col("event_time") < before) & (F.col("delivered_at") < before)
                         & F.col("actual_min").between(0, MOST_MINUTES))
    if known.isEmpty():
        return False
    # A column without any value has no mean to fill in.
    _with_prep(known, path).write.parquet(f"{path}/training")
    known = events.sparkSession.read.parquet(f"{path}/training")
    filled = known.agg(*(F.count(c).alias(c) for c in IMPUTED)).first()
    known = known.fillna(0.0, [c for c in IMPUTED if not filled[c]])
    model = Pipeline(stages=[
        Imputer(inputCols=IMPUTED, outputCols=[f"{c}_known" for c in IMPUTED]),
        RFormula(formula=_on_imputed(FORMULA), handleInvalid="keep"),
        LinearRegression(loss="huber", regParam=0.01, maxIter=40)]).fit(known)
    model.save(f"{path}/model")
    return True


def _on_imputed(formula: str) -> str:
    return " ".join(":".join(f"{c}_known" if c in IMPUTED else c for c in term.split(":")) for term in formula.split())


def _with_prep(events: DataFrame, path: str) -> DataFrame:
    usual = events.sparkSession.read.schema("restaurant_id string, prep_min double").parquet(f"{path}/restaurants")
    return events.join(usual, "restaurant_id", "left")


def predict_eta(events: DataFrame, path: str) -> DataFrame:
    """The events with ``predicted_min``, by the model saved in ``path``."""
    scored = PipelineModel.load(f"{path}/model").transform(_with_prep(events, path))
    return scored.withColumn("predicted_min", F.greatest("prediction", F.lit(0.0)))
