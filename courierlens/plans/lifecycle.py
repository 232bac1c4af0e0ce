"""Per-order, per-courier and per-zone jobs joining the feeds with each other and with dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.functions.exprs import as_utc
from courierlens.operators import dispatch
from courierlens.operators import forecast
from courierlens.operators import lifecycle as L
from courierlens.operators import review
from courierlens.operators import trips
from courierlens.operators.quality import sla_breaches
from courierlens.session import new_work_dir
from courierlens.sources import tables

#: Orders before this time train the delivery-time model.
ETA_CUT = datetime(2026, 3, 3)


def assignment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Courier busy spans per assigned order."""
    return L.assignment_intervals(tables.order_events(spark, folder))


def order_lifecycles(spark: SparkSession, folder: str) -> DataFrame:
    """One lifecycle row per order."""
    return L.order_lifecycles(tables.order_events(spark, folder))


def lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and lifecycle step: orders reached, cancelled there, and the step's median minutes."""
    return L.lifecycle_funnel(order_lifecycles(spark, folder))


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The lifecycle step that cost each late delivery the most time."""
    lifecycles = order_lifecycles(spark, folder)
    return review.late_delivery_causes(sla_breaches(tables.order_events(spark, folder)), lifecycles,
                                       L.lifecycle_funnel(lifecycles))


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that wait for a courier, per zone and 5-minute window."""
    return review.order_backlog(tables.order_events(spark, folder))


def dispatch_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignment beside the nearest courier who was idle at that moment."""
    return dispatch.dispatch_review(tables.order_events(spark, folder), tables.restaurants(spark, folder),
                                    tables.courier_pings(spark, folder), tables.legacy_pings(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected and actual orders per zone and hour of the newest day."""
    return forecast.demand_forecast(tables.order_events(spark, folder), tables.zones(spark, folder))


def courier_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Busy minutes and the most orders at once per courier."""
    return trips.courier_workload(assignment_intervals(spark, folder))


def delivery_trips(spark: SparkSession, folder: str) -> DataFrame:
    """GPS track of every assigned order: pings, longest signal gap and distance."""
    return trips.delivery_trips(assignment_intervals(spark, folder), tables.courier_pings(spark, folder),
                                tables.legacy_pings(spark, folder))


def reconcile_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Order by order, whether the pings that name an order come from its own couriers."""
    return trips.reconcile_feeds(tables.order_events(spark, folder), tables.courier_pings(spark, folder),
                                 tables.legacy_pings(spark, folder))


def join_order_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments with the courier's pings for the order within an hour."""
    return L.join_order_pings(tables.order_events(spark, folder), tables.courier_pings(spark, folder))


def enrich_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order events with restaurant, courier and zone attributes."""
    return L.enrich_order_events(tables.order_events(spark, folder), tables.restaurants(spark, folder),
                                 tables.couriers(spark, folder), tables.zones(spark, folder))


def assign_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-centre zone of each ping beside the reported zone."""
    return L.assign_zone(tables.courier_pings(spark, folder), tables.zones(spark, folder))


def courier_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Courier activity sessions split at gaps over 30 seconds."""
    return L.courier_sessions(tables.courier_pings(spark, folder))


def restaurant_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-restaurant orders, cancellations, closures and median prep minutes."""
    return L.restaurant_performance(tables.restaurants(spark, folder), tables.order_events(spark, folder))


def courier_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per courier and UTC day activity over current and old-schema pings."""
    return L.courier_daily_activity(tables.courier_pings(spark, folder),
                                    tables.legacy_pings(spark, folder))


def zone_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One scorecard row per zone."""
    return L.zone_scorecard(tables.zones(spark, folder), tables.order_events(spark, folder),
                            tables.courier_pings(spark, folder))


def enrich_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Pings with the courier's home zone and vehicle and the zone centre."""
    return L.enrich_pings(tables.courier_pings(spark, folder), tables.couriers(spark, folder),
                          tables.zones(spark, folder))


def delivery_eta_model(spark: SparkSession, folder: str, cut: datetime = ETA_CUT) -> DataFrame:
    """Minutes left until delivery at each step of the orders since ``cut``, learned from those before.

    The trained model stays in a new folder under the checkpoint folder, to predict further events with.
    """
    from courierlens.operators import eta
    orders, path = tables.order_events(spark, folder), new_work_dir(spark, "eta")
    eta.eta_events(orders, tables.courier_pings(spark, folder), tables.restaurants(spark, folder),
                   tables.couriers(spark, folder), tables.zones(spark, folder), tables.dropoffs(spark, folder)
                   ).write.parquet(f"{path}/events")
    events = spark.read.parquet(f"{path}/events")
    trained = eta.train_eta(events, orders, cut, path)
    recent = events.where(F.col("event_time") >= F.lit(as_utc(cut)))
    scored = eta.predict_eta(recent, path) if trained else recent.withColumn("predicted_min", F.lit(None).cast("double"))
    return scored.select("event_id", "order_id", "event_type", "event_time", "actual_min", "predicted_min")
