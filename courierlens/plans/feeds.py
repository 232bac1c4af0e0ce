"""Row-level jobs over the landed feeds: cleaning, selection, conforming and union."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from courierlens.operators import clean as C
from courierlens.sources import tables

# Reporting moment of the dashboard jobs: the end of the landed two-day event period.
REPORT_NOW = datetime(2026, 3, 4, tzinfo=timezone.utc)
# Zones the dashboard scope job keeps.
SCOPE_ZONES = ["old_town", "harbor", "riverside"]


def drop_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Order events without producer-retry copies."""
    return C.drop_flagged(tables.order_events(spark, folder))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one order event per event_id, preferring an unflagged copy."""
    return C.dedup_events(tables.order_events(spark, folder))


def select_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order events of orders still waiting for a courier."""
    return C.select_events(tables.order_events(spark, folder))


def scope_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order events of three zones in the 24 hours before the reporting moment (and after)."""
    return C.scope(tables.order_events(spark, folder), REPORT_NOW, SCOPE_ZONES, 24)


def valid_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery events with a plausible duration."""
    return C.valid_deliveries(tables.order_events(spark, folder))


def classify_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Every ping labelled Normal or Anomalous at 150 km/h."""
    return C.classify_speed(tables.courier_pings(spark, folder))


def offline_mid_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 newest pings of couriers offline while carrying an order."""
    return C.offline_mid_delivery(tables.courier_pings(spark, folder))


def kpi_safe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order events with a plausible or missing prep time."""
    return C.kpi_safe_orders(tables.order_events(spark, folder))


def kpi_safe_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Pings at or under 120 km/h."""
    return C.kpi_safe_pings(tables.courier_pings(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Current and old-schema pings unioned by column name, values untranslated."""
    return C.union_feeds(tables.courier_pings(spark, folder), tables.legacy_pings(spark, folder))


def conform_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order events with every time column a timestamp, plus the hour bucket."""
    return C.conform_order_events(tables.order_events(spark, folder))


def conform_courier_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Current and old-schema pings in one canonical ping table."""
    return C.conform_courier_pings(tables.courier_pings(spark, folder),
                                   tables.legacy_pings(spark, folder))
