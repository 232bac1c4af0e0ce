"""Window-metric jobs over the landed feeds in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens import schemas as S
from courierlens.operators import windows as W
from courierlens.sources import tables


def revenue_windows(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute revenue windows per zone and platform, counting every event type."""
    return W.revenue_windows(tables.order_events(spark, folder))


def revenue_windows_placed(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute revenue windows per zone and platform over placed events only (true revenue)."""
    return W.revenue_windows(tables.order_events(spark, folder), event_types=[S.PLACED])


def late_window_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue windows that late events changed after publication, before and after."""
    return W.late_window_revisions(tables.order_events(spark, folder))


def cancellation_windows(spark: SparkSession, folder: str) -> DataFrame:
    """10-minute cancellation windows sliding every 5 minutes, per zone."""
    return W.cancellation_windows(tables.order_events(spark, folder))


def delivery_windows(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute delivery-time windows per zone."""
    return W.delivery_windows(tables.order_events(spark, folder))


def fleet_windows(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute fleet windows per zone and vehicle type with exact courier counts."""
    return W.fleet_windows(tables.courier_pings(spark, folder), exact=True)


def fleet_windows_approx(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute fleet windows with sketch-based courier counts."""
    return W.fleet_windows(tables.courier_pings(spark, folder), exact=False)


def waiting_windows(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute waiting-order event counts per zone (demand)."""
    return W.waiting_windows(tables.order_events(spark, folder))


def available_windows(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute exact idle-courier counts per zone (supply)."""
    return W.available_windows(tables.courier_pings(spark, folder), exact=True)


def available_windows_approx(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute sketch-based idle-courier counts per zone."""
    return W.available_windows(tables.courier_pings(spark, folder), exact=False)


def delivery_baseline_windows(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute delivery baseline per zone, the input of spike detection."""
    return W.delivery_baseline_windows(tables.order_events(spark, folder))


def courier_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute delivering-to-idle ping ratio per zone."""
    return W.courier_utilisation(tables.courier_pings(spark, folder))


def demand_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct placed orders per zone in 15-minute windows sliding by 5."""
    return W.demand_heatmap(tables.order_events(spark, folder))


def active_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct delivering couriers per 15-minute window."""
    return W.active_couriers(tables.courier_pings(spark, folder))


def feed_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 10-second arrival interval for both feeds."""
    return W.feed_throughput(tables.order_events(spark, folder), tables.courier_pings(spark, folder))
