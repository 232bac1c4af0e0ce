"""Roll-up jobs: window tables summarised per zone, pivoted, compared and joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens.operators import rollups as R
from courierlens.operators.clean import drop_flagged
from courierlens.operators import windows as W
from courierlens.sources import tables


def _revenue_rollup(spark, folder):
    return R.revenue_by_zone_platform(W.revenue_windows(tables.order_events(spark, folder)))


def _fleet_rollup(spark, folder):
    return R.fleet_rollup(W.fleet_windows(tables.courier_pings(spark, folder), exact=True))


def _spikes(spark, folder):
    return R.delivery_spikes(W.delivery_baseline_windows(tables.order_events(spark, folder)))


def revenue_by_zone_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue windows rolled up per zone and platform."""
    return _revenue_rollup(spark, folder)


def revenue_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per zone over platforms."""
    return R.revenue_by_zone(_revenue_rollup(spark, folder))


def revenue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Zone by platform revenue matrix."""
    return R.revenue_pivot(_revenue_rollup(spark, folder), drop_flagged(tables.order_events(spark, folder)))


def cancellation_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation windows rolled up per zone with a band."""
    return R.cancellation_rollup(W.cancellation_windows(tables.order_events(spark, folder)))


def delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery windows rolled up per zone with a band."""
    return R.delivery_rollup(W.delivery_windows(tables.order_events(spark, folder)))


def fleet_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet windows rolled up per zone and vehicle type."""
    return _fleet_rollup(spark, folder)


def fleet_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone ping totals by courier status."""
    return R.fleet_status_totals(_fleet_rollup(spark, folder))


def fleet_alert_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone low-battery and no-signal totals."""
    return R.fleet_alert_totals(_fleet_rollup(spark, folder))


def fleet_speed_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Zone by vehicle-type matrix of rolled-up mean speed."""
    return R.fleet_pivot(_fleet_rollup(spark, folder), "avg_speed", drop_flagged(tables.courier_pings(spark, folder)))


def fleet_battery_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Zone by vehicle-type matrix of rolled-up mean battery."""
    return R.fleet_pivot(_fleet_rollup(spark, folder), "avg_battery", drop_flagged(tables.courier_pings(spark, folder)))


def delivery_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute delivery windows compared with each zone's previous window."""
    return _spikes(spark, folder)


def latest_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's newest spike window with a band."""
    return R.latest_change(_spikes(spark, folder))


def spike_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery-time anomalies per zone."""
    return R.spike_counts(_spikes(spark, folder))


def demand_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone demand against supply from the waiting and idle windows."""
    return R.demand_supply(W.waiting_windows(tables.order_events(spark, folder)),
                           W.available_windows(tables.courier_pings(spark, folder)))


def demand_supply_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window demand against supply."""
    return R.demand_supply_windows(W.waiting_windows(tables.order_events(spark, folder)),
                                   W.available_windows(tables.courier_pings(spark, folder)))
