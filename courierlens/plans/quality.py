"""Data-quality jobs over the raw landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlens.operators import quality as Q
from courierlens.operators import review
from courierlens.sources import tables


def _feeds(spark, folder):
    return tables.order_events(spark, folder), tables.courier_pings(spark, folder)


def duplicate_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged-retry share per feed."""
    return Q.duplicate_rate(*_feeds(spark, folder))


def late_arrival_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival share per feed."""
    return Q.late_arrival_rate(*_feeds(spark, folder))


def edge_case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate, late and cancelled counts over the raw order feed."""
    return Q.edge_case_summary(tables.order_events(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feed duplicate and late shares against their targets."""
    return Q.data_quality_report(*_feeds(spark, folder))


def delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact arrival-delay percentiles per feed."""
    return Q.delay_distribution(*_feeds(spark, folder), exact=True)


def delay_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based arrival-delay percentiles per feed."""
    return Q.delay_distribution(*_feeds(spark, folder), exact=False)


def sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries more than 10 minutes past their estimate."""
    return Q.sla_breaches(tables.order_events(spark, folder))


def anomaly_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged impossible durations, speeds and offline-with-order pings."""
    return Q.anomaly_events(*_feeds(spark, folder))


def watermark_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of unflagged events arriving within each candidate watermark delay, per feed."""
    return Q.watermark_coverage(*_feeds(spark, folder))


def zone_hourly_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, SLA breaches and breach share per zone and UTC hour."""
    return Q.zone_hourly_sla(tables.order_events(spark, folder))


def handoff_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each feed that break what its columns promise to analysts."""
    return review.handoff_check(*_feeds(spark, folder))
