"""Dashboard jobs: headline figures, per-hour and per-zone counts, joins and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from courierlens.operators import clean as C
from courierlens.operators import metrics as M
from courierlens.operators import quality as Q
from courierlens.operators import report as R
from courierlens.operators import windows as W
from courierlens.plans.feeds import REPORT_NOW, SCOPE_ZONES
from courierlens.session import new_run_name, new_work_dir
from courierlens.sources import tables


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row of headline figures."""
    return M.headline_kpis(tables.order_events(spark, folder), tables.courier_pings(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the order feed at the reporting moment."""
    return M.feed_freshness(tables.order_events(spark, folder), REPORT_NOW)


def orders_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders per UTC hour."""
    return M.orders_per_hour(tables.order_events(spark, folder))


def revenue_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Placed order value per UTC hour."""
    return M.revenue_per_hour(tables.order_events(spark, folder))


def orders_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders per zone."""
    return M.orders_by_zone(tables.order_events(spark, folder))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each cancellation reason."""
    return M.cancellation_reasons(tables.order_events(spark, folder))


def fleet_status_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct couriers per zone and status."""
    return M.fleet_status_by_zone(tables.courier_pings(spark, folder))


def prep_times(spark: SparkSession, folder: str) -> DataFrame:
    """Prep minutes per order from preparing to pickup."""
    return M.prep_times(tables.order_events(spark, folder))


def prep_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p50 and p90 prep minutes per zone."""
    return M.prep_percentiles(M.prep_times(tables.order_events(spark, folder)), exact=True)


def prep_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based p50 and p90 prep minutes per zone."""
    return M.prep_percentiles(M.prep_times(tables.order_events(spark, folder)), exact=False)


def speed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ping counts per speed bin."""
    return M.speed_histogram(tables.courier_pings(spark, folder))


def speed_anomaly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of pings above 150 km/h."""
    return M.speed_anomaly_share(tables.courier_pings(spark, folder))


def awaiting_vs_idle(spark: SparkSession, folder: str) -> DataFrame:
    """Assignment events beside idle couriers per zone."""
    return M.awaiting_vs_idle(tables.order_events(spark, folder), tables.courier_pings(spark, folder))


def zone_cancel_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation percent per zone with the fraud signal."""
    return M.zone_cancel_rate(tables.order_events(spark, folder))


def surge_score(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone surge score over the last 30 minutes of data."""
    return M.surge_score(tables.order_events(spark, folder), tables.courier_pings(spark, folder))


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 newest events over both feeds."""
    return M.latest_events(tables.order_events(spark, folder), tables.courier_pings(spark, folder))


def window_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ten leading revenue windows."""
    return M.window_leaderboard(W.revenue_windows(tables.order_events(spark, folder)))


def top_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cancellation windows with the highest rate."""
    return M.top_windows(W.cancellation_windows(tables.order_events(spark, folder)))


def worst_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The zone with the widest prep-time spread."""
    return M.worst_zone(prep_percentiles(spark, folder))


def earliest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 order events by event time."""
    return M.earliest_events(tables.order_events(spark, folder))


def zone_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The worst zone by uneven prep time, by cancellation rate and by surge, with alerts."""
    return M.zone_alerts(prep_percentiles(spark, folder), zone_cancel_rate(spark, folder), surge_score(spark, folder))


def metric_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """The newest windows of all four window metrics and the worst cancellation and delivery windows."""
    orders = tables.order_events(spark, folder)
    return M.metric_leaderboards(W.revenue_windows(orders), W.cancellation_windows(orders), W.delivery_windows(orders),
                                 W.fleet_windows(tables.courier_pings(spark, folder)))


def dashboard_report(spark: SparkSession, folder: str, zones: Sequence[str] = tuple(SCOPE_ZONES),
                     now: datetime = REPORT_NOW, hours_back: float = 24, work: str | None = None) -> DataFrame:
    """Every figure of the live dashboard for chosen zones, a lookback period and a given time.

    The rows in scope are written once, and all panels read them instead of the whole feeds. The two
    panels that are no figures by key, the couriers offline with an order and the speed histogram, are
    written to ``offline_mid_delivery`` and ``speed_histogram`` in a new folder under ``work``.
    """
    out = f"{work}/{new_run_name()}" if work else new_work_dir(spark, "dashboard_report")
    feeds = {"orders": tables.order_events(spark, folder), "pings": tables.courier_pings(spark, folder)}
    scoped = {}
    for name, feed in feeds.items():
        C.scope(feed, now, zones, hours_back).write.parquet(f"{out}/{name}")
        scoped[name] = spark.read.schema(feed.schema).parquet(f"{out}/{name}")
    C.offline_mid_delivery(scoped["pings"]).write.parquet(f"{out}/offline_mid_delivery")
    M.speed_histogram(scoped["pings"]).write.parquet(f"{out}/speed_histogram")
    panels = R.dashboard_panels(scoped["orders"], scoped["pings"], now)
    panels["duplicate_rate"] = (Q.duplicate_rate(feeds["orders"], feeds["pings"]), ["feed"])
    return R.dashboard_report(panels)
