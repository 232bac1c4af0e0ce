"""The whole live dashboard as one table: every figure of every panel in a row of its own."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens.operators import metrics as M
from courierlens.operators import quality as Q
from courierlens.operators import windows as W


def dashboard_panels(orders: DataFrame, pings: DataFrame, now: datetime) -> dict[str, tuple[DataFrame, list[str]]]:
    """The numeric panels for the given rows at ``now``: result and key columns by panel name."""
    return {
        "headline_kpis": (M.headline_kpis(orders, pings), []),
        "feed_freshness": (M.feed_freshness(orders, now), []),
        "orders_per_hour": (M.orders_per_hour(orders), ["event_hour"]),
        "revenue_per_hour": (M.revenue_per_hour(orders), ["event_hour"]),
        "orders_by_zone": (M.orders_by_zone(orders), ["zone_id"]),
        "cancellation_reasons": (M.cancellation_reasons(orders), ["cancellation_reason"]),
        "awaiting_vs_idle": (M.awaiting_vs_idle(orders, pings), ["zone_id"]),
        "fleet_status_by_zone": (M.fleet_status_by_zone(pings), ["zone_id", "courier_status"]),
        "prep_percentiles": (M.prep_percentiles(M.prep_times(orders)), ["zone_id"]),
        "active_couriers": (W.active_couriers(pings), ["window_start"]),
        "speed_anomaly_share": (M.speed_anomaly_share(pings), []),
        "zone_cancel_rate": (M.zone_cancel_rate(orders), ["zone_id"]),
        "surge_score": (M.surge_score(orders, pings), ["zone_id"]),
        "late_arrival_rate": (Q.late_arrival_rate(orders, pings), ["feed"]),
    }


def _figures(panel: str, result: DataFrame, keys: list[str]) -> DataFrame:
    """One row per result row and numeric column that is no key."""
    def text(key):
        is_time = isinstance(result.schema[key].dataType, T.TimestampType)
        return F.date_format(key, "yyyy-MM-dd HH:mm:ss") if is_time else F.col(key)

    items = [text(key) for key in keys] + [F.lit("")] * (2 - len(keys))
    measures = [f.name for f in result.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return result.select(F.lit(panel).alias("panel"), items[0].alias("item"), items[1].alias("sub_item"),
                         F.inline(figures))


def dashboard_report(panels: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """All panels as rows of panel, item, sub_item, measure and value.

    ``item`` and ``sub_item`` are a result row's keys, empty where it has none. Times are in the
    session's time zone, which this library sets to UTC.
    """
    return reduce(DataFrame.unionByName, [_figures(name, *panel) for name, panel in panels.items()])
