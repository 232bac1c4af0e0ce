"""Builders of small order and ping frames for hand-written cases (all values made up for tests)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from courierlens import schemas as S

T0 = datetime(2026, 3, 2, 0, 0, tzinfo=timezone.utc)


def at(seconds: float = 0.0, minutes: float = 0.0) -> datetime:
    return T0 + timedelta(seconds=seconds, minutes=minutes)


_ORDER_DEFAULTS = dict(
    event_id=None, order_id="ord_1", restaurant_id="rest_1", courier_id=None, zone_id="old_town",
    event_type=S.PLACED, event_time=None, ingestion_time=None, order_value_cents=1000,
    delivery_fee_cents=200, item_count=1, payment_method="CREDIT_CARD", platform="IOS",
    is_duplicate=False, estimated_delivery_time=None, actual_delivery_time=None,
    prep_duration_seconds=None, delivery_duration_seconds=None, customer_rating=None,
    cancellation_reason=None,
)

_PING_DEFAULTS = dict(
    event_id=None, courier_id="courier_1", order_id=None, zone_id="old_town", event_time=None,
    ingestion_time=None, latitude=46.95, longitude=7.45, speed_kmh=20.0, heading_degrees=90.0,
    courier_status=S.IDLE, vehicle_type="BICYCLE", battery_pct=80, network_type="4G",
    is_duplicate=False,
)


def _fill(defaults: dict, columns: list[str], rows: list[dict], prefix: str) -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row.update(r)
        if row["event_id"] is None:
            row["event_id"] = f"{prefix}{i:04d}"
        if row["event_time"] is None:
            row["event_time"] = T0
        if row["ingestion_time"] is None:
            row["ingestion_time"] = row["event_time"]
        out.append(tuple(row[c] for c in columns))
    return out


def orders(spark, rows: list[dict]):
    """Order events frame in the landed schema; unspecified columns take defaults."""
    return spark.createDataFrame(_fill(_ORDER_DEFAULTS, S.ORDER_COLUMNS, rows, "evt_"),
                                 S.ORDER_SCHEMA)


def pings(spark, rows: list[dict]):
    """Courier pings frame in the landed schema; unspecified columns take defaults."""
    return spark.createDataFrame(_fill(_PING_DEFAULTS, S.PING_COLUMNS, rows, "loc_"),
                                 S.PING_SCHEMA)
