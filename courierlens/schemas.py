"""Canonical schemas and value domains of the two event feeds.

The landed tables keep the wire field order: 20 order fields and 15 ping fields. Event and
arrival times are timestamps; the two delivery times of an order stay epoch-millisecond longs
until :func:`courierlens.operators.clean.conform_order_events` turns them into timestamps.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Order lifecycle event types, in lifecycle order, then the cancellation. The Avro enum on the
# wire uses exactly this symbol order.
EVENT_TYPES = [
    "ORDER_PLACED",
    "ORDER_CONFIRMED",
    "ORDER_PREPARING",
    "COURIER_ASSIGNED",
    "COURIER_PICKED_UP",
    "ORDER_DELIVERED",
    "ORDER_CANCELLED",
]
PLACED, CONFIRMED, PREPARING, ASSIGNED, PICKED_UP, DELIVERED, CANCELLED = EVENT_TYPES

# Event types that show an order still waiting for a courier.
WAITING_EVENT_TYPES = [PLACED, CONFIRMED, PREPARING]

# Courier statuses on a ping.
IDLE, PICKUP, DELIVERING, OFFLINE = "ONLINE_IDLE", "ONLINE_PICKUP", "ONLINE_DELIVERING", "OFFLINE"

# Platforms an order is placed from, and courier vehicle types.
PLATFORMS = ["IOS", "ANDROID", "WEB"]
VEHICLE_TYPES = ["BICYCLE", "MOTORCYCLE", "CAR", "SCOOTER"]

# Network type symbols of the old ping schema and their current names.
LEGACY_NETWORK_TYPES = {"FIVE_G": "5G", "FOUR_G": "4G", "THREE_G": "3G"}

ORDER_FIELDS = [
    ("event_id", T.StringType(), False),
    ("order_id", T.StringType(), False),
    ("restaurant_id", T.StringType(), False),
    ("courier_id", T.StringType(), True),
    ("zone_id", T.StringType(), False),
    ("event_type", T.StringType(), False),
    ("event_time", T.TimestampType(), False),
    ("ingestion_time", T.TimestampType(), False),
    ("order_value_cents", T.IntegerType(), False),
    ("delivery_fee_cents", T.IntegerType(), False),
    ("item_count", T.IntegerType(), False),
    ("payment_method", T.StringType(), False),
    ("platform", T.StringType(), False),
    ("is_duplicate", T.BooleanType(), False),
    ("estimated_delivery_time", T.LongType(), True),
    ("actual_delivery_time", T.LongType(), True),
    ("prep_duration_seconds", T.IntegerType(), True),
    ("delivery_duration_seconds", T.IntegerType(), True),
    ("customer_rating", T.IntegerType(), True),
    ("cancellation_reason", T.StringType(), True),
]

PING_FIELDS = [
    ("event_id", T.StringType(), False),
    ("courier_id", T.StringType(), False),
    ("order_id", T.StringType(), True),
    ("zone_id", T.StringType(), False),
    ("event_time", T.TimestampType(), False),
    ("ingestion_time", T.TimestampType(), False),
    ("latitude", T.DoubleType(), False),
    ("longitude", T.DoubleType(), False),
    ("speed_kmh", T.DoubleType(), False),
    ("heading_degrees", T.DoubleType(), False),
    ("courier_status", T.StringType(), False),
    ("vehicle_type", T.StringType(), False),
    ("battery_pct", T.IntegerType(), False),
    ("network_type", T.StringType(), False),
    ("is_duplicate", T.BooleanType(), False),
]

ORDER_COLUMNS = [name for name, _, _ in ORDER_FIELDS]
PING_COLUMNS = [name for name, _, _ in PING_FIELDS]


def struct_of(fields, all_nullable: bool = True) -> T.StructType:
    """StructType of (name, type, nullable) triples; nullable everywhere by default, as files read."""
    return T.StructType([T.StructField(n, t, True if all_nullable else nl) for n, t, nl in fields])


ORDER_SCHEMA = struct_of(ORDER_FIELDS)
PING_SCHEMA = struct_of(PING_FIELDS)


def _avro_field(name: str, dtype: T.DataType, nullable: bool, enum_symbols=None, enum_name=None):
    if enum_symbols is not None:
        avro = {"type": "enum", "name": enum_name, "symbols": list(enum_symbols)}
    elif isinstance(dtype, T.StringType):
        avro = "string"
    elif isinstance(dtype, T.IntegerType):
        avro = "int"
    elif isinstance(dtype, T.LongType):
        avro = "long"
    elif isinstance(dtype, T.DoubleType):
        avro = "double"
    elif isinstance(dtype, T.BooleanType):
        avro = "boolean"
    elif isinstance(dtype, T.TimestampType):
        avro = {"type": "long", "logicalType": "timestamp-millis"}
    else:
        raise TypeError(f"no wire type for {dtype}")
    return {"name": name, "type": ["null", avro] if nullable else avro}


def _wire_schema(record_name: str, fields, enums: dict) -> dict:
    return {
        "type": "record",
        "name": record_name,
        "fields": [
            _avro_field(n, t, nl, *(enums.get(n) or (None, None))) for n, t, nl in fields
        ],
    }


# Wire (Avro) record schemas: the landed fields in column order; event_type is an enum, the two
# event times are timestamp-millis longs, nullable fields are unions with null first.
ORDER_WIRE_SCHEMA = _wire_schema("OrderLifecycleEvent", ORDER_FIELDS,
                                 {"event_type": (EVENT_TYPES, "EventType")})
PING_WIRE_SCHEMA = _wire_schema("CourierLocationEvent", PING_FIELDS, {})
ORDER_WIRE_SCHEMA_JSON = json.dumps(ORDER_WIRE_SCHEMA)
PING_WIRE_SCHEMA_JSON = json.dumps(PING_WIRE_SCHEMA)

# Topic names and the event_id prefix a valid record of each carries.
ORDER_TOPIC, PING_TOPIC = "order-events", "courier-pings"
TOPIC_ID_PREFIX = {ORDER_TOPIC: "evt_", PING_TOPIC: "loc_"}
