"""Round trips: the Avro codec, broker messages, Avro container files and JSON Lines."""

import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.sources import files, messages, tables
from tests.conftest import data_root, odd_root


def _order_values():
    # A made-up order event in wire order (times as epoch milliseconds).
    return ["evt_0001", "ord_0001", "rest_0000001", None, "old_town", "ORDER_DELIVERED",
            1772409600123, 1772409601456, 2500, 299, 3, "CASH", "WEB", False,
            1772411400000, 1772411500000, -60, 1800, None, "naïve café 🍕"]


def test_published_messages_decode_to_the_input(spark):
    folder = odd_root()
    o = tables.order_events(spark, folder)
    msgs = messages.order_messages(o)
    back = messages.decode_messages(msgs, S.ORDER_WIRE_SCHEMA)
    assert back.filter(F.col("decode_error").isNotNull()).count() == 0
    decoded = back.select(*S.ORDER_COLUMNS)
    assert decoded.exceptAll(o).count() == 0 and o.exceptAll(decoded).count() == 0
    keys = msgs.select(F.col("key").cast("string").alias("k")).distinct().collect()
    zones = o.select("zone_id").distinct().collect()
    assert sorted(r.k for r in keys) == sorted(r.zone_id for r in zones)


def test_message_audit_counts_every_message(spark):
    folder = os.path.join(data_root(), "sf0.01")
    raw = tables.feed_messages(spark, folder)
    audit = messages.message_decode_audit(raw).collect()
    assert sum(r.messages for r in audit) == raw.count()
    assert sum(r.null_keys for r in audit) == raw.filter(F.col("key").isNull()).count()
    invalid = sum(r.invalid for r in audit)
    valid = sum(messages.decode_topic(raw, t).filter("valid").count() for t in messages.WIRE_SCHEMAS)
    assert invalid + valid == raw.count()
    assert raw.filter(F.col("value").isNull()).count() <= invalid


def test_avro_export_round_trip(spark):
    folder = odd_root()
    o = tables.order_events(spark, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="avro-"), "orders")
    files.export_avro(o, out)
    assert all(n.endswith(".avro") or n.startswith(("_", ".")) for n in os.listdir(out))
    back = files.read_avro(spark, out)
    assert back.columns == S.ORDER_COLUMNS
    assert back.exceptAll(o).count() == 0 and o.exceptAll(back).count() == 0


def test_json_export_round_trip(spark):
    folder = odd_root()
    p = tables.courier_pings(spark, folder)
    out = os.path.join(tempfile.mkdtemp(prefix="json-"), "pings")
    files.export_json(p, out)
    back = files.read_json(spark, out)
    assert dict(back.dtypes)["event_time"] == "bigint"
    restored = back.select(*[F.timestamp_millis(c).alias(c) if c in ("event_time", "ingestion_time")
                             else F.col(c) for c in S.PING_COLUMNS])
    assert restored.exceptAll(p).count() == 0 and p.exceptAll(restored).count() == 0


def test_landing_job_keeps_exactly_the_valid_order_messages(spark):
    from courierlens.plans.registry import JOBS
    folder = os.path.join(data_root(), "sf0.01")
    landed = JOBS["land_order_events"](spark, folder)
    raw = tables.feed_messages(spark, folder)
    want = messages.decode_topic(raw, S.ORDER_TOPIC).filter("valid").select(*S.ORDER_COLUMNS)
    assert landed.columns == S.ORDER_COLUMNS
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0
    assert landed.filter(~F.col("event_id").startswith("evt_")).count() == 0


def test_publish_job_messages_decode_to_the_feed(spark):
    from courierlens.plans.registry import JOBS
    folder = odd_root()
    published = JOBS["publish_order_messages"](spark, folder)
    assert published.columns == ["key", "value", "topic"]
    assert published.filter(F.col("topic") != S.ORDER_TOPIC).count() == 0
    back = messages.decode_messages(published, S.ORDER_WIRE_SCHEMA).select(*S.ORDER_COLUMNS)
    o = tables.order_events(spark, folder)
    assert back.exceptAll(o).count() == 0 and o.exceptAll(back).count() == 0
