"""Broker messages: decoding and validating Avro values, auditing them, and encoding events.

A broker source (Kafka's ``key, value, topic, partition, offset, timestamp, timestampType``
columns) carries one Avro datum per value with no header. A message is valid when its value is
non-null, decodes completely with no bytes left over, and yields an ``event_id`` with the
topic's prefix.

Decoding runs in ``mapInArrow``: each Spark task converts whole Arrow batches with the small codec
in :mod:`courierlens.functions.avro`, so the work is partitioned like the source and never passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens import schemas as S
from courierlens.functions.avro import DecodeError, compile_schema, decode, encode

_SPARK_TYPES = {
    "string": T.StringType(), "enum": T.StringType(), "int": T.IntegerType(),
    "long": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp-millis": T.TimestampType(),
}
_ARROW_TYPES = {
    "string": pa.string(), "enum": pa.string(), "int": pa.int32(), "long": pa.int64(),
    "double": pa.float64(), "boolean": pa.bool_(), "timestamp-millis": pa.timestamp("us", tz="UTC"),
}

WIRE_SCHEMAS = {S.ORDER_TOPIC: S.ORDER_WIRE_SCHEMA, S.PING_TOPIC: S.PING_WIRE_SCHEMA}


def wire_struct(wire_schema: dict) -> T.StructType:
    """Spark schema of the decoded fields of a flat Avro record schema."""
    return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.kind], True)
                         for f in compile_schema(wire_schema)])


def decode_messages(messages: DataFrame, wire_schema: dict, value_col: str = "value",
                    error_col: str = "decode_error") -> DataFrame:
    """Decode every message value under ``wire_schema``.

    Keeps every input column except the value, then adds the decoded fields (null when the value
    is invalid) and ``decode_error`` (null when the value decoded completely). Works on batch and
    streaming frames.
    """
    fields = compile_schema(wire_schema)
    keep = [c for c in messages.columns if c != value_col]
    decoded = wire_struct(wire_schema)
    out_schema = T.StructType(
        [messages.schema[c] for c in keep] + list(decoded.fields)
        + [T.StructField(error_col, T.StringType(), True)])
    ordered = messages.select(*keep, value_col)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(len(keep)).to_pylist()
            columns = [[] for _ in fields]
            errors = []
            for raw in values:
                if raw is None:
                    record, error = None, "null value"
                else:
                    try:
                        record, error = decode(raw, fields), None
                    except DecodeError as exc:
                        record, error = None, str(exc)
                for i, f in enumerate(fields):
                    v = None if record is None else record[i]
                    if v is not None and f.kind == "timestamp-millis":
                        v = v * 1000
                    columns[i].append(v)
                errors.append(error)
            arrays = [batch.column(i) for i in range(len(keep))]
            arrays += [pa.array(col, type=_ARROW_TYPES[f.kind]) for f, col in zip(fields, columns)]
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out_schema.fields])

    return ordered.mapInArrow(convert, out_schema)


def is_valid(prefix: str | None, error_col: str = "decode_error"):
    """Valid message: decoded completely and, when given, the event_id has the prefix."""
    ok = F.col(error_col).isNull()
    if prefix:
        ok = ok & F.coalesce(F.col("event_id").startswith(prefix), F.lit(False))
    return ok


def decode_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one feed topic, decoded, with a boolean ``valid`` column."""
    decoded = decode_messages(messages.filter(F.col("topic") == topic), WIRE_SCHEMAS[topic])
    return decoded.withColumn("valid", is_valid(S.TOPIC_ID_PREFIX[topic]))


def message_decode_audit(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, invalid ones, null keys and the offset range.

    Messages of a topic without a known wire schema count as invalid.
    """
    meta = ["topic", "partition", "offset", "key"]
    parts = [decode_topic(messages, t).select(*meta, "valid") for t in WIRE_SCHEMAS]
    parts.append(messages.filter(~F.col("topic").isin(list(WIRE_SCHEMAS)) | F.col("topic").isNull())
                 .select(*meta, F.lit(False).alias("valid")))
    audited = parts[0]
    for p in parts[1:]:
        audited = audited.unionByName(p)
    return audited.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"))


def partition_load(messages: DataFrame, max_messages: int = 1000, max_bytes: int = 1_000_000) -> DataFrame:
    """Per topic and partition: its share of the topic, its busiest second and the headroom left.

    Every message counts, invalid ones too. ``headroom`` says how many times the peak could grow before
    the partition reaches ``max_messages`` or ``max_bytes`` a second.
    """
    size = sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("key", "value"))
    seconds = messages.groupBy("topic", "partition", F.unix_seconds("timestamp").alias("second")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(size).alias("bytes"))
    loads = seconds.groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"), F.max("messages").alias("peak_messages"),
        F.max("bytes").alias("peak_bytes"))
    of_topic = F.sum("messages").over(Window.partitionBy("topic"))
    headroom = F.least(F.lit(float(max_messages)) / F.col("peak_messages"),
                       F.lit(float(max_bytes)) / F.nullif("peak_bytes", F.lit(0)))
    return loads.select("topic", "partition", "messages", (100.0 * F.col("messages") / of_topic).alias("share_pct"),
                        "peak_messages", "peak_bytes", headroom.alias("headroom"))


def encode_messages(df: DataFrame, wire_schema: dict, topic: str, key: str = "zone_id") -> DataFrame:
    """Turn events into broker messages: ``key`` (UTF-8 bytes of the key column), ``value`` (the
    Avro datum of the row, no header) and ``topic``. Times are encoded as epoch milliseconds and
    enums by symbol index; nullable fields as unions with null first."""
    fields = compile_schema(wire_schema)
    names = [f.name for f in fields]
    rows = df.select(F.encode(F.col(key), "UTF-8").alias("key"), *names)
    out_schema = T.StructType([T.StructField("key", T.BinaryType(), True),
                               T.StructField("value", T.BinaryType(), True)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = []
            for i, f in enumerate(fields):
                col = batch.column(i + 1)
                if f.kind == "timestamp-millis":
                    col = col.cast(pa.timestamp("ms", tz="UTC")).cast(pa.int64())
                cols.append(col.to_pylist())
            values = [encode(rec, fields) for rec in zip(*cols)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, type=pa.binary())],
                                             names=["key", "value"])

    return rows.mapInArrow(convert, out_schema).withColumn("topic", F.lit(topic))


def order_messages(orders: DataFrame) -> DataFrame:
    """Order events as zone-keyed messages for the order topic."""
    return encode_messages(orders, S.ORDER_WIRE_SCHEMA, S.ORDER_TOPIC)


def ping_messages(pings: DataFrame) -> DataFrame:
    """Courier pings as zone-keyed messages for the ping topic."""
    return encode_messages(pings, S.PING_WIRE_SCHEMA, S.PING_TOPIC)


def publish_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                     options: dict | None = None) -> None:
    """Write messages to a broker sink (``fmt="kafka"`` with its options) or, for an offline
    hand-off, to a file sink with the same columns."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
