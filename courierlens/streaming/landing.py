"""Landing: broker messages to a validated, append-only Parquet table with a quarantine.

One streaming query per feed topic decodes each message once and writes every message to the
landed table, partitioned by ``quarantined``. Valid events land under ``quarantined=false``;
messages that are null, truncated, carry extra bytes or a foreign event id land under
``quarantined=true`` with their topic, partition, offset and the decode error. The Parquet file
sink and the checkpoint make the landing exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courierlens import schemas as S
from courierlens.functions.avro import compile_schema
from courierlens.functions.exprs import utc_date
from courierlens.sources import messages as M
from courierlens.streaming.sinks import to_parquet


def read_topic(spark: SparkSession, topic: str, options: dict, fmt: str = "kafka",
               starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one broker topic as a stream (Kafka's columns).

    Security settings (for example SASL over TLS) go in ``options`` as ``kafka.*`` keys.
    """
    return (spark.readStream.format(fmt).option("subscribe", topic)
            .option("startingOffsets", starting_offsets).options(**options).load())


def wire_columns(topic: str) -> list[str]:
    return [f.name for f in compile_schema(M.WIRE_SCHEMAS[topic])]


def landing_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Decoded rows of one topic with provenance, the quarantine flag and the UTC event date."""
    decoded = M.decode_topic(messages, topic)
    return decoded.select(*wire_columns(topic), "topic", "partition", "offset", "decode_error",
                          (~F.col("valid")).alias("quarantined"),
                          utc_date("event_time").alias("event_date"))


def land_feed(messages: DataFrame, topic: str, landed_path: str, checkpoint: str,
              trigger: dict | None = None, partition_by_date: bool = True) -> StreamingQuery:
    """Start the landing query of one topic (trigger as in :func:`to_parquet`).

    The table is partitioned by ``quarantined`` and, by default, by ``event_date``, so readers
    that scope by time (see :func:`courierlens.operators.clean.scope`) skip whole days.
    """
    partitions = ["quarantined", "event_date"] if partition_by_date else ["quarantined"]
    rows = landing_rows(messages, topic)
    if not partition_by_date:
        rows = rows.drop("event_date")
    return to_parquet(rows, landed_path, checkpoint, trigger, partition_by=partitions)


def _landed(spark: SparkSession, landed_path: str, topic: str, quarantined: bool) -> DataFrame:
    """Rows of a landed table, read with its fixed schema, so that a table without files is just empty."""
    wire = {S.ORDER_TOPIC: S.ORDER_SCHEMA, S.PING_TOPIC: S.PING_SCHEMA}[topic]
    schema = T.StructType(list(wire.fields)).add("topic", "string").add("partition", "integer").add("offset", "long").add(
        "decode_error", "string").add("quarantined", "boolean").add("event_date", "date")
    return spark.read.schema(schema).parquet(landed_path).filter(F.col("quarantined") == F.lit(quarantined))


def read_landed(spark: SparkSession, landed_path: str, topic: str,
                keep_date: bool = False) -> DataFrame:
    """The valid landed events, in wire column order (partition pruning skips the quarantine).
    ``keep_date`` keeps the ``event_date`` partition column for date-pruned scoping."""
    return _landed(spark, landed_path, topic, False).select(*wire_columns(topic), *["event_date"] * keep_date)


def read_quarantine(spark: SparkSession, landed_path: str, topic: str = S.ORDER_TOPIC) -> DataFrame:
    """The quarantined messages with their broker coordinates and decode error."""
    return _landed(spark, landed_path, topic, True).select("topic", "partition", "offset", "decode_error")
