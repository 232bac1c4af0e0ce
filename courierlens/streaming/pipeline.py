"""End-to-end streaming pipeline: land each feed once, then compute windows from the landed
tables.

Landing decodes and validates the broker messages once per topic. The window metrics then read
the landed Parquet folders as file streams, so adding a metric never re-reads or re-decodes the
broker, and each stage has its own checkpoint and can be restarted on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courierlens import schemas as S
from courierlens.operators import rollups as R
from courierlens.operators import windows as W
from courierlens.streaming import landing
from courierlens.streaming.windows import start_window_metrics


def landed_stream(spark: SparkSession, landed_path: str, topic: str) -> DataFrame:
    """The valid events of a landed table as a stream (new landed files become new rows)."""
    schema = S.ORDER_SCHEMA if topic == S.ORDER_TOPIC else S.PING_SCHEMA
    schema = (T.StructType(list(schema.fields))
              .add("quarantined", T.BooleanType()).add("event_date", T.DateType()))
    full = spark.readStream.schema(schema).parquet(landed_path)
    return full.filter(~F.col("quarantined")).select(*landing.wire_columns(topic))


def start_landing(messages: DataFrame, landed_root: str, checkpoint_root: str,
                  trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Start one landing query per feed topic over the same message stream."""
    return {topic: landing.land_feed(messages, topic, f"{landed_root}/{topic}",
                                     f"{checkpoint_root}/land-{topic}", trigger)
            for topic in (S.ORDER_TOPIC, S.PING_TOPIC)}


def start_windows_from_landed(spark: SparkSession, landed_root: str, out_root: str,
                              checkpoint_root: str, trigger: dict | None = None,
                              live: bool = False) -> dict[str, StreamingQuery]:
    """Start the seven window metrics over the landed order and ping tables."""
    orders = landed_stream(spark, f"{landed_root}/{S.ORDER_TOPIC}", S.ORDER_TOPIC)
    pings = landed_stream(spark, f"{landed_root}/{S.PING_TOPIC}", S.PING_TOPIC)
    return start_window_metrics(orders, pings, out_root, f"{checkpoint_root}/windows", trigger,
                                live=live)


def publish_use_cases(orders: DataFrame, pings: DataFrame, path: str) -> DataFrame:
    """Write the full window table of each use case under ``path`` and return their main figures.

    One row per window: the use case (UC1 revenue, UC2 cancellations, UC3 deliveries, UC4 fleet, UC5
    demand and supply, UC6 delivery-time spikes), its start, zone, segment and value.
    """
    spark = orders.sparkSession
    use_cases = [
        ("UC1", "revenue", W.revenue_windows(orders), F.col("platform"), "total_revenue_eur"),
        ("UC2", "cancellation", W.cancellation_windows(orders), F.lit("all"), "cancellation_rate_pct"),
        ("UC3", "delivery", W.delivery_windows(orders), F.lit("all"), "avg_delivery_min"),
        ("UC4", "fleet", W.fleet_windows(pings), F.col("vehicle_type"), "unique_couriers"),
        ("UC5", "demand_supply", R.demand_supply_windows(W.waiting_windows(orders), W.available_windows(pings)),
         F.lit("all"), "demand_supply_ratio"),
        ("UC6", "delivery_spikes", R.delivery_spikes(W.delivery_baseline_windows(orders)), F.lit("all"), "pct_change"),
    ]
    figures = []
    for code, name, windows, segment, value in use_cases:
        windows.write.mode("errorifexists").parquet(f"{path}/{name}")
        written = spark.read.schema(windows.schema).parquet(f"{path}/{name}")
        figures.append(written.select(F.lit(code).alias("use_case"), "window_start", "zone_id",
                                      segment.alias("segment"), F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, figures)
