"""Streaming, landing and export jobs.

Each job replays a landed table (or the raw broker messages) as a file stream with an
available-now trigger, runs the streaming query to completion into a fresh folder under the
session's checkpoint root (``spark.checkpoint.dir``), and returns what the sink wrote. A job that is
given the same ``work`` folder again resumes from its checkpoint and adds only what is new. On a
cluster the same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.functions.exprs import utc_date
from courierlens.operators import clean as C
from courierlens.operators import lifecycle as L
from courierlens.operators import windows as W
from courierlens.operators.late import late_rows
from courierlens.operators.tracker import tracked_orders, tracking_rows
from courierlens.session import new_run_name, new_work_dir
from courierlens.sources import files as Fs
from courierlens.sources import messages as M
from courierlens.sources import tables
from courierlens.streaming import landing, pipeline, sinks
from courierlens.streaming import windows as SW
from courierlens.streaming.repair import add_missing
from courierlens.streaming.versions import VersionedTable


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = tables.read_table(spark, folder, name).schema
    return Fs.stream_table(spark, folder, name, schema)


def _land(spark: SparkSession, folder: str, topic: str, job: str, work: str | None) -> DataFrame:
    work = work or new_work_dir(spark, job)
    q = landing.land_feed(_stream(spark, folder, "feed_messages"), topic, f"{work}/landed",
                          f"{work}/checkpoint")
    sinks.run_to_completion(q)
    return landing.read_landed(spark, f"{work}/landed", topic)


def land_order_events(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the order topic: decode, validate, quarantine, append exactly once."""
    return _land(spark, folder, S.ORDER_TOPIC, "land_order_events", work)


def land_courier_pings(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Land the ping topic: decode, validate, quarantine, append exactly once."""
    return _land(spark, folder, S.PING_TOPIC, "land_courier_pings", work)


def message_decode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid broker messages per topic and partition."""
    return M.message_decode_audit(tables.feed_messages(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Share, busiest second and remaining headroom of every broker partition."""
    return M.partition_load(tables.feed_messages(spark, folder))


def publish_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Encode order events as zone-keyed Avro messages and publish them (here to a file sink
    with the broker's columns); returns the published messages."""
    work = new_work_dir(spark, "publish_order_messages")
    M.publish_messages(M.order_messages(tables.order_events(spark, folder)), fmt="parquet",
                       path=f"{work}/order-events")
    return spark.read.parquet(f"{work}/order-events")


def export_feed_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order feed as uncompressed Avro files and read them back."""
    work = new_work_dir(spark, "export_feed_avro")
    Fs.export_avro(tables.order_events(spark, folder), f"{work}/orders")
    return Fs.read_avro(spark, f"{work}/orders")


def export_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ping feed as JSON Lines with epoch-millisecond times and read them back."""
    work = new_work_dir(spark, "export_feed_json")
    Fs.export_json(tables.courier_pings(spark, folder), f"{work}/pings")
    return Fs.read_json(spark, f"{work}/pings")


def scan_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both feeds partitioned by date; return the deliveries and delivering couriers read back."""
    work = new_work_dir(spark, "scan_landed")
    Fs.write_by_date(tables.order_events(spark, folder), f"{work}/orders")
    Fs.write_by_date(tables.courier_pings(spark, folder), f"{work}/pings")
    columns = ["event_id", "order_id", "courier_id", "zone_id", "event_time", "ingestion_time", "is_duplicate"]
    deliveries = Fs.scan_landed(spark, f"{work}/orders", f"event_type = '{S.DELIVERED}'")
    delivering = Fs.scan_landed(spark, f"{work}/pings", f"courier_status = '{S.DELIVERING}'")
    return (deliveries.select(F.lit("orders").alias("feed"), *columns)
            .unionByName(delivering.select(F.lit("pings").alias("feed"), *columns)))


def scan_recent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Events of both feeds from only the newest 200 non-empty files of each."""
    orders, pings = (Fs.scan_recent_files(spark, tables.table_path(folder, name), 200, schema=schema)
                     for name, schema in (("order_events", S.ORDER_SCHEMA), ("courier_pings", S.PING_SCHEMA)))
    columns = ["event_id", "order_id", "courier_id", "zone_id", "event_time", "ingestion_time", "is_duplicate"]
    return (orders.select(F.lit("orders").alias("feed"), F.col("event_type").alias("status"), *columns)
            .unionByName(pings.select(F.lit("pings").alias("feed"), F.col("courier_status").alias("status"), *columns)))


def broker_to_metrics(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """From raw broker messages to the window tables of the six use cases, in one resumable job.

    Both topics are landed as streams. The window tables are then made from all landed rows, so late
    rows count and the size of the batches doesn't matter. Each run writes complete tables to a new
    folder under ``work/windows``; earlier ones stay until their owner removes them.
    """
    work = work or new_work_dir(spark, "broker_to_metrics")
    landing_queries = pipeline.start_landing(_stream(spark, folder, "feed_messages"), f"{work}/landed",
                                             f"{work}/checkpoints")
    sinks.run_to_completion(*landing_queries.values())
    orders, pings = (landing.read_landed(spark, f"{work}/landed/{topic}", topic)
                     for topic in (S.ORDER_TOPIC, S.PING_TOPIC))
    return pipeline.publish_use_cases(orders, pings, f"{work}/windows/{new_run_name()}")


def _append(rows: DataFrame, work: str, name: str) -> DataFrame:
    """Run a stream to its end into the Parquet table ``work/name`` and read all of it."""
    sinks.run_to_completion(sinks.to_parquet(rows, f"{work}/{name}", f"{work}/checkpoint"))
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work}/{name}")


def streaming_revenue_windows(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Revenue windows over the order stream with a 2-minute watermark, finished windows
    appended to Parquet with a checkpoint."""
    work = work or new_work_dir(spark, "streaming_revenue_windows")
    return _append(W.revenue_windows(_stream(spark, folder, "order_events")), work, "revenue")


def stream_window_metrics(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the seven window metrics over the order and ping streams into Parquet and into live
    tables named ``<metric>_live``; returns, per metric, the number of finished windows written
    to Parquet and their time range."""
    work = work or new_work_dir(spark, "stream_window_metrics")
    queries = SW.start_window_metrics(_stream(spark, folder, "order_events"),
                                      _stream(spark, folder, "courier_pings"),
                                      f"{work}/windows", f"{work}/checkpoints", live=True)
    sinks.run_to_completion(*queries.values())
    summary = None
    for name in (n for n in queries if not n.endswith("_live")):
        part = spark.read.schema("window_start timestamp").parquet(f"{work}/windows/{name}").agg(
            F.count(F.lit(1)).alias("windows"), F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"))
        part = part.select(F.lit(name).alias("metric"), "*")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def current_window_table(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Current 5-minute revenue windows from the order stream: revisions merged by key."""
    work = work or new_work_dir(spark, "current_window_table")
    q = SW.start_current_window_table(_stream(spark, folder, "order_events"), f"{work}/current",
                                      f"{work}/checkpoint")
    sinks.run_to_completion(q)
    return SW.read_current_windows(spark, f"{work}/current")


def join_order_pings_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream-stream join of assignments and pings within an hour, watermarked on both sides, and then the
    pairs that need a row from behind the watermark."""
    work = work or new_work_dir(spark, "join_order_pings_stream")
    written = _append(L.join_order_pings(_stream(spark, folder, "order_events"), _stream(spark, folder, "courier_pings")),
                      work, "pairs")
    expected = L.join_order_pings(tables.order_events(spark, folder), tables.courier_pings(spark, folder))
    return add_missing(written, expected, VersionedTable(spark, f"{work}/late", written.schema), utc_date("ping_time"))


def enrich_pings_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ping stream enriched with courier and zone attributes (stream-static joins)."""
    work = work or new_work_dir(spark, "enrich_pings_stream")
    enriched = L.enrich_pings(_stream(spark, folder, "courier_pings"),
                              tables.couriers(spark, folder), tables.zones(spark, folder))
    return _append(enriched, work, "pings")


def dedup_pings_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ping stream with repeated event ids dropped within the watermark, and then the pings that came later than that."""
    work = work or new_work_dir(spark, "dedup_pings_stream")
    written = _append(C.dedup_events(_stream(spark, folder, "courier_pings")), work, "pings")
    expected = C.dedup_events(tables.courier_pings(spark, folder))
    return add_missing(written, expected, VersionedTable(spark, f"{work}/late", written.schema), utc_date("event_time"),
                       "event_id")


def courier_sessions_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Courier sessions over the ping stream, emitted once the watermark closes them."""
    work = work or new_work_dir(spark, "courier_sessions_stream")
    # Merging within each input partition first spreads a busy courier account over many tasks.
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return _append(L.courier_sessions(_stream(spark, folder, "courier_pings")), work, "sessions")
    finally:
        spark.conf.set(setting, before)


def courier_utilisation_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """15-minute delivering-to-idle ping windows over the ping stream, appended to Parquet once
    the watermark closes them."""
    work = work or new_work_dir(spark, "courier_utilisation_stream")
    return _append(W.courier_utilisation(_stream(spark, folder, "courier_pings")), work, "utilisation")


def late_stream_rows(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every event that arrived after a window it belongs to was published, for each of the seven window metrics."""
    work = work or new_work_dir(spark, "late_stream_rows")
    orders, pings = (_stream(spark, folder, name) for name in ("order_events", "courier_pings"))
    sinks.run_to_completion(SW.start_late_rows(orders, "orders", f"{work}/orders", f"{work}/checkpoints/orders"),
                            SW.start_late_rows(pings, "pings", f"{work}/pings", f"{work}/checkpoints/pings"))
    schema = late_rows(orders, "orders").schema
    return spark.read.schema(schema).parquet(f"{work}/orders").unionByName(spark.read.schema(schema).parquet(f"{work}/pings"))


def order_tracker(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every order's present state, its courier, and where that courier was last seen with it."""
    work = work or new_work_dir(spark, "order_tracker")
    events = tracking_rows(*(_stream(spark, folder, name) for name in ("order_events", "courier_pings", "legacy_pings")))
    sinks.run_to_completion(SW.start_order_tracker(events, f"{work}/state", f"{work}/checkpoint"))
    return tracked_orders(SW.tracker_table(spark, f"{work}/state").read())
