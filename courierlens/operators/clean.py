"""Cleaning, conforming and row-selection operators.

All of these are narrow transformations (no shuffle) except :func:`dedup_events`, which
aggregates copies per ``event_id`` with a partial (map-side) aggregate so that an event repeated
many times is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import as_utc, non_empty, not_flagged, utc_hour


def drop_flagged(df: DataFrame) -> DataFrame:
    """Drop rows flagged as producer retries; keep rows whose flag is false or null.

    When both copies of an event carry the flag, neither survives: this is the feed's own
    cleaning rule, kept as the default. Use :func:`dedup_events` for one row per event.
    """
    return df.filter(not_flagged())


def dedup_events(df: DataFrame, key: str = "event_id", watermark: str | None = None) -> DataFrame:
    """Exactly one row per ``key``: unflagged copies first, then null flags, then flagged ones,
    and among equals the earliest ``ingestion_time``.

    In batch this is a ``min_by`` aggregate, which is combined map-side, so an event with a very
    large number of copies never lands whole in one task. On a stream it is
    ``dropDuplicatesWithinWatermark`` on ``event_time`` (``watermark`` defaults to 15 minutes, the
    longest ordinary arrival delay); the first copy to arrive is kept.
    """
    if df.isStreaming:
        return (df.withWatermark("event_time", watermark or "15 minutes")
                .dropDuplicatesWithinWatermark([key]))
    columns = df.columns
    flag_rank = (F.when(F.col("is_duplicate") == F.lit(False), F.lit(0))
                 .when(F.col("is_duplicate").isNull(), F.lit(1)).otherwise(F.lit(2)))
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.struct(flag_rank, F.col("ingestion_time"))).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in columns])


def clean_events(df: DataFrame, dedup: str = "flag") -> DataFrame:
    """Remove producer retries: ``"flag"`` drops flagged rows (the feed's own rule, which also
    loses events whose every copy is flagged); ``"event_id"`` keeps one row per event id."""
    if dedup == "flag":
        return drop_flagged(df)
    if dedup == "event_id":
        return dedup_events(df)
    raise ValueError(f"unknown dedup mode {dedup!r}")


def select_events(df: DataFrame, values: Sequence[str] = tuple(S.WAITING_EVENT_TYPES),
                  column: str = "event_type") -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values`` (case-sensitive, untrimmed)."""
    return df.filter(F.col(column).isin(list(values)))


def scope(df: DataFrame, now: datetime, zones: Sequence[str] | None = None,
          hours_back: float = 24) -> DataFrame:
    """Rows of the chosen zones (all when ``None``) with ``event_time >= now - hours_back``.

    There is no upper bound, so rows after ``now`` stay. ``now`` is an explicit argument; the
    operator never reads the clock. On a table partitioned by ``event_date`` (UTC), the same
    bound on the date lets Spark skip the partitions of earlier days.
    """
    start = as_utc(now) - timedelta(hours=hours_back)
    cond = F.col("event_time") >= F.lit(start)
    if "event_date" in df.columns:
        cond = cond & (F.col("event_date") >= F.lit(start.date()))
    if zones is not None:
        cond = cond & F.col("zone_id").isin(list(zones))
    return df.filter(cond)


def is_valid_delivery(max_seconds: int = TH.MAX_DELIVERY_SECONDS) -> Column:
    """True for a delivered event with a delivery duration strictly between 0 and ``max_seconds``."""
    d = F.col("delivery_duration_seconds")
    return (F.col("event_type") == S.DELIVERED) & (d > 0) & (d < max_seconds)


def valid_deliveries(df: DataFrame, max_seconds: int = TH.MAX_DELIVERY_SECONDS) -> DataFrame:
    """Delivered events with a non-null delivery duration strictly between 0 and ``max_seconds``."""
    return df.filter(is_valid_delivery(max_seconds))


def speed_class(limit: float = TH.SPEED_LIMIT_KMH):
    """'Normal' when ``speed_kmh <= limit``, else 'Anomalous'."""
    return F.when(F.col("speed_kmh") <= F.lit(limit), F.lit("Normal")).otherwise(F.lit("Anomalous"))


def classify_speed(pings: DataFrame, limit: float = TH.SPEED_LIMIT_KMH) -> DataFrame:
    """Label every ping as a normal or anomalous speed."""
    return pings.select("event_id", "courier_id", "event_time", "speed_kmh",
                        speed_class(limit).alias("speed_class"))


def offline_with_order(pings: DataFrame) -> DataFrame:
    """Pings of couriers offline while still carrying an order (non-null, non-empty order_id)."""
    return pings.filter((F.col("courier_status") == S.OFFLINE) & non_empty("order_id"))


def offline_mid_delivery(pings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest unflagged pings of couriers who went offline mid-delivery.

    A top-k: Spark keeps the best ``n`` rows per task and merges them, so no task sorts the whole
    input.
    """
    rows = offline_with_order(drop_flagged(pings))
    return (rows.orderBy(F.col("event_time").desc(), F.col("event_id").asc())
            .limit(n)
            .select("event_id", "event_time", "courier_id", "order_id", "zone_id",
                    "battery_pct", "network_type"))


def kpi_safe_orders(df: DataFrame, max_prep_seconds: int = TH.MAX_DURATION_SECONDS) -> DataFrame:
    """Rows whose prep time is null or within [0, max_prep_seconds]."""
    p = F.col("prep_duration_seconds")
    return df.filter(p.isNull() | p.between(0, max_prep_seconds))


def kpi_safe_pings(df: DataFrame, max_speed_kmh: float = TH.KPI_MAX_SPEED_KMH) -> DataFrame:
    """Pings with ``speed_kmh <= max_speed_kmh``."""
    return df.filter(F.col("speed_kmh") <= F.lit(max_speed_kmh))


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; a column a table lacks is null in its rows; duplicates stay."""
    result = dfs[0]
    for other in dfs[1:]:
        result = result.unionByName(other, allowMissingColumns=True)
    return result


def with_event_hour(df: DataFrame) -> DataFrame:
    """Add ``event_hour``: ``event_time`` truncated to the start of its UTC hour."""
    return df.withColumn("event_hour", utc_hour("event_time"))


def _as_timestamp(df: DataFrame, name: str):
    """A time column as a UTC timestamp, whether it holds a timestamp or epoch milliseconds."""
    dtype = dict(df.dtypes).get(name)
    if dtype is None:
        return F.lit(None).cast("timestamp")
    if dtype in ("bigint", "int"):
        return F.timestamp_millis(F.col(name))
    return F.col(name).cast("timestamp")


def _conform(df: DataFrame, fields, time_columns: set[str]) -> list:
    """Projection onto canonical ``fields``: ``processing_time`` stands in for a missing
    ``ingestion_time``, time columns become timestamps, absent fields become typed nulls."""
    present = set(df.columns)
    cols = []
    for name, dtype, _ in fields:
        src = name
        if name == "ingestion_time" and name not in present and "processing_time" in present:
            src = "processing_time"
        if name in time_columns:
            expr = _as_timestamp(df, src)
        elif src in present:
            expr = F.col(src).cast(dtype)
        else:
            expr = F.lit(None).cast(dtype)
        cols.append(expr.alias(name))
    return cols


def conform_order_events(df: DataFrame) -> DataFrame:
    """Canonical order events: the 20 wire columns, every time column a UTC timestamp (epoch
    milliseconds are converted), plus ``event_hour``. Accepts any of the feed's schema variants:
    ``processing_time`` for the arrival column, a missing ``customer_rating``, delivery times as
    epoch milliseconds or timestamps. All other values pass through unchanged.
    """
    times = {"event_time", "ingestion_time", "estimated_delivery_time", "actual_delivery_time"}
    fields = [(n, T.TimestampType() if n in times else t, nl) for n, t, nl in S.ORDER_FIELDS]
    return with_event_hour(df.select(*_conform(df, fields, times)))


def conform_pings(df: DataFrame) -> DataFrame:
    """Canonical pings from either ping schema: arrival column renamed, old network symbols
    (FIVE_G, FOUR_G, THREE_G) mapped to 5G, 4G and 3G, extra columns such as ``schema_version``
    dropped, and epoch-millisecond times converted."""
    cols = _conform(df, S.PING_FIELDS, {"event_time", "ingestion_time"})
    network = F.col("network_type")
    for old, new in S.LEGACY_NETWORK_TYPES.items():
        network = F.when(F.col("network_type") == old, F.lit(new)).otherwise(network)
    return df.select(*cols).withColumn("network_type", network)


def conform_courier_pings(current: DataFrame, legacy: DataFrame | None = None) -> DataFrame:
    """One canonical ping table from current and old-schema pings, with ``event_hour`` and a
    ``source`` label ('current' or 'legacy')."""
    result = conform_pings(current).withColumn("source", F.lit("current"))
    if legacy is not None:
        result = result.unionByName(conform_pings(legacy).withColumn("source", F.lit("legacy")))
    return with_event_hour(result).select(*S.PING_COLUMNS, "event_hour", "source")
