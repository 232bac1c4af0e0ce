"""Event-time window aggregations over the order and ping feeds.

Every operator here accepts a batch or a streaming DataFrame. On a stream it sets its watermark
after its own filters (so only rows it keeps advance it) and uses only aggregates that streaming
supports: exact distinct counts become ``size(collect_set(...))``, whose state is bounded by the
keys of one open window.

Windows are half-open ``[start, end)`` and aligned to the epoch in UTC; a window with no input
rows produces no row. Retries are removed by the feed's flag by default; ``dedup="event_id"``
keeps one row per event instead (see :func:`courierlens.operators.clean.clean_events`).
Measures are grouped with partial (map-side) aggregation, so a hot zone or courier is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import one_if_zero_sql, round_ratio, scaled_long_sql
from courierlens.operators.clean import clean_events, select_events, valid_deliveries

# Default watermark delay per operator: how long a window waits for late rows on a stream.
WATERMARKS = {
    "revenue": "2 minutes",
    "cancellation": "3 minutes",
    "delivery": "5 minutes",
    "fleet": "5 minutes",
    "waiting": "3 minutes",
    "available": "3 minutes",
    "delivery_baseline": "5 minutes",
}

# Sketches of distinct counts have 2 ** this many registers: a standard error of about 1.6%.
SKETCH_BITS = 12


def _watermarked(df: DataFrame, delay: str | None, time_col: str = "event_time") -> DataFrame:
    if df.isStreaming and delay:
        return df.withWatermark(time_col, delay)
    return df


def _window(duration: str, slide: str | None = None, time_col: str = "event_time") -> Column:
    w = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return w.alias("_w")


def _bounds(with_end: bool = True) -> list[Column]:
    cols = [F.col("_w.start").alias("window_start")]
    if with_end:
        cols.append(F.col("_w.end").alias("window_end"))
    return cols


def distinct_count(df: DataFrame, column: str | Column, exact: bool = True) -> Column:
    """Distinct count that works on batch and streaming frames alike."""
    c = F.col(column) if isinstance(column, str) else column
    if not exact:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS))
    if df.isStreaming:
        return F.size(F.collect_set(c)).cast("long")
    return F.count_distinct(c)


def revenue_windows(orders: DataFrame, event_types: Sequence[str] | None = None,
                    duration: str = "5 minutes",
                    watermark: str | None = WATERMARKS["revenue"],
                    dedup: str = "flag") -> DataFrame:
    """Revenue, order and fee measures per zone and platform in tumbling windows.

    Every event type counts by default, so a completed order's value counts once per lifecycle
    event, as the source dashboard does; pass ``event_types=["ORDER_PLACED"]`` for true order
    revenue. Money is summed in integer cents and rounded once, exactly.
    """
    df = clean_events(orders, dedup)
    if event_types:
        df = select_events(df, event_types)
    df = _watermarked(df, watermark)
    agg = df.groupBy(_window(duration), "zone_id", "platform").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value_cents").alias("_value"),
        F.sum("delivery_fee_cents").alias("_fee"),
        F.count_if(F.col("payment_method") == "CASH").alias("cash_orders"),
    )
    return agg.select(
        *_bounds(), "zone_id", "platform", "order_count",
        round_ratio("_value", "100", 2).alias("total_revenue_eur"),
        round_ratio("_value", "100 * order_count", 2).alias("avg_order_value_eur"),
        round_ratio("_fee", "100", 2).alias("total_delivery_fees_eur"),
        round_ratio("100 * _fee", one_if_zero_sql("_value"), 2).alias("fee_to_revenue_pct"),
        "cash_orders",
    )


def late_window_revisions(orders: DataFrame, duration: str = "5 minutes",
                          publish_after: str = WATERMARKS["revenue"]) -> DataFrame:
    """Revenue windows that late events changed after publication, with both values.

    A window is published ``publish_after`` its end; rows that arrive at that moment or later are late.
    Groups are those of :func:`revenue_windows`. Only groups with a late row appear. ``complete_at`` is
    the arrival of the last row.
    """
    df = clean_events(orders).withColumn("_w", F.window("event_time", duration))
    on_time = F.col("ingestion_time") < F.col("_w.end") + F.expr(f"INTERVAL {publish_after}")
    value = F.col("order_value_cents")
    agg = df.groupBy("_w", "zone_id", "platform").agg(
        F.count_if(on_time).alias("published_count"), F.count(F.lit(1)).alias("final_count"),
        (F.coalesce(F.sum(F.when(on_time, value)), F.lit(0)) / 100.0).alias("published_revenue_eur"),
        (F.sum(value) / 100.0).alias("final_revenue_eur"), F.max("ingestion_time").alias("complete_at"))
    return agg.filter("published_count < final_count").select(
        *_bounds(with_end=False), "zone_id", "platform", "published_count", "final_count",
        "published_revenue_eur", "final_revenue_eur", "complete_at")


def cancellation_windows(orders: DataFrame, duration: str = "10 minutes", slide: str = "5 minutes",
                         customer_reasons: Sequence[str] = ("CUSTOMER_REQUEST",),
                         restaurant_reasons: Sequence[str] = ("RESTAURANT_CLOSED",),
                         watermark: str | None = WATERMARKS["cancellation"],
                         dedup: str = "flag") -> DataFrame:
    """Placed and cancelled orders and the cancellation rate per zone in sliding windows.

    Each event falls in ``duration / slide`` windows. The rate divides by 1 when nothing was
    placed, so it can exceed 100. Reason lists are arguments because feeds name reasons
    differently.
    """
    df = select_events(clean_events(orders, dedup), [S.PLACED, S.CANCELLED])
    df = _watermarked(df, watermark)
    cancelled = F.col("event_type") == S.CANCELLED
    reason = F.col("cancellation_reason")
    agg = df.groupBy(_window(duration, slide), "zone_id").agg(
        F.count_if(F.col("event_type") == S.PLACED).alias("orders_placed"),
        F.count_if(cancelled).alias("orders_cancelled"),
        F.count_if(cancelled & reason.isin(list(customer_reasons))).alias("cancelled_by_customer"),
        F.count_if(cancelled & reason.isin(list(restaurant_reasons))).alias("cancelled_restaurant"),
    )
    return agg.select(
        *_bounds(), "zone_id", "orders_placed", "orders_cancelled", "cancelled_by_customer",
        "cancelled_restaurant",
        round_ratio("100 * orders_cancelled", one_if_zero_sql("orders_placed"), 2)
        .alias("cancellation_rate_pct"),
    )


def delivery_windows(orders: DataFrame, duration: str = "15 minutes",
                     watermark: str | None = WATERMARKS["delivery"],
                     dedup: str = "flag") -> DataFrame:
    """Delivery count, mean delivery and prep minutes, mean rating and late deliveries per zone.

    Input is :func:`valid_deliveries`. Prep time is not range-checked; means skip nulls and are
    null when every value is null. A delivery is late when both times are known and the actual
    time is after the estimate.
    """
    df = _watermarked(valid_deliveries(clean_events(orders, dedup)), watermark)
    agg = df.groupBy(_window(duration), "zone_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_duration_seconds").alias("_dsum"),
        F.sum("prep_duration_seconds").alias("_psum"),
        F.count("prep_duration_seconds").alias("_pcnt"),
        F.sum("customer_rating").alias("_rsum"),
        F.count("customer_rating").alias("_rcnt"),
        F.count_if(F.col("actual_delivery_time") > F.col("estimated_delivery_time"))
        .alias("late_deliveries"),
    )
    return agg.select(
        *_bounds(), "zone_id", "delivered_orders",
        round_ratio("_dsum", "60 * delivered_orders", 2).alias("avg_delivery_min"),
        round_ratio("_psum", "60 * _pcnt", 2).alias("avg_prep_min"),
        round_ratio("_rsum", "_rcnt", 2).alias("avg_customer_rating"),
        "late_deliveries",
    )


def fleet_windows(pings: DataFrame, exact: bool = True, duration: str = "15 minutes",
                  low_battery_pct: int = TH.LOW_BATTERY_PCT,
                  watermark: str | None = WATERMARKS["fleet"],
                  dedup: str = "flag") -> DataFrame:
    """Courier count, status mix, battery and signal alerts and mean speed per zone and vehicle.

    ``exact=False`` counts couriers with a HyperLogLog++ sketch, which keeps streaming state small.
    Mean speed includes anomalous speeds; it is computed from exact micro-km/h sums.
    """
    df = _watermarked(clean_events(pings, dedup), watermark)
    status = F.col("courier_status")
    agg = df.groupBy(_window(duration), "zone_id", "vehicle_type").agg(
        distinct_count(df, "courier_id", exact).alias("unique_couriers"),
        F.count(F.lit(1)).alias("total_pings"),
        F.count_if(status == S.IDLE).alias("pings_idle"),
        F.count_if(status == S.DELIVERING).alias("pings_delivering"),
        F.count_if(status == S.PICKUP).alias("pings_on_pickup"),
        F.count_if(status == S.OFFLINE).alias("pings_offline"),
        F.count_if(F.col("battery_pct") < low_battery_pct).alias("low_battery_pings"),
        F.count_if(F.col("network_type") == "NO_SIGNAL").alias("no_signal_pings"),
        F.sum(F.expr(scaled_long_sql("speed_kmh", 6))).alias("_speed_micro"),
        F.count("speed_kmh").alias("_speed_n"),
        F.sum("battery_pct").alias("_battery"),
        F.count("battery_pct").alias("_battery_n"),
    )
    return agg.select(
        *_bounds(), "zone_id", "vehicle_type", "unique_couriers", "total_pings", "pings_idle",
        "pings_delivering", "pings_on_pickup", "pings_offline", "low_battery_pings",
        "no_signal_pings",
        round_ratio("_speed_micro", "1000000 * _speed_n", 2).alias("avg_speed_kmh"),
        round_ratio("_battery", "_battery_n", 1).alias("avg_battery_pct"),
    )


def waiting_windows(orders: DataFrame, duration: str = "5 minutes",
                    watermark: str | None = WATERMARKS["waiting"],
                    dedup: str = "flag") -> DataFrame:
    """Demand side: events of orders waiting for a courier (placed, confirmed, preparing) per
    zone. Counts events, not distinct orders. No ``window_end`` column."""
    df = _watermarked(select_events(clean_events(orders, dedup), S.WAITING_EVENT_TYPES), watermark)
    agg = df.groupBy(_window(duration), "zone_id").agg(F.count(F.lit(1)).alias("orders_waiting"))
    return agg.select(*_bounds(with_end=False), "zone_id", "orders_waiting")


def available_windows(pings: DataFrame, exact: bool = True, duration: str = "5 minutes",
                      watermark: str | None = WATERMARKS["available"],
                      dedup: str = "flag") -> DataFrame:
    """Supply side: distinct idle couriers per zone. No ``window_end`` column."""
    df = clean_events(pings, dedup).filter(F.col("courier_status") == S.IDLE)
    df = _watermarked(df, watermark)
    agg = df.groupBy(_window(duration), "zone_id").agg(
        distinct_count(df, "courier_id", exact).alias("couriers_available"))
    return agg.select(*_bounds(with_end=False), "zone_id", "couriers_available")


def delivery_baseline_windows(orders: DataFrame, duration: str = "5 minutes",
                              watermark: str | None = WATERMARKS["delivery_baseline"],
                              dedup: str = "flag") -> DataFrame:
    """Delivery count and mean delivery minutes per zone: the baseline for spike detection."""
    df = _watermarked(valid_deliveries(clean_events(orders, dedup)), watermark)
    agg = df.groupBy(_window(duration), "zone_id").agg(
        F.count(F.lit(1)).alias("delivered_count"),
        F.sum("delivery_duration_seconds").alias("_dsum"),
    )
    return agg.select(
        *_bounds(), "zone_id", "delivered_count",
        round_ratio("_dsum", "60 * delivered_count", 2).alias("avg_delivery_min"),
    )


def courier_utilisation(pings: DataFrame, duration: str = "15 minutes",
                        watermark: str | None = WATERMARKS["fleet"],
                        dedup: str = "flag") -> DataFrame:
    """Delivering against idle pings per zone; utilisation is null when there are no idle pings.
    Windows with only pickup or offline pings still appear, with zeros."""
    df = _watermarked(clean_events(pings, dedup), watermark)
    status = F.col("courier_status")
    agg = df.groupBy(_window(duration), "zone_id").agg(
        F.count_if(status == S.DELIVERING).alias("delivering_pings"),
        F.count_if(status == S.IDLE).alias("idle_pings"),
    )
    return agg.select(*_bounds(), "zone_id", "delivering_pings", "idle_pings",
                      round_ratio("delivering_pings", "idle_pings", 2).alias("utilisation"))


def demand_heatmap(orders: DataFrame, duration: str = "15 minutes", slide: str = "5 minutes",
                   watermark: str | None = WATERMARKS["waiting"],
                   dedup: str = "flag") -> DataFrame:
    """Distinct placed orders per zone in sliding windows, for a demand heatmap."""
    df = _watermarked(select_events(clean_events(orders, dedup), [S.PLACED]), watermark)
    agg = df.groupBy(_window(duration, slide), "zone_id").agg(
        distinct_count(df, "order_id").alias("placed_orders"))
    return agg.select(*_bounds(), "zone_id", "placed_orders")


def active_couriers(pings: DataFrame, duration: str = "15 minutes",
                    watermark: str | None = WATERMARKS["fleet"],
                    dedup: str = "flag") -> DataFrame:
    """Exact distinct delivering couriers per window over all zones."""
    df = clean_events(pings, dedup).filter(F.col("courier_status") == S.DELIVERING)
    df = _watermarked(df, watermark)
    agg = df.groupBy(_window(duration)).agg(
        distinct_count(df, "courier_id").alias("delivering_couriers"))
    return agg.select(*_bounds(with_end=False), "delivering_couriers")


def feed_throughput(orders: DataFrame, pings: DataFrame, every: str = "10 seconds") -> DataFrame:
    """Raw messages per arrival interval (``ingestion_time``) for each feed; for pings also the
    distinct online (not offline) and total couriers. Flagged copies count: this is traffic.

    The two courier counts come from one two-level aggregation: first per (interval, courier),
    then per interval, instead of two distinct aggregates that would duplicate every row.
    """
    order_rate = orders.groupBy(_window(every, time_col="ingestion_time")).agg(
        F.count(F.lit(1)).alias("messages"))
    per_courier = pings.groupBy(_window(every, time_col="ingestion_time"), "courier_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("courier_status") != S.OFFLINE).cast("int")).alias("_online"))
    ping_rate = per_courier.groupBy("_w").agg(
        F.sum("_n").alias("messages"),
        F.count_if(F.col("_online") == 1).alias("online_couriers"),
        F.count("courier_id").alias("total_couriers"))
    return order_rate.select(
        F.lit("orders").alias("feed"), F.col("_w.start").alias("window_start"), "messages",
        F.lit(None).cast("long").alias("online_couriers"),
        F.lit(None).cast("long").alias("total_couriers"),
    ).unionByName(ping_rate.select(
        F.lit("pings").alias("feed"), F.col("_w.start").alias("window_start"), "messages",
        "online_couriers", "total_couriers"))
