"""Data-quality measures: duplicates, arrival delay, SLA breaches and tagged anomalies.

Each feed is read in one pass: the per-feed figures are conditional counts inside one global
aggregate, and the anomaly table tags each qualifying row with an array of tags that is exploded,
rather than scanning the feed once per tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import delay_millis, non_empty, not_flagged, utc_hour
from courierlens.functions.stats import approx_quantiles, exact_quantiles
from courierlens.operators.clean import drop_flagged

LATE_MILLIS = TH.LATE_MILLIS


def _feeds(orders: DataFrame, pings: DataFrame, *columns: str) -> DataFrame:
    cols = list(columns)
    return (orders.select(F.lit("orders").alias("feed"), *cols)
            .unionByName(pings.select(F.lit("pings").alias("feed"), *cols)))


def _pct(part: str, whole: str):
    return F.lit(100.0) * F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _per_feed(orders: DataFrame, pings: DataFrame, summarise) -> DataFrame:
    """Apply a one-row global summary to each feed: one row per feed even for an empty table."""
    return (summarise(orders).select(F.lit("orders").alias("feed"), "*")
            .unionByName(summarise(pings).select(F.lit("pings").alias("feed"), "*")))


def duplicate_rate(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Rows and percent flagged as producer retries, per raw feed (a null flag is not flagged)."""
    def summarise(df):
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("is_duplicate")).alias("flagged"))
        return agg.select("rows", "flagged", _pct("flagged", "rows").alias("flagged_pct"))
    return _per_feed(orders, pings, summarise)


def late_arrival_rate(orders: DataFrame, pings: DataFrame, late_millis: int = LATE_MILLIS) -> DataFrame:
    """Percent of unflagged events that arrived more than ``late_millis`` after they happened."""
    def summarise(df):
        agg = drop_flagged(df).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_millis() > late_millis).alias("late_rows"))
        return agg.select("rows", "late_rows", _pct("late_rows", "rows").alias("late_pct"))
    return _per_feed(orders, pings, summarise)


def edge_case_summary(orders: DataFrame, late_millis: int = LATE_MILLIS) -> DataFrame:
    """One pass over the raw order feed: rows, flagged duplicates, late arrivals, cancellations."""
    return orders.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicates"),
        F.count_if(delay_millis() > late_millis).alias("late"),
        F.count_if(F.col("event_type") == S.CANCELLED).alias("cancelled"))


def data_quality_report(orders: DataFrame, pings: DataFrame,
                        max_duplicate_pct: float = TH.MAX_DUPLICATE_PCT,
                        max_late_pct: float = TH.MAX_LATE_PCT, late_millis: int = LATE_MILLIS) -> DataFrame:
    """Per feed: duplicate share over all rows and late share over unflagged rows, checked
    against the targets (under 1% duplicates, under 5% late)."""
    def summarise(df):
        keep = not_flagged()
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_duplicate")).alias("_dups"),
            F.count_if(keep).alias("_kept"),
            F.count_if(keep & (delay_millis() > late_millis)).alias("_late"))
        dup, late = _pct("_dups", "rows"), _pct("_late", "_kept")
        return agg.select(
            "rows", dup.alias("duplicate_pct"), late.alias("late_pct"),
            (dup < max_duplicate_pct).alias("duplicates_ok"), (late < max_late_pct).alias("late_ok"),
            ((dup < max_duplicate_pct) & (late < max_late_pct)).alias("passed"))
    return _per_feed(orders, pings, summarise)


def _delays(orders: DataFrame, pings: DataFrame) -> DataFrame:
    both = _feeds(orders, pings, "event_time", "ingestion_time")
    return both.select("feed", (delay_millis() / F.lit(1000.0)).alias("delay_s"))


def delay_distribution(orders: DataFrame, pings: DataFrame, exact: bool = True) -> DataFrame:
    """Arrival-delay distribution per feed in seconds: p50, p90, p99 and max.

    A feed without rows has a row count of 0 and nulls. Exact quantiles are interpolated at position q * (n - 1); ``exact=False`` returns sketch
    values whose rank is within 0.001 * n of the exact rank.
    """
    feeds = orders.sparkSession.range(2).select(F.when(F.col("id") == 0, "orders").otherwise("pings").alias("feed"))
    delays = _delays(orders, pings)
    qs = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    if exact:
        q = exact_quantiles(delays, ["feed"], "delay_s", qs, bucket_width=1.0)
        return feeds.join(q, "feed", "left").select("feed", F.coalesce("_n", F.lit(0)).alias("rows"), *qs,
                                                    F.col("_max").alias("max_s"))
    approx = approx_quantiles(delays, ["feed"], "delay_s", qs, accuracy=100_000)
    totals = delays.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"), F.max("delay_s").alias("max_s"))
    return feeds.join(approx, "feed", "left").join(totals, "feed", "left").select(
        "feed", F.coalesce("rows", F.lit(0)).alias("rows"), *qs, "max_s")


def sla_breaches(orders: DataFrame, grace_millis: int = TH.SLA_GRACE_MILLIS) -> DataFrame:
    """Deliveries that arrived more than the grace period (10 minutes) after the estimate."""
    est, act = F.col("estimated_delivery_time"), F.col("actual_delivery_time")
    rows = drop_flagged(orders).filter(
        (F.col("event_type") == S.DELIVERED) & (act > est + F.lit(grace_millis)))
    return rows.select(
        "event_id", "order_id", "zone_id", "courier_id", "restaurant_id",
        F.timestamp_millis(est).alias("estimated_at"), F.timestamp_millis(act).alias("delivered_at"),
        ((act - est) / F.lit(60_000.0)).alias("breach_min"))


def anomaly_events(orders: DataFrame, pings: DataFrame,
                   max_duration_s: int = TH.MAX_DURATION_SECONDS,
                   max_speed_kmh: float = TH.IMPOSSIBLE_SPEED_KMH) -> DataFrame:
    """One tagged table of impossible durations, impossible speeds and couriers going offline
    mid-delivery. A row carrying two anomalies appears once per tag."""
    prep, dur = F.col("prep_duration_seconds"), F.col("delivery_duration_seconds")
    bad_prep = (prep < 0) | (prep > max_duration_s)
    bad_dur = (dur < 0) | (dur > max_duration_s)
    order_tags = F.array_compact(F.array(F.when(bad_prep, F.lit("prep_duration")),
                                         F.when(bad_dur, F.lit("delivery_duration"))))
    o = (drop_flagged(orders).filter(bad_prep | bad_dur)
         .select("*", F.explode(order_tags).alias("anomaly_type"))
         .select("anomaly_type", F.lit("orders").alias("feed"), "event_id", "event_time", "zone_id",
                 "courier_id", "order_id",
                 F.when(F.col("anomaly_type") == "prep_duration", prep).otherwise(dur)
                 .cast("double").alias("value")))
    fast = F.col("speed_kmh") > F.lit(max_speed_kmh)
    offline = (F.col("courier_status") == S.OFFLINE) & non_empty("order_id")
    ping_tags = F.array_compact(F.array(F.when(fast, F.lit("speed")),
                                        F.when(offline, F.lit("offline_mid_delivery"))))
    p = (drop_flagged(pings).filter(fast | offline)
         .select("*", F.explode(ping_tags).alias("anomaly_type"))
         .select("anomaly_type", F.lit("pings").alias("feed"), "event_id", "event_time", "zone_id",
                 "courier_id", "order_id",
                 F.when(F.col("anomaly_type") == "speed", F.col("speed_kmh"))
                 .otherwise(F.col("battery_pct").cast("double")).alias("value")))
    return o.unionByName(p)


def watermark_coverage(orders: DataFrame, pings: DataFrame,
                       delays_minutes: tuple[int, ...] = (2, 3, 5, 15)) -> DataFrame:
    """Per feed and candidate watermark delay: how many unflagged events arrive within it.

    A streaming window keeps an event only if it arrives before the watermark passes its window,
    so the share of events whose arrival delay is within the delay estimates what each window
    metric's watermark (2, 3 or 5 minutes) keeps, and what a longer one would add.
    """
    def summarise(df):
        delay = delay_millis()
        counts = drop_flagged(df).agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(delay <= F.lit(m * 60_000)).alias(f"w{m}") for m in delays_minutes])
        stacked = ", ".join(f"{m}, w{m}" for m in delays_minutes)
        return counts.selectExpr(
            "rows", f"stack({len(delays_minutes)}, {stacked}) AS (watermark_minutes, within)")
    both = _per_feed(orders, pings, summarise)
    return both.select("feed", F.col("watermark_minutes").cast("int").alias("watermark_minutes"),
                       "rows", "within", _pct("within", "rows").alias("within_pct"))


def zone_hourly_sla(orders: DataFrame, grace_millis: int = TH.SLA_GRACE_MILLIS) -> DataFrame:
    """Per zone and UTC hour: deliveries with both times known, SLA breaches (more than the grace
    period past the estimate) and the breach percentage."""
    est, act = F.col("estimated_delivery_time"), F.col("actual_delivery_time")
    rows = drop_flagged(orders).filter(
        (F.col("event_type") == S.DELIVERED) & est.isNotNull() & act.isNotNull())
    agg = rows.groupBy("zone_id", utc_hour("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(act > est + F.lit(grace_millis)).alias("breaches"))
    return agg.select("zone_id", "event_hour", "deliveries", "breaches",
                      _pct("breaches", "deliveries").alias("breach_pct"))
