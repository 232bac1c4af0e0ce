"""Dashboard figures, per-zone joins and top-k reports over the cleaned feeds.

Single-row figures are global aggregates (partial aggregation in every task, one tiny final
merge). Per-zone joins combine two aggregated sides, never raw events. Where a scalar from one
aggregate is needed beside another (the latest event time in the surge score), it is a scalar
subquery: Spark evaluates it once and inlines the value, with no join at all.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import as_utc, band, one_if_zero_sql, utc_hour
from courierlens.functions.stats import approx_quantiles, exact_quantiles
from courierlens.operators.clean import drop_flagged, speed_class


def headline_kpis(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """One row: orders placed, their revenue, cancellation rate, delivering couriers and mean
    delivery minutes (impossible durations included). Exactly one row even for empty inputs."""
    et = F.col("event_type")
    o = drop_flagged(orders).agg(
        F.count_if(et == S.PLACED).alias("orders_placed"),
        F.sum(F.when(et == S.PLACED, F.col("order_value_cents"))).alias("_rev"),
        F.count_if(et == S.CANCELLED).alias("_cancelled"),
        F.avg(F.when(et == S.DELIVERED, F.col("delivery_duration_seconds"))).alias("_dur"),
    )
    p = drop_flagged(pings).agg(F.count_distinct(
        F.when(F.col("courier_status") == S.DELIVERING, F.col("courier_id"))).alias("active_couriers"))
    # Both sides are global aggregates of exactly one row; the ping figure is a scalar subquery.
    return orders.sparkSession.sql(
        "SELECT orders_placed, coalesce(_rev, 0) / 100.0D AS revenue_eur,"
        " 100.0D * _cancelled / greatest(orders_placed, 1) AS cancel_rate_pct,"
        " (SELECT active_couriers FROM {p}) AS active_couriers,"
        " _dur / 60.0D AS avg_delivery_min FROM {o}", o=o, p=p)


def feed_freshness(orders: DataFrame, now: datetime, live_minutes: int = TH.LIVE_MINUTES) -> DataFrame:
    """Latest event time, its age in whole minutes at ``now`` (truncated toward zero) and a
    'Live', 'Stale' or 'No data' label."""
    latest = drop_flagged(orders).agg(F.max("event_time").alias("latest_event_time"))
    age_micros = F.unix_micros(F.lit(as_utc(now))) - F.unix_micros(F.col("latest_event_time"))
    age = (age_micros / F.lit(60_000_000)).cast("long")
    return latest.select(
        "latest_event_time", age.alias("age_min"),
        F.when(F.col("latest_event_time").isNull(), F.lit("No data"))
        .when(age < live_minutes, F.lit("Live")).otherwise(F.lit("Stale")).alias("status"),
    )


def _placed(orders: DataFrame) -> DataFrame:
    return drop_flagged(orders).filter(F.col("event_type") == S.PLACED)


def orders_per_hour(orders: DataFrame) -> DataFrame:
    """Placed orders per UTC hour."""
    return (_placed(orders).groupBy(utc_hour("event_time").alias("event_hour"))
            .agg(F.count(F.lit(1)).alias("placed_orders")))


def revenue_per_hour(orders: DataFrame) -> DataFrame:
    """Placed order value in euros per UTC hour."""
    return (_placed(orders).groupBy(utc_hour("event_time").alias("event_hour"))
            .agg((F.sum("order_value_cents") / F.lit(100.0)).alias("revenue_eur")))


def orders_by_zone(orders: DataFrame) -> DataFrame:
    """Placed orders per zone."""
    return _placed(orders).groupBy("zone_id").agg(F.count(F.lit(1)).alias("placed_orders"))


def cancellation_reasons(orders: DataFrame) -> DataFrame:
    """Count and percentage share of each non-null cancellation reason (exact strings)."""
    cancelled = drop_flagged(orders).filter(
        (F.col("event_type") == S.CANCELLED) & F.col("cancellation_reason").isNotNull())
    counts = cancelled.groupBy("cancellation_reason").agg(F.count(F.lit(1)).alias("cancellations"))
    total = cancelled.agg(F.count(F.lit(1)).alias("n"))
    spark = orders.sparkSession
    return spark.sql(
        "SELECT cancellation_reason, cancellations,"
        " 100.0D * cancellations / (SELECT n FROM {total}) AS share_pct FROM {counts}",
        counts=counts, total=total)


def fleet_status_by_zone(pings: DataFrame) -> DataFrame:
    """Exact distinct couriers per zone and status; a courier counts under every status seen."""
    return (drop_flagged(pings).groupBy("zone_id", "courier_status")
            .agg(F.count_distinct("courier_id").alias("couriers")))


def prep_times(orders: DataFrame, min_minutes: float = 0.0, max_minutes: float = 60.0,
               with_restaurant: bool = False) -> DataFrame:
    """Prep minutes per order: each preparing event paired with each pickup event of the order.

    Kept when strictly between ``min_minutes`` and ``max_minutes``; zone (and restaurant) come from
    the preparing event. Repeated steps multiply the pairs. Adaptive execution splits a skewed
    ``order_id`` partition of this equi-join.
    """
    clean = drop_flagged(orders)
    extra = ["restaurant_id"] if with_restaurant else []
    prep = clean.filter(F.col("event_type") == S.PREPARING).select(
        "order_id", "zone_id", *extra, F.col("event_time").alias("t_preparing"))
    pick = clean.filter(F.col("event_type") == S.PICKED_UP).select(
        "order_id", F.col("event_time").alias("t_picked_up"))
    minutes = ((F.unix_micros("t_picked_up") - F.unix_micros("t_preparing")) / F.lit(60_000_000.0))
    pairs = prep.join(pick, "order_id").select(
        "order_id", "zone_id", *extra, "t_preparing", "t_picked_up", minutes.alias("prep_min"))
    return pairs.filter((F.col("prep_min") > min_minutes) & (F.col("prep_min") < max_minutes))


def prep_percentiles(prep: DataFrame, exact: bool = True) -> DataFrame:
    """p50 and p90 of prep minutes per zone: exact and interpolated, or sketch-based."""
    qs = {"p50": 0.5, "p90": 0.9}
    if exact:
        return exact_quantiles(prep, ["zone_id"], "prep_min", qs).drop("_n", "_max")
    return approx_quantiles(prep, ["zone_id"], "prep_min", qs)


def speed_histogram(pings: DataFrame, limit: float = TH.SPEED_LIMIT_KMH, normal_width: float = 5.0,
                    anomalous_width: float = 10.0) -> DataFrame:
    """Ping counts per speed class and bin: 5 km/h bins for normal speeds, 10 for anomalous."""
    cls = speed_class(limit)
    width = F.when(F.col("speed_kmh") <= F.lit(limit), F.lit(normal_width)).otherwise(
        F.lit(anomalous_width))
    start = (F.floor(F.col("speed_kmh") / width) * width).cast("double")
    binned = drop_flagged(pings).select(cls.alias("speed_class"), start.alias("bin_start"),
                                        width.alias("_width"))
    return (binned.groupBy("speed_class", "bin_start", "_width")
            .agg(F.count(F.lit(1)).alias("pings"))
            .select("speed_class", "bin_start", (F.col("bin_start") + F.col("_width")).alias("bin_end"),
                    "pings"))


def speed_anomaly_share(pings: DataFrame, limit: float = TH.SPEED_LIMIT_KMH) -> DataFrame:
    """Count and percent of pings above ``limit`` km/h, with a colour band."""
    agg = drop_flagged(pings).agg(
        F.count_if(F.col("speed_kmh") > F.lit(limit)).alias("anomalous_pings"),
        F.count(F.lit(1)).alias("total_pings"))
    pct = F.lit(100.0) * F.col("anomalous_pings") / F.greatest(F.col("total_pings"), F.lit(1))
    return agg.select("anomalous_pings", "total_pings", pct.alias("anomalous_pct"),
                      band(pct, *TH.SPEED_ANOMALY_BANDS).alias("band"))


def _idle_couriers_by_zone(pings: DataFrame) -> DataFrame:
    return (drop_flagged(pings).filter(F.col("courier_status") == S.IDLE)
            .groupBy("zone_id").agg(F.count_distinct("courier_id").alias("idle_couriers")))


def awaiting_vs_idle(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Per zone: courier-assignment events beside distinct idle couriers; a missing side is 0."""
    awaiting = (drop_flagged(orders).filter(F.col("event_type") == S.ASSIGNED)
                .groupBy("zone_id").agg(F.count(F.lit(1)).alias("orders_awaiting")))
    joined = awaiting.join(_idle_couriers_by_zone(pings), "zone_id", "full")
    return joined.select("zone_id",
                         F.coalesce("orders_awaiting", F.lit(0)).cast("long").alias("orders_awaiting"),
                         F.coalesce("idle_couriers", F.lit(0)).cast("long").alias("idle_couriers"))


def zone_cancel_rate(orders: DataFrame, fraud_pct: float = TH.FRAUD_CANCEL_PCT) -> DataFrame:
    """Cancellation percent per zone over all time and the fraud signal above ``fraud_pct``."""
    rows = drop_flagged(orders).filter(F.col("event_type").isin(S.PLACED, S.CANCELLED))
    agg = rows.groupBy("zone_id").agg(
        F.count_if(F.col("event_type") == S.PLACED).alias("placed"),
        F.count_if(F.col("event_type") == S.CANCELLED).alias("cancelled"))
    pct = F.lit(100.0) * F.col("cancelled") / F.expr(one_if_zero_sql("placed"))
    return agg.select("zone_id", "placed", "cancelled", pct.alias("cancel_pct"),
                      (pct > F.lit(fraud_pct)).alias("fraud_signal"))


def surge_score(orders: DataFrame, pings: DataFrame, minutes: int = TH.SURGE_MINUTES,
                no_supply_divisor: float = TH.SURGE_NO_SUPPLY_DIVISOR, supply_minutes: int | None = None) -> DataFrame:
    """Per zone: orders placed in the last ``minutes`` of data (since the latest order event of
    any type) divided by distinct idle couriers, with a band. Idle couriers are counted over all
    pings by default, as the source dashboard does; ``supply_minutes`` limits them to the same
    kind of recent period."""
    clean = drop_flagged(orders)
    spark = orders.sparkSession
    if supply_minutes is not None:
        pings = spark.sql(
            "SELECT * FROM {p} WHERE event_time >= (SELECT max(event_time) FROM {o})"
            f" - INTERVAL {int(supply_minutes)} MINUTES", p=pings, o=clean)
    recent = spark.sql(
        "SELECT zone_id, count(*) AS recent_orders FROM {o}"
        " WHERE event_type = 'ORDER_PLACED'"
        f" AND event_time >= (SELECT max(event_time) FROM {{o}}) - INTERVAL {int(minutes)} MINUTES"
        " GROUP BY zone_id", o=clean)
    joined = recent.join(_idle_couriers_by_zone(pings), "zone_id", "full").select(
        "zone_id",
        F.coalesce("recent_orders", F.lit(0)).cast("long").alias("recent_orders"),
        F.coalesce("idle_couriers", F.lit(0)).cast("long").alias("idle_couriers"))
    score = F.col("recent_orders") / F.when(F.col("idle_couriers") == 0, F.lit(no_supply_divisor)) \
        .otherwise(F.col("idle_couriers").cast("double"))
    return joined.select("*", score.alias("surge_score"),
                         band(score, *TH.SURGE_BANDS).alias("status"))


def latest_events(orders: DataFrame, pings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest events over both feeds (ties: smaller event_id, unflagged first)."""
    o = orders.select(F.lit("orders").alias("feed"), "event_id", "event_time", "zone_id",
                      F.col("event_type").alias("kind"), "is_duplicate")
    p = pings.select(F.lit("pings").alias("feed"), "event_id", "event_time", "zone_id",
                     F.col("courier_status").alias("kind"), "is_duplicate")
    return (o.unionByName(p)
            .orderBy(F.col("event_time").desc(), F.col("event_id").asc(),
                     F.col("is_duplicate").asc_nulls_first())
            .limit(n))


# Measure each window table is ranked by on the live leaderboard.
LEADERBOARD_MEASURES = {
    "revenue": "total_revenue_eur",
    "cancellation": "cancellation_rate_pct",
    "delivery": "avg_delivery_min",
}


def _key_columns(w: DataFrame) -> list[str]:
    return [c for c in ("zone_id", "platform", "vehicle_type") if c in w.columns]


def window_leaderboard(w: DataFrame, by: str | None = "total_revenue_eur", n: int = 10) -> DataFrame:
    """Newest window first, then ``by`` descending, then the keys; the first ``n`` rows.

    With ``by=None`` (the fleet table) windows are ordered by start and keys only.
    """
    order = [F.col("window_start").desc()]
    if by:
        order.append(F.col(by).desc())
    return w.orderBy(*order, *_key_columns(w)).limit(n)


def top_windows(w: DataFrame, measure: str = "cancellation_rate_pct", n: int = 10) -> DataFrame:
    """The ``n`` windows with the highest ``measure`` (ties: earlier window, then keys)."""
    return w.orderBy(F.col(measure).desc(), "window_start", *_key_columns(w)).limit(n)


def top_zone(df: DataFrame, measure: str) -> DataFrame:
    """The row with the highest ``measure`` (ties: smaller zone_id); no row for no input."""
    return df.orderBy(F.col(measure).desc(), "zone_id").limit(1)


def worst_zone(percentiles: DataFrame) -> DataFrame:
    """The zone with the widest p90 - p50 gap of prep minutes."""
    return top_zone(percentiles.select("zone_id", "p50", "p90",
                                       (F.col("p90") - F.col("p50")).alias("gap")), "gap")


def earliest_events(df: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` rows by event time (ties: smaller event_id, unflagged first)."""
    return df.orderBy("event_time", "event_id", F.col("is_duplicate").asc_nulls_first()).limit(n)


def zone_alerts(percentiles: DataFrame, cancel_rates: DataFrame, surges: DataFrame) -> DataFrame:
    """The worst zone by prep-time gap, cancellation percent and surge, and whether that is alarming.

    The inputs are the rows of ``prep_percentiles``, ``zone_cancel_rate`` and ``surge_score``. The gap
    has no limit; an input without rows gives no row.
    """
    never = F.lit(False)
    measures = [("prep_gap", percentiles, F.col("p90") - F.col("p50"), lambda v: never),
                ("cancel_pct", cancel_rates, F.col("cancel_pct"), lambda v: v > TH.FRAUD_CANCEL_PCT),
                ("surge_score", surges, F.col("surge_score"), lambda v: v > TH.SURGE_ALERT)]
    worst = [top_zone(df.select(F.lit(name).alias("measure"), "zone_id", value.alias("value")), "value")
             .withColumn("is_alert", alarming(F.col("value"))) for name, df, value, alarming in measures]
    return reduce(DataFrame.unionByName, worst)


def metric_leaderboards(revenue: DataFrame, cancellations: DataFrame, deliveries: DataFrame,
                        fleet: DataFrame) -> DataFrame:
    """The newest windows of the four window metrics, and the worst cancellation and delivery windows.

    One row per board and position. Ties go to the earlier window, then to the smaller zone and segment.
    """
    boards = [("latest_revenue", revenue, "platform", "total_revenue_eur", True, 10),
              ("latest_cancellations", cancellations, None, "cancellation_rate_pct", True, 10),
              ("latest_deliveries", deliveries, None, "avg_delivery_min", True, 10),
              ("latest_fleet", fleet, "vehicle_type", "unique_couriers", True, 20),
              ("top_cancellations", cancellations, None, "cancellation_rate_pct", False, 10),
              ("top_deliveries", deliveries, None, "avg_delivery_min", False, 10)]
    out = []
    for board, windows, segment, measure, newest, n in boards:
        rows = windows.select(F.lit(board).alias("board"), "window_start", "zone_id",
                              (F.col(segment) if segment else F.lit("all")).alias("segment"),
                              F.col(measure).cast("double").alias("value"))
        order = [F.desc("window_start")] if newest else []
        order += [] if board == "latest_fleet" else [F.desc("value")]
        order += ["window_start", "zone_id", "segment"]
        first = rows.orderBy(*order).limit(n)
        out.append(first.withColumn("position", F.row_number().over(Window.partitionBy("board").orderBy(*order))))
    return reduce(DataFrame.unionByName, out).select("board", "position", "window_start", "zone_id", "segment", "value")
