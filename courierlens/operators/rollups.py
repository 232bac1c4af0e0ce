"""Roll-ups, pivots and window comparisons over the window tables.

Inputs here are already aggregated (one row per window and key), so they are small relative to
the event feeds. Rounded window measures are re-read as exact integers of their last decimal
(cents, tenths) before they are summed or averaged, so results do not depend on the order in
which Spark adds partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens import thresholds as TH
from courierlens.functions.exprs import band, one_if_zero_sql, round_ratio, scaled_long_sql


def _scaled(column: str, digits: int):
    return F.expr(scaled_long_sql(column, digits))


def revenue_by_zone_platform(revenue: DataFrame) -> DataFrame:
    """Totals and unweighted means of the revenue windows per zone and platform."""
    agg = revenue.groupBy("zone_id", "platform").agg(
        F.sum("order_count").alias("total_orders"),
        F.sum(_scaled("total_revenue_eur", 2)).alias("_rev"),
        F.sum(_scaled("avg_order_value_eur", 2)).alias("_aov"),
        F.count("avg_order_value_eur").alias("_aov_n"),
        F.sum(_scaled("fee_to_revenue_pct", 2)).alias("_fee"),
        F.count("fee_to_revenue_pct").alias("_fee_n"),
        F.sum("cash_orders").alias("total_cash_orders"),
    )
    return agg.select(
        "zone_id", "platform", "total_orders",
        (F.col("_rev") / F.lit(100.0)).alias("total_revenue_eur"),
        (F.col("_aov") / (F.col("_aov_n") * F.lit(100.0))).alias("avg_order_value_eur"),
        (F.col("_fee") / (F.col("_fee_n") * F.lit(100.0))).alias("avg_fee_pct"),
        "total_cash_orders",
    )


def revenue_by_zone(revenue_rollup: DataFrame) -> DataFrame:
    """Revenue and orders per zone over platforms; means are means of the platform means."""
    agg = revenue_rollup.groupBy("zone_id").agg(
        F.sum(_scaled("total_revenue_eur", 2)).alias("_rev"),
        F.sum("total_orders").alias("total_orders"),
        F.avg("avg_order_value_eur").alias("avg_order_value_eur"),
        F.avg("avg_fee_pct").alias("avg_fee_pct"),
    )
    return agg.select("zone_id", (F.col("_rev") / F.lit(100.0)).alias("total_revenue_eur"),
                      "total_orders", "avg_order_value_eur", "avg_fee_pct")


def pivot_measure(df: DataFrame, row: str, column: str, measure: str,
                  fill: float | None = None, known: Sequence[str] = (),
                  rows: DataFrame | None = None) -> DataFrame:
    """Matrix of ``measure`` with one row per ``row`` value and one column per ``column`` value.

    Columns are the ``known`` domain values (present even when the data lacks them, so the
    report's shape is stable) plus any other value found. They are looked up in ``rows``, the events
    behind ``df``, which takes a scan of one column instead of a second roll-up.
    """
    found = (df if rows is None else rows).select(column).distinct().collect()
    values = sorted(set(known) | {r[0] for r in found if r[0] is not None})
    matrix = df.groupBy(row).pivot(column, values).agg(F.max(measure))
    if fill is not None:
        value_cols = [c for c in matrix.columns if c != row]
        matrix = matrix.fillna(fill, subset=value_cols)
    return matrix


def revenue_pivot(revenue_rollup: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Zone by platform revenue matrix; missing cells are 0. ``events`` as in ``pivot_measure``."""
    return pivot_measure(revenue_rollup, "zone_id", "platform", "total_revenue_eur", fill=0.0,
                         known=S.PLATFORMS, rows=events)


def cancellation_rollup(cancellations: DataFrame) -> DataFrame:
    """Per-zone cancellation totals (as doubles), rate, unexplained remainder and band.

    The sliding windows overlap, so every event counts twice in the totals; the rate is
    unaffected. A zone where nothing was placed gets rate 0.
    """
    agg = cancellations.groupBy("zone_id").agg(
        F.sum("orders_placed").alias("_p"), F.sum("orders_cancelled").alias("_c"),
        F.sum("cancelled_by_customer").alias("_bc"), F.sum("cancelled_restaurant").alias("_br"))
    rate = F.coalesce(round_ratio("100 * _c", "_p", 2), F.lit(0.0))
    return agg.select(
        "zone_id",
        F.col("_p").cast("double").alias("total_placed"),
        F.col("_c").cast("double").alias("total_cancelled"),
        F.col("_bc").cast("double").alias("by_customer"),
        F.col("_br").cast("double").alias("by_restaurant"),
        rate.alias("cancellation_rate_pct"),
        F.greatest(F.col("_c") - F.col("_bc") - F.col("_br"), F.lit(0)).cast("double").alias("other"),
        band(rate, *TH.CANCELLATION_BANDS).alias("band"),
    )


def delivery_rollup(deliveries: DataFrame) -> DataFrame:
    """Per-zone delivery totals, means over windows (null means become 0), late rate and band."""
    agg = deliveries.groupBy("zone_id").agg(
        F.sum("delivered_orders").alias("_d"), F.sum("late_deliveries").alias("_l"),
        F.sum(_scaled("avg_delivery_min", 2)).alias("_dm"), F.count("avg_delivery_min").alias("_dn"),
        F.sum(_scaled("avg_prep_min", 2)).alias("_pm"), F.count("avg_prep_min").alias("_pn"),
        F.sum(_scaled("avg_customer_rating", 2)).alias("_rm"),
        F.count("avg_customer_rating").alias("_rn"),
    )
    late = round_ratio("100 * _l", one_if_zero_sql("_d"), 1)
    return agg.select(
        "zone_id",
        F.col("_d").cast("double").alias("total_delivered"),
        F.coalesce(round_ratio("_dm", "100 * _dn", 2), F.lit(0.0)).alias("avg_delivery_min"),
        F.coalesce(round_ratio("_pm", "100 * _pn", 2), F.lit(0.0)).alias("avg_prep_min"),
        F.coalesce(round_ratio("_rm", "100 * _rn", 2), F.lit(0.0)).alias("avg_rating"),
        F.col("_l").cast("double").alias("total_late"),
        late.alias("late_rate_pct"),
        band(late, *TH.LATE_DELIVERY_BANDS).alias("band"),
    )


def fleet_rollup(fleet: DataFrame) -> DataFrame:
    """Per zone and vehicle: summed status and alert counts, and means over windows of mean speed
    and mean battery rounded to one decimal. A courier counts once per window it appears in."""
    agg = fleet.groupBy("zone_id", "vehicle_type").agg(
        F.sum("unique_couriers").alias("unique_couriers"),
        F.sum("pings_idle").alias("idle"),
        F.sum("pings_delivering").alias("delivering"),
        F.sum("pings_on_pickup").alias("on_pickup"),
        F.sum("pings_offline").alias("offline"),
        F.sum("low_battery_pings").alias("low_battery"),
        F.sum("no_signal_pings").alias("no_signal"),
        F.sum(_scaled("avg_speed_kmh", 2)).alias("_s"), F.count("avg_speed_kmh").alias("_sn"),
        F.sum(_scaled("avg_battery_pct", 1)).alias("_b"), F.count("avg_battery_pct").alias("_bn"),
    )
    return agg.select(
        "zone_id", "vehicle_type", "unique_couriers", "idle", "delivering", "on_pickup",
        "offline", "low_battery", "no_signal",
        round_ratio("_s", "100 * _sn", 1).alias("avg_speed"),
        round_ratio("_b", "10 * _bn", 1).alias("avg_battery"),
    )


def fleet_status_totals(fleet_rollup_rows: DataFrame) -> DataFrame:
    """Per-zone ping totals by courier status, over all vehicle types."""
    return fleet_rollup_rows.groupBy("zone_id").agg(
        *[F.sum(c).alias(c) for c in ("idle", "delivering", "on_pickup", "offline")])


def fleet_alert_totals(fleet_rollup_rows: DataFrame) -> DataFrame:
    """Per-zone totals of low-battery and no-signal pings."""
    return fleet_rollup_rows.groupBy("zone_id").agg(F.sum("low_battery").alias("low_battery"),
                                      F.sum("no_signal").alias("no_signal"))


def fleet_pivot(fleet_rollup_rows: DataFrame, measure: str = "avg_speed", events: DataFrame | None = None) -> DataFrame:
    """Zone by vehicle-type matrix of a rolled-up mean; missing cells stay null."""
    return pivot_measure(fleet_rollup_rows, "zone_id", "vehicle_type", measure, known=S.VEHICLE_TYPES, rows=events)


def delivery_spikes(baseline: DataFrame, factor_num: int = TH.SPIKE_FACTOR[0],
                    factor_den: int = TH.SPIKE_FACTOR[1]) -> DataFrame:
    """Compare each zone's window with its previous non-empty window.

    ``is_anomaly`` when the mean delivery time exceeds ``factor_num / factor_den`` (1.5) times the
    previous one, compared exactly in hundredths of a minute. A zone's first window gets
    ``prev_avg`` 0, ``pct_change`` 0 and no anomaly. The window function partitions the window
    table (one row per zone and 5 minutes), not the events.
    """
    by_zone = Window.partitionBy("zone_id").orderBy("window_start")
    prev = F.lag("avg_delivery_min").over(by_zone)
    staged = baseline.select("*", prev.alias("_prev"))
    staged = staged.select("*", _scaled("avg_delivery_min", 2).alias("_a"),
                           _scaled("_prev", 2).alias("_p"))
    first = F.col("_prev").isNull()
    return staged.select(
        "window_start", "window_end", "zone_id", "delivered_count", "avg_delivery_min",
        F.coalesce(F.col("_prev"), F.lit(0.0)).alias("prev_avg"),
        F.when(first, F.lit(0.0))
        .otherwise(F.coalesce(round_ratio("100 * (_a - _p)", "_p", 1), F.lit(0.0)))
        .alias("pct_change"),
        F.when(first, F.lit(False))
        .otherwise(F.col("_a") * factor_den > F.col("_p") * factor_num).alias("is_anomaly"),
    )


def latest_change(spikes: DataFrame) -> DataFrame:
    """Each zone's newest spike window with its change, anomaly flag and band."""
    latest = spikes.groupBy("zone_id").agg(
        F.max_by(F.struct("window_start", "pct_change", "is_anomaly"), "window_start").alias("_r"))
    return latest.select(
        "zone_id", F.col("_r.window_start").alias("window_start"),
        F.col("_r.pct_change").alias("pct_change"), F.col("_r.is_anomaly").alias("is_anomaly"),
        F.when(F.col("_r.is_anomaly"), F.lit("red"))
        .when(F.col("_r.pct_change") > 0, F.lit("amber")).otherwise(F.lit("green")).alias("band"),
    )


def spike_counts(spikes: DataFrame) -> DataFrame:
    """Delivery-time anomalies per zone, zones without any included."""
    return spikes.groupBy("zone_id").agg(F.count_if(F.col("is_anomaly")).alias("anomaly_count"))


def _status(ratio):
    return band(ratio, *TH.DEMAND_SUPPLY_BANDS)


def demand_supply(waiting: DataFrame, available: DataFrame) -> DataFrame:
    """Per zone: mean waiting events and mean idle couriers over each side's non-empty windows,
    their ratio (dividing by 1 when supply is 0) rounded to 2 decimals, and a status from the
    rounded ratio. The ratio is computed exactly from the integer sums and counts."""
    demand = waiting.groupBy("zone_id").agg(F.sum("orders_waiting").alias("_sw"),
                                       F.count(F.lit(1)).alias("_nw"))
    supply = available.groupBy("zone_id").agg(F.sum("couriers_available").alias("_sa"),
                                       F.count(F.lit(1)).alias("_na"))
    joined = demand.join(supply, "zone_id", "full")
    no_supply = "(coalesce(_sa, 0) = 0)"
    ratio = F.coalesce(round_ratio(
        f"CASE WHEN {no_supply} THEN _sw ELSE _sw * _na END",
        f"CASE WHEN {no_supply} THEN _nw ELSE _nw * _sa END", 2), F.lit(0.0))
    return joined.select(
        "zone_id",
        F.coalesce(F.col("_sw") / F.col("_nw"), F.lit(0.0)).alias("avg_orders_waiting"),
        F.coalesce(F.col("_sa") / F.col("_na"), F.lit(0.0)).alias("avg_couriers_available"),
        ratio.alias("demand_supply_ratio"),
        _status(ratio).alias("status"),
    )


def demand_supply_windows(waiting: DataFrame, available: DataFrame) -> DataFrame:
    """Per window and zone: waiting events beside idle couriers, ratio and status."""
    joined = waiting.join(available, ["window_start", "zone_id"], "full").select(
        "window_start", "zone_id",
        F.coalesce(F.col("orders_waiting"), F.lit(0)).cast("long").alias("orders_waiting"),
        F.coalesce(F.col("couriers_available"), F.lit(0)).cast("long").alias("couriers_available"))
    ratio = round_ratio("orders_waiting", one_if_zero_sql("couriers_available"), 2)
    return joined.select("*", ratio.alias("demand_supply_ratio"), _status(ratio).alias("status"))
