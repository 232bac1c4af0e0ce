"""Reviews of how orders went: what made deliveries late, how many orders wait, and broken feed promises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierlens import schemas as S
from courierlens.operators.lifecycle import LIFECYCLE_STEPS

WINDOW_MICROS = 300_000_000


def late_delivery_causes(breaches: DataFrame, lifecycles: DataFrame, funnel: DataFrame) -> DataFrame:
    """Per late order, the step that took longest compared with the median of its zone.

    Takes the rows of ``sla_breaches``, ``order_lifecycles`` and ``lifecycle_funnel``. A step's minutes
    run from the step before it, so it counts only where the order has both times. Of equal steps the
    earlier one is named; an order without any step that counts has no cause.
    """
    late = breaches.groupBy("order_id").agg(F.max("breach_min").alias("breach_min"))
    usual = funnel.groupBy(F.col("zone_id").alias("_zone")).agg(
        *[F.max(F.when(F.col("step") == name, F.col("p50_min"))).alias(f"_{name}") for name, _ in LIFECYCLE_STEPS])
    names = [name for name, _ in LIFECYCLE_STEPS]
    excesses = F.array(*[
        F.struct(((F.unix_micros(f"{name}_at") - F.unix_micros(f"{before}_at")) / 60e6 - F.col(f"_{name}")).alias("excess"),
                 F.lit(-i).alias("order"), F.lit(name).alias("step"))
        for i, (before, name) in enumerate(zip(names, names[1:]))])
    worst = F.array_max(F.filter(excesses, lambda x: x["excess"].isNotNull()))
    orders = lifecycles.withColumnRenamed("order_id", "_order")
    return (late.join(orders, F.col("order_id").eqNullSafe(F.col("_order")), "left")
            .join(usual, F.col("zone_id").eqNullSafe(F.col("_zone")), "left").withColumn("_worst", worst)
            .select("order_id", "zone_id", "breach_min", F.col("_worst.step").alias("cause"),
                    F.col("_worst.excess").alias("excess_min")))


def _blocks(first: str, end: str) -> Column:
    """The windows from ``first`` up to ``end`` as few blocks, each 2 to the power ``level`` windows long."""
    return F.expr(f"""filter(flatten(transform(
        transform(sequence(0, cast(log2(greatest({end} - {first}, 1)) as int)), level -> named_struct(
            'level', level, 'low', -shiftright(-{first}, level), 'high', shiftright({end}, level))),
        r -> array(if(r.low < r.high and r.low % 2 <> 0, named_struct('level', r.level, 'block', r.low), null),
                   if(r.low < r.high and r.high % 2 <> 0, named_struct('level', r.level, 'block', r.high - 1), null)))),
        b -> b is not null)""")


def order_backlog(orders: DataFrame) -> DataFrame:
    """How many orders wait for a courier, per zone and 5-minute window in which one does.

    An order waits from its placement until a courier is assigned or a later step or a cancellation comes;
    without any of these, until the latest event of the feed. ``avg_waiting`` is the mean over the window's
    time, ``peak_waiting`` the most at one instant, and ``longest_wait_min`` the longest wait so far.

    The one or two windows that an order waits in for a part only are counted order by order. The whole
    windows between them are first counted as blocks, so orders that nobody ever picks up add few rows.
    """
    at, kind = F.unix_micros("event_time"), F.col("event_type")
    last = orders.agg(F.max(at)).first()[0]
    waits = orders.groupBy("order_id").agg(
        F.min(F.when((kind == S.PLACED) & at.isNotNull(), F.struct(at.alias("at"), "zone_id"))).alias("placed"),
        F.min(F.when(kind.isin(S.ASSIGNED, S.PICKED_UP, S.DELIVERED, S.CANCELLED), at)).alias("end"))
    waits = waits.select("placed.zone_id", F.col("placed.at").alias("start"),
                         F.coalesce("end", F.lit(last).cast("long")).alias("end")).where("end > start")
    size = WINDOW_MICROS
    waits = waits.withColumns({"first": F.expr(f"-floor(-start / {size})"), "past": F.expr(f"floor(end / {size})")})

    edges = F.expr(f"""filter(array_distinct(array(floor(start / {size}), floor((end - 1) / {size}))),
                              w -> w < first or w >= past)""")
    parts = waits.withColumn("w", F.explode(edges)).select(
        "zone_id", "w", "start", F.greatest("start", F.col("w") * size).alias("low"),
        F.least("end", (F.col("w") + 1) * size).alias("high"))
    changes = parts.selectExpr("zone_id", "w", """stack(2, low, 1L, high - low, high - start, high, -1L, 0L, 0L)
                                                    as (t, change, waited, longest)""")
    instants = changes.groupBy("zone_id", "w", "t").agg(
        F.sum("change").alias("change"), F.sum("waited").alias("waited"), F.max("longest").alias("longest"))
    running = F.expr("sum(change) over (partition by zone_id, w order by t)")
    partial = instants.withColumn("waiting", running).groupBy("zone_id", "w").agg(
        F.max("waiting").alias("peak"), F.sum("waited").alias("waited"), F.max("longest").alias("longest"))

    blocks = waits.select("zone_id", "start", F.inline(_blocks("first", "past"))).groupBy("zone_id", "level", "block").agg(
        F.count("*").alias("n"), F.min("start").alias("start"))
    inside = F.expr("sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1)")
    whole = blocks.withColumn("w", F.explode(inside)).select(
        "zone_id", "w", F.col("n").alias("peak"), (F.col("n") * size).alias("waited"),
        ((F.col("w") + 1) * size - F.col("start")).alias("longest"))

    both = partial.unionByName(whole).groupBy("zone_id", "w").agg(
        F.sum("peak").alias("peak"), F.sum("waited").alias("waited"), F.max("longest").alias("longest"))
    return both.select(F.timestamp_micros(F.col("w") * size).alias("window_start"), "zone_id",
                       (F.col("waited") / size).alias("avg_waiting"), F.col("peak").alias("peak_waiting"),
                       (F.col("longest") / 60e6).alias("longest_wait_min"))


def _on(column: str, kinds: list[str], rule: Column) -> Column:
    """A rule that holds for some event types or statuses only."""
    return ~F.coalesce(F.col(column).isin(kinds), F.lit(False)) | rule


def _order_rules() -> dict[str, Column]:
    def filled(column: str, kind: str) -> Column:
        return _on("event_type", [kind], F.col(column).isNotNull())

    return {
        "courier_id": _on("event_type", [S.PLACED, S.CONFIRMED, S.PREPARING], F.col("courier_id").isNull()),
        "prep_duration_seconds": filled("prep_duration_seconds", S.ASSIGNED),
        "actual_delivery_time": filled("actual_delivery_time", S.DELIVERED),
        "delivery_duration_seconds": filled("delivery_duration_seconds", S.DELIVERED),
        "cancellation_reason": filled("cancellation_reason", S.CANCELLED),
        "customer_rating": F.col("customer_rating").isNull() | F.col("customer_rating").between(1, 5),
        "event_type": F.col("event_type").isin(S.EVENT_TYPES),
        "payment_method": F.col("payment_method").isin("CREDIT_CARD", "DEBIT_CARD", "DIGITAL_WALLET", "CASH"),
        "platform": F.col("platform").isin(S.PLATFORMS),
    }


def _ping_rules() -> dict[str, Column]:
    return {
        "order_id": _on("courier_status", [S.IDLE, S.OFFLINE], F.col("order_id").isNull()),
        "heading_degrees": F.col("heading_degrees").between(0, 360),
        "battery_pct": F.col("battery_pct").between(5, 100),
        "speed_kmh": F.col("speed_kmh") <= 200,
        "courier_status": F.col("courier_status").isin(S.IDLE, "ONLINE_PICKUP", "ONLINE_DELIVERING", S.OFFLINE),
        "vehicle_type": F.col("vehicle_type").isin(S.VEHICLE_TYPES),
        "network_type": F.col("network_type").isin("5G", "4G", "3G", "NO_SIGNAL"),
    }


def handoff_check(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Per feed and promised column: the rows that break the promise, and the latest of them.

    A null breaks every promise about a value, unless the promise allows it. Each feed is read once.
    """
    def checked(feed: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        found = []
        for column, rule in rules.items():
            broken = ~F.coalesce(rule, F.lit(False))
            found.append(F.struct(F.lit(column).alias("column_name"), F.count_if(broken).alias("violations"),
                                  F.max(F.when(broken, F.col("event_time"))).alias("latest_at")))
        return rows.agg(F.array(*found).alias("found")).select(F.lit(feed).alias("feed"), F.inline("found"))

    return reduce(DataFrame.union, [checked("orders", orders, _order_rules()), checked("pings", pings, _ping_rules())])
