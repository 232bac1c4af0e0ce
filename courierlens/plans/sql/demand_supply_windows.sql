WITH waiting AS (
    SELECT epoch_ms(event_time) // 300000 AS w, zone_id, count(*) AS orders_waiting
    FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate)
      AND event_type IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING')
    GROUP BY ALL
), available AS (
    SELECT epoch_ms(event_time) // 300000 AS w, zone_id, count(DISTINCT courier_id) AS couriers_available
    FROM courier_pings
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'ONLINE_IDLE'
    GROUP BY ALL), j AS (
    SELECT to_timestamp(coalesce(waiting.w, available.w) * 300) AS window_start,
           coalesce(waiting.zone_id, available.zone_id) AS zone_id,
           coalesce(orders_waiting, 0) AS orders_waiting,
           coalesce(couriers_available, 0) AS couriers_available
    FROM waiting FULL JOIN available ON waiting.w = available.w AND waiting.zone_id = available.zone_id
), r AS (
    SELECT *, ((orders_waiting * 200 + CASE WHEN couriers_available = 0 THEN 1 ELSE couriers_available END)
               // (2 * CASE WHEN couriers_available = 0 THEN 1 ELSE couriers_available END)) / 100.0
               AS demand_supply_ratio
    FROM j
)
SELECT *, CASE WHEN demand_supply_ratio > 2 THEN 'OVERLOADED'
               WHEN demand_supply_ratio > 1 THEN 'STRESSED' ELSE 'HEALTHY' END AS status
FROM r
