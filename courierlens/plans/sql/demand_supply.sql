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
    GROUP BY ALL), d AS (
    SELECT zone_id, sum(orders_waiting) AS sw, count(*) AS nw FROM waiting GROUP BY 1
), s AS (
    SELECT zone_id, sum(couriers_available) AS sa, count(*) AS na FROM available GROUP BY 1
), j AS (
    SELECT coalesce(d.zone_id, s.zone_id) AS zone_id, sw, nw, sa, na
    FROM d FULL JOIN s ON d.zone_id = s.zone_id
), r AS (
    SELECT zone_id, coalesce(sw / nw, 0.0) AS avg_orders_waiting,
           coalesce(sa / na, 0.0) AS avg_couriers_available,
           CASE WHEN sw IS NULL THEN 0.0
                WHEN coalesce(sa, 0) = 0 THEN ((sw * 200 + nw) // (2 * nw)) / 100.0
                ELSE ((sw * na * 200 + nw * sa) // (2 * nw * sa)) / 100.0 END AS demand_supply_ratio
    FROM j
)
SELECT *, CASE WHEN demand_supply_ratio > 2 THEN 'OVERLOADED'
               WHEN demand_supply_ratio > 1 THEN 'STRESSED' ELSE 'HEALTHY' END AS status
FROM r
