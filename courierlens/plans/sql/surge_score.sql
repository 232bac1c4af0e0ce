WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
r AS (
    SELECT zone_id, count(*) AS recent_orders FROM o
    WHERE event_type = 'ORDER_PLACED'
      AND event_time >= (SELECT max(event_time) FROM o) - INTERVAL 30 MINUTE
    GROUP BY 1
), i AS (
    SELECT zone_id, count(DISTINCT courier_id) AS idle_couriers FROM courier_pings
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'ONLINE_IDLE'
    GROUP BY 1
), j AS (
    SELECT coalesce(r.zone_id, i.zone_id) AS zone_id, coalesce(recent_orders, 0) AS recent_orders,
           coalesce(idle_couriers, 0) AS idle_couriers
    FROM r FULL JOIN i ON r.zone_id = i.zone_id
), s AS (
    SELECT *, recent_orders / CASE WHEN idle_couriers = 0 THEN 0.5 ELSE idle_couriers END
      AS surge_score FROM j
)
SELECT *, CASE WHEN surge_score > 4 THEN 'Critical' WHEN surge_score > 2 THEN 'Warning'
               ELSE 'Normal' END AS status
FROM s
