WITH p AS (
    SELECT courier_id, order_id, event_time, courier_status, battery_pct, speed_kmh
    FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
    UNION ALL
    SELECT courier_id, order_id, event_time, courier_status, battery_pct, speed_kmh
    FROM legacy_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
)
SELECT courier_id, CAST(timezone('UTC', event_time) AS DATE) AS activity_date, count(*) AS pings,
       count(DISTINCT order_id) FILTER (WHERE order_id IS NOT NULL AND order_id <> '') AS orders_carried,
       count(*) FILTER (WHERE courier_status = 'OFFLINE') AS offline_pings,
       count(*) FILTER (WHERE battery_pct < 15) AS low_battery_pings,
       max(speed_kmh) AS max_speed_kmh
FROM p GROUP BY 1, 2
