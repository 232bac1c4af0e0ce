WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
p AS (SELECT * FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate)
SELECT 'prep_duration' AS anomaly_type, 'orders' AS feed, event_id, event_time, zone_id, courier_id,
       order_id, CAST(prep_duration_seconds AS DOUBLE) AS value
FROM o WHERE prep_duration_seconds < 0 OR prep_duration_seconds > 7200
UNION ALL
SELECT 'delivery_duration', 'orders', event_id, event_time, zone_id, courier_id, order_id,
       CAST(delivery_duration_seconds AS DOUBLE)
FROM o WHERE delivery_duration_seconds < 0 OR delivery_duration_seconds > 7200
UNION ALL
SELECT 'speed', 'pings', event_id, event_time, zone_id, courier_id, order_id, speed_kmh
FROM p WHERE speed_kmh > 200
UNION ALL
SELECT 'offline_mid_delivery', 'pings', event_id, event_time, zone_id, courier_id, order_id,
       CAST(battery_pct AS DOUBLE)
FROM p WHERE courier_status = 'OFFLINE' AND order_id IS NOT NULL AND order_id <> ''
