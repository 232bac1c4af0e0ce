WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NOT TRUE),
p AS (SELECT * FROM courier_pings WHERE is_duplicate IS NOT TRUE),
d AS (SELECT * FROM o WHERE event_type = 'ORDER_DELIVERED' AND delivery_duration_seconds > 0
                        AND delivery_duration_seconds < 3600),
w AS (
    SELECT 'revenue_windows' AS metric, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, 7 AS after_min,
           zone_id, event_id, event_time, ingestion_time FROM o
    UNION ALL
    SELECT 'cancellation_windows', time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back), 13,
           zone_id, event_id, event_time, ingestion_time
    FROM o, (VALUES (0), (5)) AS s(back) WHERE event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED')
    UNION ALL
    SELECT 'delivery_windows', time_bucket(INTERVAL 15 MINUTE, event_time), 20,
           zone_id, event_id, event_time, ingestion_time FROM d
    UNION ALL
    SELECT 'fleet_windows', time_bucket(INTERVAL 15 MINUTE, event_time), 20,
           zone_id, event_id, event_time, ingestion_time FROM p
    UNION ALL
    SELECT 'waiting_windows', time_bucket(INTERVAL 5 MINUTE, event_time), 8,
           zone_id, event_id, event_time, ingestion_time
    FROM o WHERE event_type IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING')
    UNION ALL
    SELECT 'available_windows', time_bucket(INTERVAL 5 MINUTE, event_time), 8,
           zone_id, event_id, event_time, ingestion_time FROM p WHERE courier_status = 'ONLINE_IDLE'
    UNION ALL
    SELECT 'delivery_baseline_windows', time_bucket(INTERVAL 5 MINUTE, event_time), 10,
           zone_id, event_id, event_time, ingestion_time FROM d
)
SELECT metric, window_start, zone_id, event_id, event_time, ingestion_time,
       (epoch_us(ingestion_time) - epoch_us(window_start + to_minutes(after_min))) / 1e6 AS late_by_s
FROM w WHERE ingestion_time >= window_start + to_minutes(after_min)
