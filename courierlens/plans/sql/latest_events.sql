-- The 20 newest events over both feeds.
SELECT * FROM (
    SELECT 'orders' AS feed, event_id, event_time, zone_id, event_type AS kind, is_duplicate
    FROM order_events
    UNION ALL
    SELECT 'pings', event_id, event_time, zone_id, courier_status, is_duplicate FROM courier_pings)
ORDER BY event_time DESC, event_id, is_duplicate NULLS FIRST
LIMIT 20
