WITH a AS (
    SELECT order_id, courier_id, zone_id, event_time AS assigned_at FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'COURIER_ASSIGNED'
      AND courier_id IS NOT NULL
), p AS (SELECT * FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate)
SELECT a.order_id, a.courier_id, a.zone_id, a.assigned_at, p.event_id AS ping_event_id,
       p.event_time AS ping_time, p.courier_status, p.latitude, p.longitude
FROM a JOIN p ON a.order_id = p.order_id AND a.courier_id = p.courier_id
 AND p.event_time >= a.assigned_at AND p.event_time <= a.assigned_at + INTERVAL 1 HOUR
