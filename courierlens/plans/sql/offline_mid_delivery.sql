-- The 20 newest unflagged offline pings still carrying an order.
SELECT event_id, event_time, courier_id, order_id, zone_id, battery_pct, network_type
FROM courier_pings
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'OFFLINE'
  AND order_id IS NOT NULL AND order_id <> ''
ORDER BY event_time DESC, event_id
LIMIT 20
