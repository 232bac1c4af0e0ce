SELECT event_id, order_id, zone_id, courier_id, restaurant_id,
       make_timestamptz(estimated_delivery_time * 1000) AS estimated_at,
       make_timestamptz(actual_delivery_time * 1000) AS delivered_at,
       (actual_delivery_time - estimated_delivery_time) / 60000.0 AS breach_min
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
  AND actual_delivery_time > estimated_delivery_time + 600000
