-- 5-minute counts of waiting-order events (placed, confirmed, preparing) per zone.
SELECT to_timestamp((epoch_ms(event_time) // 300000) * 300) AS window_start, zone_id,
       count(*) AS orders_waiting
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate)
  AND event_type IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING')
GROUP BY ALL
