SELECT zone_id, count(*) AS placed_orders
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_PLACED'
GROUP BY 1
