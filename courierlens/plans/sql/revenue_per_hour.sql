SELECT date_trunc('hour', event_time) AS event_hour, sum(order_value_cents) / 100.0 AS revenue_eur
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_PLACED'
GROUP BY 1
