-- Deliveries with both times, SLA breaches and breach share per zone and UTC hour.
SELECT zone_id, date_trunc('hour', event_time) AS event_hour, count(*) AS deliveries,
       count(*) FILTER (WHERE actual_delivery_time > estimated_delivery_time + 600000) AS breaches,
       100.0 * count(*) FILTER (WHERE actual_delivery_time > estimated_delivery_time + 600000)
         / greatest(count(*), 1) AS breach_pct
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
  AND estimated_delivery_time IS NOT NULL AND actual_delivery_time IS NOT NULL
GROUP BY 1, 2
