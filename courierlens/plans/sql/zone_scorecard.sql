WITH o AS (
    SELECT zone_id, count(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed,
           count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled,
           count(*) FILTER (WHERE event_type = 'ORDER_DELIVERED' AND delivery_duration_seconds > 0
                            AND delivery_duration_seconds < 3600) AS deliveries,
           sum(delivery_duration_seconds) FILTER (WHERE event_type = 'ORDER_DELIVERED'
                 AND delivery_duration_seconds > 0 AND delivery_duration_seconds < 3600) AS dsum,
           count(*) FILTER (WHERE event_type = 'ORDER_DELIVERED'
                            AND actual_delivery_time > estimated_delivery_time + 600000) AS sla
    FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate GROUP BY 1
), i AS (
    SELECT zone_id, count(DISTINCT courier_id) AS idle FROM courier_pings
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'ONLINE_IDLE' GROUP BY 1
)
SELECT z.zone_id, coalesce(placed, 0) AS placed_orders,
       100.0 * coalesce(cancelled, 0) / CASE WHEN coalesce(placed, 0) = 0 THEN 1 ELSE placed END
         AS cancel_pct,
       coalesce(deliveries, 0) AS deliveries,
       dsum / (60.0 * nullif(deliveries, 0)) AS avg_delivery_min,
       coalesce(sla, 0) AS sla_breaches, coalesce(idle, 0) AS idle_couriers
FROM zones z LEFT JOIN o ON z.zone_id = o.zone_id LEFT JOIN i ON z.zone_id = i.zone_id
