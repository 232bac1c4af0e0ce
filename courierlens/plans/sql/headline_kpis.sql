-- One row of headline figures over unflagged rows.
SELECT count(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS orders_placed,
       coalesce(sum(order_value_cents) FILTER (WHERE event_type = 'ORDER_PLACED'), 0) / 100.0
         AS revenue_eur,
       100.0 * count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED')
         / greatest(count(*) FILTER (WHERE event_type = 'ORDER_PLACED'), 1) AS cancel_rate_pct,
       (SELECT count(DISTINCT courier_id) FROM courier_pings
        WHERE (is_duplicate IS NULL OR NOT is_duplicate)
          AND courier_status = 'ONLINE_DELIVERING') AS active_couriers,
       avg(delivery_duration_seconds) FILTER (WHERE event_type = 'ORDER_DELIVERED') / 60.0
         AS avg_delivery_min
FROM order_events
WHERE is_duplicate IS NULL OR NOT is_duplicate
