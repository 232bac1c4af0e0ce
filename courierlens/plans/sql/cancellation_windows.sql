-- 10-minute windows sliding by 5: each event counts in the window starting in its own 5-minute
-- slot and in the one starting 5 minutes earlier.
WITH ev AS (
    SELECT epoch_ms(event_time) // 300000 - k AS w, zone_id, event_type, cancellation_reason
    FROM order_events, (VALUES (0), (1)) AS s(k)
    WHERE (is_duplicate IS NULL OR NOT is_duplicate)
      AND event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED')
), agg AS (
    SELECT w, zone_id,
           count(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS orders_placed,
           count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS orders_cancelled,
           count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED'
                            AND cancellation_reason = 'CUSTOMER_REQUEST') AS cancelled_by_customer,
           count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED'
                            AND cancellation_reason = 'RESTAURANT_CLOSED') AS cancelled_restaurant
    FROM ev GROUP BY ALL
)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 600) AS window_end, zone_id,
       orders_placed, orders_cancelled, cancelled_by_customer, cancelled_restaurant,
       ((100 * orders_cancelled * 200 + CASE WHEN orders_placed = 0 THEN 1 ELSE orders_placed END)
         // (2 * CASE WHEN orders_placed = 0 THEN 1 ELSE orders_placed END)) / 100.0
         AS cancellation_rate_pct
FROM agg
