-- 15-minute windows sliding by 5: distinct placed orders per zone.
WITH ev AS (
    SELECT epoch_ms(event_time) // 300000 - k AS w, zone_id, order_id
    FROM order_events, (VALUES (0), (1), (2)) AS s(k)
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_PLACED'
)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 900) AS window_end, zone_id,
       count(DISTINCT order_id) AS placed_orders
FROM ev GROUP BY ALL
