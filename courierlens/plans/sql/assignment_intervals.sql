WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
a AS (
    SELECT order_id, courier_id, event_time AS assigned_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, courier_id) AS rn
        FROM o WHERE event_type = 'COURIER_ASSIGNED' AND courier_id IS NOT NULL)
    WHERE rn = 1
), e AS (
    SELECT order_id, max(event_time) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS d,
           max(event_time) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS c
    FROM o GROUP BY 1
)
SELECT a.order_id, courier_id, assigned_at, coalesce(d, c, assigned_at) + INTERVAL 60 SECOND AS busy_until
FROM a JOIN e ON a.order_id = e.order_id
