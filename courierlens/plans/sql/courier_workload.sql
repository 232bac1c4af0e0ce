WITH intervals AS (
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
), valid AS (SELECT * FROM intervals WHERE busy_until > assigned_at),
loads AS (
    SELECT s.courier_id, s.assigned_at AS t, count(DISTINCT v.order_id) AS n
    FROM valid s JOIN valid v ON v.courier_id = s.courier_id
         AND v.assigned_at <= s.assigned_at AND v.busy_until > s.assigned_at
    GROUP BY s.courier_id, s.assigned_at
), peaks AS (
    SELECT courier_id, max(n) AS peak_orders, arg_min(t, (-n, t)) AS peak_at FROM loads GROUP BY 1
), fresh AS (
    SELECT courier_id, assigned_at, busy_until,
           max(busy_until) OVER (PARTITION BY courier_id ORDER BY assigned_at, order_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM valid
), busy AS (
    SELECT courier_id, sum(greatest(0, epoch_us(busy_until)
           - greatest(epoch_us(assigned_at), coalesce(epoch_us(covered), 0)))) / 60e6 AS busy_min
    FROM fresh GROUP BY 1
)
SELECT i.courier_id, count(*) AS orders, coalesce(any_value(busy_min), 0.0) AS busy_min,
       coalesce(any_value(peak_orders), 0) AS peak_orders, any_value(peak_at) AS peak_at
FROM intervals i LEFT JOIN peaks p ON i.courier_id = p.courier_id LEFT JOIN busy b ON i.courier_id = b.courier_id
GROUP BY 1
