WITH cancellations AS (
    SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 600) AS window_end, zone_id,
           orders_placed, orders_cancelled, cancelled_by_customer, cancelled_restaurant,
           ((100 * orders_cancelled * 200 + CASE WHEN orders_placed = 0 THEN 1 ELSE orders_placed END)
             // (2 * CASE WHEN orders_placed = 0 THEN 1 ELSE orders_placed END)) / 100.0
             AS cancellation_rate_pct
    FROM (
        SELECT epoch_ms(event_time) // 300000 - k AS w, zone_id,
               count(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS orders_placed,
               count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS orders_cancelled,
               count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED'
                                AND cancellation_reason = 'CUSTOMER_REQUEST') AS cancelled_by_customer,
               count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED'
                                AND cancellation_reason = 'RESTAURANT_CLOSED') AS cancelled_restaurant
        FROM order_events, (VALUES (0), (1)) AS s(k)
        WHERE (is_duplicate IS NULL OR NOT is_duplicate)
          AND event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED')
        GROUP BY ALL)), a AS (
    SELECT zone_id, sum(orders_placed) AS p, sum(orders_cancelled) AS c,
           sum(cancelled_by_customer) AS bc, sum(cancelled_restaurant) AS br
    FROM cancellations GROUP BY 1
), r AS (
    SELECT *, CASE WHEN p = 0 THEN 0.0 ELSE ((100 * c * 200 + p) // (2 * p)) / 100.0 END AS rate
    FROM a
)
SELECT zone_id, CAST(p AS DOUBLE) AS total_placed, CAST(c AS DOUBLE) AS total_cancelled,
       CAST(bc AS DOUBLE) AS by_customer, CAST(br AS DOUBLE) AS by_restaurant,
       rate AS cancellation_rate_pct, CAST(greatest(c - bc - br, 0) AS DOUBLE) AS other,
       CASE WHEN rate > 15 THEN 'red' WHEN rate > 8 THEN 'amber' ELSE 'green' END AS band
FROM r
