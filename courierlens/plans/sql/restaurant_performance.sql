WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
c AS (
    SELECT restaurant_id,
           count(DISTINCT order_id) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed_orders,
           count(DISTINCT order_id) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_orders,
           count(DISTINCT order_id) FILTER (WHERE event_type = 'ORDER_CANCELLED'
                                            AND cancellation_reason = 'RESTAURANT_CLOSED')
             AS closed_cancellations
    FROM o GROUP BY 1
), pairs AS (
    SELECT a.restaurant_id, (epoch_us(b.event_time) - epoch_us(a.event_time)) / 60000000.0 AS prep_min
    FROM o a JOIN o b ON a.order_id = b.order_id
    WHERE a.event_type = 'ORDER_PREPARING' AND b.event_type = 'COURIER_PICKED_UP'
), m AS (
    SELECT restaurant_id, quantile_cont(prep_min, 0.5) AS p50_prep_min
    FROM pairs WHERE prep_min > 0 AND prep_min < 60 GROUP BY 1
)
SELECT r.restaurant_id, r.name, r.zone_id, coalesce(placed_orders, 0) AS placed_orders,
       coalesce(cancelled_orders, 0) AS cancelled_orders,
       coalesce(closed_cancellations, 0) AS closed_cancellations, p50_prep_min
FROM restaurants r LEFT JOIN c ON r.restaurant_id = c.restaurant_id
LEFT JOIN m ON r.restaurant_id = m.restaurant_id
