-- Exact interpolated p50 and p90 of prep minutes per zone.
WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
pairs AS (
    SELECT a.zone_id, (epoch_us(b.event_time) - epoch_us(a.event_time)) / 60000000.0 AS prep_min
    FROM o a JOIN o b ON a.order_id = b.order_id
    WHERE a.event_type = 'ORDER_PREPARING' AND b.event_type = 'COURIER_PICKED_UP'
)
SELECT zone_id, quantile_cont(prep_min, 0.5) AS p50, quantile_cont(prep_min, 0.9) AS p90
FROM pairs WHERE prep_min > 0 AND prep_min < 60
GROUP BY 1
