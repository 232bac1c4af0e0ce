-- Each preparing event paired with each pickup event of the order, kept when 0 < minutes < 60.
WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
pairs AS (
    SELECT a.order_id, a.zone_id, a.event_time AS t_preparing, b.event_time AS t_picked_up,
           (epoch_us(b.event_time) - epoch_us(a.event_time)) / 60000000.0 AS prep_min
    FROM o a JOIN o b ON a.order_id = b.order_id
    WHERE a.event_type = 'ORDER_PREPARING' AND b.event_type = 'COURIER_PICKED_UP'
)
SELECT * FROM pairs WHERE prep_min > 0 AND prep_min < 60
