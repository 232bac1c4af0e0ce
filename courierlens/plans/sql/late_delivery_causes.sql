WITH lifecycles AS (
    WITH o AS (SELECT * FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate),
    a AS (
        SELECT order_id,
               arg_min(zone_id, (epoch_us(event_time), zone_id)) AS zone_id,
               min(event_time) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed_at,
               min(event_time) FILTER (WHERE event_type = 'ORDER_CONFIRMED') AS confirmed_at,
               min(event_time) FILTER (WHERE event_type = 'ORDER_PREPARING') AS preparing_at,
               min(event_time) FILTER (WHERE event_type = 'COURIER_ASSIGNED') AS assigned_at,
               min(event_time) FILTER (WHERE event_type = 'COURIER_PICKED_UP') AS picked_up_at,
               min(event_time) FILTER (WHERE event_type = 'ORDER_DELIVERED') AS delivered_at,
               min(event_time) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled_at
        FROM o GROUP BY 1
    ), l AS (
        SELECT *, CASE WHEN delivered_at IS NOT NULL THEN 5 WHEN picked_up_at IS NOT NULL THEN 4
                       WHEN assigned_at IS NOT NULL THEN 3 WHEN preparing_at IS NOT NULL THEN 2
                       WHEN confirmed_at IS NOT NULL THEN 1 WHEN placed_at IS NOT NULL THEN 0 END AS last
        FROM a
    )
    SELECT order_id, zone_id, placed_at, confirmed_at, preparing_at, assigned_at, picked_up_at,
           delivered_at, cancelled_at,
           list_filter([CASE WHEN placed_at IS NULL AND last > 0 THEN 'placed' END,
                        CASE WHEN confirmed_at IS NULL AND last > 1 THEN 'confirmed' END,
                        CASE WHEN preparing_at IS NULL AND last > 2 THEN 'preparing' END,
                        CASE WHEN assigned_at IS NULL AND last > 3 THEN 'assigned' END,
                        CASE WHEN picked_up_at IS NULL AND last > 4 THEN 'picked_up' END],
                       lambda x: x IS NOT NULL) AS missing_steps,
           CASE WHEN cancelled_at IS NOT NULL THEN 'CANCELLED'
                WHEN delivered_at IS NOT NULL THEN 'DELIVERED' ELSE 'IN_FLIGHT' END AS final_state,
           coalesce(confirmed_at < placed_at, false)
           OR coalesce(preparing_at < greatest(placed_at, confirmed_at), false)
           OR coalesce(assigned_at < greatest(placed_at, confirmed_at, preparing_at), false)
           OR coalesce(picked_up_at < greatest(placed_at, confirmed_at, preparing_at, assigned_at), false)
           OR coalesce(delivered_at < greatest(placed_at, confirmed_at, preparing_at, assigned_at,
                                               picked_up_at), false)
           OR (delivered_at IS NOT NULL AND cancelled_at IS NOT NULL)
           OR coalesce(greatest(placed_at, confirmed_at, preparing_at, assigned_at, picked_up_at,
                                delivered_at) > cancelled_at, false) AS is_illegal
    FROM l
), ranked AS (
    SELECT *, CASE WHEN delivered_at IS NOT NULL THEN 6 WHEN picked_up_at IS NOT NULL THEN 5
                   WHEN assigned_at IS NOT NULL THEN 4 WHEN preparing_at IS NOT NULL THEN 3
                   WHEN confirmed_at IS NOT NULL THEN 2 WHEN placed_at IS NOT NULL THEN 1 END AS furthest
    FROM lifecycles
), steps AS (
    SELECT zone_id, final_state, furthest, n,
           ['placed', 'confirmed', 'preparing', 'assigned', 'picked_up', 'delivered'][n] AS step,
           [placed_at, confirmed_at, preparing_at, assigned_at, picked_up_at, delivered_at] AS times
    FROM ranked, range(1, 7) r(n)
), funnel AS (
    SELECT zone_id, step, count(*) FILTER (WHERE furthest >= n) AS reached,
           100.0 * count(*) FILTER (WHERE furthest >= n) / count(*) AS reached_pct,
           count(*) FILTER (WHERE final_state = 'CANCELLED' AND furthest = n) AS cancelled,
           quantile_cont(CASE WHEN n > 1 THEN (epoch_us(times[n]) - epoch_us(times[n - 1])) / 60e6 END, 0.5) AS p50_min
    FROM steps GROUP BY zone_id, step
), late AS (
    SELECT order_id, max(actual_delivery_time - estimated_delivery_time) / 60000.0 AS breach_min
    FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
      AND actual_delivery_time > estimated_delivery_time + 600000
    GROUP BY 1
), spans AS (
    SELECT order_id, l.zone_id, n, s.step, (epoch_us(s.at) - epoch_us(s.before)) / 60e6 - f.p50_min AS excess
    FROM (SELECT order_id, zone_id, n, ['confirmed', 'preparing', 'assigned', 'picked_up', 'delivered'][n] AS step,
                 [placed_at, confirmed_at, preparing_at, assigned_at, picked_up_at][n] AS before,
                 [confirmed_at, preparing_at, assigned_at, picked_up_at, delivered_at][n] AS at
          FROM lifecycles, range(1, 6) r(n)) s
    JOIN lifecycles l USING (order_id) JOIN funnel f ON f.zone_id = l.zone_id AND f.step = s.step
    WHERE s.at IS NOT NULL AND s.before IS NOT NULL
)
SELECT late.order_id, any_value(l.zone_id) AS zone_id, any_value(breach_min) AS breach_min,
       arg_max(s.step, (s.excess, -s.n)) AS cause, max(s.excess) AS excess_min
FROM late JOIN lifecycles l ON l.order_id IS NOT DISTINCT FROM late.order_id LEFT JOIN spans s ON s.order_id = late.order_id
GROUP BY late.order_id
