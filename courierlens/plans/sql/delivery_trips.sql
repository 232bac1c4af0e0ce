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
), pings AS (
    SELECT DISTINCT order_id, courier_id, event_id, event_time, latitude, longitude, is_duplicate FROM (
        SELECT order_id, courier_id, event_id, event_time, latitude, longitude, is_duplicate FROM courier_pings
        UNION ALL
        SELECT order_id, courier_id, event_id, event_time, latitude, longitude, is_duplicate FROM legacy_pings)
    WHERE is_duplicate IS NOT TRUE
), track AS (
    SELECT p.* FROM pings p JOIN intervals i ON p.order_id = i.order_id AND p.courier_id = i.courier_id
    WHERE event_time BETWEEN assigned_at AND busy_until
), gaps AS (
    SELECT order_id, count(*) AS pings, max(gap) / 1e6 AS longest_gap_s FROM (
        SELECT order_id, epoch_us(event_time) - lag(epoch_us(event_time))
               OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS gap FROM track)
    GROUP BY 1
), steps AS (
    SELECT order_id, sum(111 * sqrt((latitude - la) ** 2 + ((longitude - lo) * cos(radians(la))) ** 2)) AS km FROM (
        SELECT *, lag(latitude) OVER w AS la, lag(longitude) OVER w AS lo
        FROM track WHERE NOT (latitude = 0 AND longitude = 0)
        WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id))
    GROUP BY 1
)
SELECT i.order_id, courier_id, assigned_at, coalesce(pings, 0) AS pings, longest_gap_s,
       coalesce(km, 0.0) AS distance_km
FROM intervals i LEFT JOIN gaps g ON i.order_id = g.order_id LEFT JOIN steps s ON i.order_id = s.order_id
