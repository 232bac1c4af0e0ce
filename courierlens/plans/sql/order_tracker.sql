WITH e AS (
    SELECT *, list_position(['ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING', 'COURIER_ASSIGNED', 'COURIER_PICKED_UP',
                             'ORDER_DELIVERED', 'ORDER_CANCELLED'], event_type) AS step FROM order_events
),
s AS (SELECT DISTINCT ON (order_id) order_id, event_type AS status, event_time AS updated_at
      FROM e ORDER BY order_id, event_time DESC, step DESC),
c AS (SELECT DISTINCT ON (order_id) order_id, courier_id FROM e WHERE courier_id IS NOT NULL
      ORDER BY order_id, event_time DESC, courier_id),
p AS (
    SELECT order_id, courier_id, latitude, longitude, event_time, event_id, is_duplicate FROM courier_pings
    UNION ALL
    SELECT order_id, courier_id, latitude, longitude, event_time, event_id, is_duplicate FROM legacy_pings
),
l AS (SELECT DISTINCT ON (order_id, courier_id) * FROM p WHERE NOT (latitude = 0 AND longitude = 0)
      ORDER BY order_id, courier_id, event_time DESC, event_id DESC, is_duplicate IS TRUE)
SELECT s.order_id, s.status, s.updated_at, c.courier_id, l.latitude, l.longitude, l.event_time AS seen_at
FROM s LEFT JOIN c USING (order_id) LEFT JOIN l ON l.order_id = s.order_id AND l.courier_id = c.courier_id
