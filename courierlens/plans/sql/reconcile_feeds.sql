WITH p AS (
    SELECT order_id, courier_id, event_id FROM courier_pings
    UNION ALL SELECT order_id, courier_id, event_id FROM legacy_pings
), q AS (
    SELECT *, EXISTS (SELECT 1 FROM order_events o WHERE o.order_id = p.order_id
                      AND o.courier_id = p.courier_id AND o.event_type = 'COURIER_ASSIGNED') AS own
    FROM p WHERE order_id <> ''
), ids AS (SELECT order_id FROM order_events UNION SELECT order_id FROM q)
SELECT order_id, own_pings, other_pings,
       CASE WHEN order_id NOT IN (SELECT order_id FROM order_events) THEN 'unknown_order'
            WHEN order_id NOT IN (SELECT order_id FROM order_events
                                  WHERE event_type = 'COURIER_ASSIGNED' AND courier_id IS NOT NULL) THEN 'unassigned'
            WHEN own_pings = 0 THEN 'no_own_pings' WHEN other_pings > 0 THEN 'foreign_pings' ELSE 'ok' END AS status
FROM (SELECT i.order_id, count(DISTINCT event_id) FILTER (WHERE own) AS own_pings,
             count(DISTINCT event_id) FILTER (WHERE NOT own) AS other_pings
      FROM ids i LEFT JOIN q ON i.order_id = q.order_id GROUP BY 1)
