SELECT 'orders' AS feed, count(*) AS rows, count(*) FILTER (WHERE is_duplicate) AS flagged,
       100.0 * count(*) FILTER (WHERE is_duplicate) / greatest(count(*), 1) AS flagged_pct
FROM order_events
UNION ALL
SELECT 'pings', count(*), count(*) FILTER (WHERE is_duplicate),
       100.0 * count(*) FILTER (WHERE is_duplicate) / greatest(count(*), 1)
FROM courier_pings
