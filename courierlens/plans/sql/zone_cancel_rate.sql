WITH a AS (
    SELECT zone_id, count(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS placed,
           count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled
    FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate)
      AND event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED')
    GROUP BY 1
)
SELECT zone_id, placed, cancelled,
       100.0 * cancelled / CASE WHEN placed = 0 THEN 1 ELSE placed END AS cancel_pct,
       100.0 * cancelled / CASE WHEN placed = 0 THEN 1 ELSE placed END > 10 AS fraud_signal
FROM a
