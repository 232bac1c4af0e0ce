SELECT cancellation_reason, count(*) AS cancellations,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM order_events
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_CANCELLED'
  AND cancellation_reason IS NOT NULL
GROUP BY 1
