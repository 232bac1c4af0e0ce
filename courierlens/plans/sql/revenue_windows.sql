-- 5-minute revenue windows per zone and platform over unflagged events of every type.
WITH agg AS (
    SELECT epoch_ms(event_time) // 300000 AS w, zone_id, platform,
           count(*) AS order_count,
           sum(order_value_cents) AS v,
           sum(delivery_fee_cents) AS f,
           count(*) FILTER (WHERE payment_method = 'CASH') AS cash_orders
    FROM order_events
    WHERE is_duplicate IS NULL OR NOT is_duplicate
    GROUP BY ALL
)
SELECT to_timestamp(w * 300) AS window_start,
       to_timestamp(w * 300 + 300) AS window_end,
       zone_id, platform, order_count,
       ((v * 200 + 100) // 200) / 100.0 AS total_revenue_eur,
       ((v * 200 + 100 * order_count) // (200 * order_count)) / 100.0 AS avg_order_value_eur,
       ((f * 200 + 100) // 200) / 100.0 AS total_delivery_fees_eur,
       ((100 * f * 200 + CASE WHEN v = 0 THEN 1 ELSE v END)
         // (2 * CASE WHEN v = 0 THEN 1 ELSE v END)) / 100.0 AS fee_to_revenue_pct,
       cash_orders
FROM agg
