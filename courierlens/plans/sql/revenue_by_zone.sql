WITH revenue AS (
    SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end,
           zone_id, platform, order_count,
           ((v * 200 + 100) // 200) / 100.0 AS total_revenue_eur,
           ((v * 200 + 100 * order_count) // (200 * order_count)) / 100.0 AS avg_order_value_eur,
           ((f * 200 + 100) // 200) / 100.0 AS total_delivery_fees_eur,
           ((100 * f * 200 + CASE WHEN v = 0 THEN 1 ELSE v END)
             // (2 * CASE WHEN v = 0 THEN 1 ELSE v END)) / 100.0 AS fee_to_revenue_pct,
           cash_orders
    FROM (
        SELECT epoch_ms(event_time) // 300000 AS w, zone_id, platform, count(*) AS order_count,
               sum(order_value_cents) AS v, sum(delivery_fee_cents) AS f,
               count(*) FILTER (WHERE payment_method = 'CASH') AS cash_orders
        FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate GROUP BY ALL)), by_zone_platform AS (
    SELECT zone_id, platform, sum(order_count) AS total_orders,
           sum(CAST(round(total_revenue_eur * 100) AS BIGINT)) / 100.0 AS total_revenue_eur,
           sum(CAST(round(avg_order_value_eur * 100) AS BIGINT)) / (100.0 * count(*)) AS avg_order_value_eur,
           sum(CAST(round(fee_to_revenue_pct * 100) AS BIGINT)) / (100.0 * count(*)) AS avg_fee_pct,
           sum(cash_orders) AS total_cash_orders
    FROM revenue GROUP BY 1, 2)
SELECT zone_id, sum(CAST(round(total_revenue_eur * 100) AS BIGINT)) / 100.0 AS total_revenue_eur,
       sum(total_orders) AS total_orders, avg(avg_order_value_eur) AS avg_order_value_eur,
       avg(avg_fee_pct) AS avg_fee_pct
FROM by_zone_platform GROUP BY 1
