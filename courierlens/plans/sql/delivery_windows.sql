-- 15-minute delivery windows per zone over unflagged deliveries lasting (0, 3600) seconds.
WITH agg AS (
    SELECT epoch_ms(event_time) // 900000 AS w, zone_id,
           count(*) AS delivered_orders,
           sum(delivery_duration_seconds) AS ds,
           sum(prep_duration_seconds) AS ps, count(prep_duration_seconds) AS pc,
           sum(customer_rating) AS rs, count(customer_rating) AS rc,
           count(*) FILTER (WHERE actual_delivery_time > estimated_delivery_time) AS late_deliveries
    FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
      AND delivery_duration_seconds > 0 AND delivery_duration_seconds < 3600
    GROUP BY ALL
)
SELECT to_timestamp(w * 900) AS window_start, to_timestamp(w * 900 + 900) AS window_end, zone_id,
       delivered_orders,
       ((ds * 200 + 60 * delivered_orders) // (120 * delivered_orders)) / 100.0 AS avg_delivery_min,
       CASE WHEN pc = 0 THEN NULL
            ELSE CASE WHEN ps < 0 THEN -1 ELSE 1 END
                 * ((abs(ps) * 200 + 60 * pc) // (120 * pc)) / 100.0 END AS avg_prep_min,
       CASE WHEN rc = 0 THEN NULL ELSE ((rs * 200 + rc) // (2 * rc)) / 100.0 END
         AS avg_customer_rating,
       late_deliveries
FROM agg
