WITH deliveries AS (
    SELECT to_timestamp(w * 900) AS window_start, zone_id, delivered_orders,
           ((ds * 200 + 60 * delivered_orders) // (120 * delivered_orders)) / 100.0 AS avg_delivery_min,
           CASE WHEN pc = 0 THEN NULL
                ELSE CASE WHEN ps < 0 THEN -1 ELSE 1 END
                     * ((abs(ps) * 200 + 60 * pc) // (120 * pc)) / 100.0 END AS avg_prep_min,
           CASE WHEN rc = 0 THEN NULL ELSE ((rs * 200 + rc) // (2 * rc)) / 100.0 END
             AS avg_customer_rating,
           late_deliveries
    FROM (
        SELECT epoch_ms(event_time) // 900000 AS w, zone_id, count(*) AS delivered_orders,
               sum(delivery_duration_seconds) AS ds,
               sum(prep_duration_seconds) AS ps, count(prep_duration_seconds) AS pc,
               sum(customer_rating) AS rs, count(customer_rating) AS rc,
               count(*) FILTER (WHERE actual_delivery_time > estimated_delivery_time) AS late_deliveries
        FROM order_events
        WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
          AND delivery_duration_seconds > 0 AND delivery_duration_seconds < 3600
        GROUP BY ALL)), a AS (
    SELECT zone_id, sum(delivered_orders) AS d, sum(late_deliveries) AS l,
           sum(CAST(round(avg_delivery_min * 100) AS BIGINT)) AS dm, count(avg_delivery_min) AS dn,
           sum(CAST(round(avg_prep_min * 100) AS BIGINT)) AS pm, count(avg_prep_min) AS pn,
           sum(CAST(round(avg_customer_rating * 100) AS BIGINT)) AS rm, count(avg_customer_rating) AS rn
    FROM deliveries GROUP BY 1
), r AS (
    SELECT *,
           ((100 * l * 20 + CASE WHEN d = 0 THEN 1 ELSE d END)
             // (2 * CASE WHEN d = 0 THEN 1 ELSE d END)) / 10.0 AS late_rate
    FROM a
)
SELECT zone_id, CAST(d AS DOUBLE) AS total_delivered,
       CASE WHEN dn = 0 THEN 0.0 ELSE CASE WHEN dm < 0 THEN -1 ELSE 1 END
            * ((abs(dm) * 200 + 100 * dn) // (200 * dn)) / 100.0 END AS avg_delivery_min,
       CASE WHEN pn = 0 THEN 0.0 ELSE CASE WHEN pm < 0 THEN -1 ELSE 1 END
            * ((abs(pm) * 200 + 100 * pn) // (200 * pn)) / 100.0 END AS avg_prep_min,
       CASE WHEN rn = 0 THEN 0.0 ELSE CASE WHEN rm < 0 THEN -1 ELSE 1 END
            * ((abs(rm) * 200 + 100 * rn) // (200 * rn)) / 100.0 END AS avg_rating,
       CAST(l AS DOUBLE) AS total_late, late_rate AS late_rate_pct,
       CASE WHEN late_rate > 20 THEN 'red' WHEN late_rate > 10 THEN 'amber' ELSE 'green' END AS band
FROM r
