WITH baseline AS (
    SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end, zone_id,
           delivered_count,
           ((ds * 200 + 60 * delivered_count) // (120 * delivered_count)) / 100.0 AS avg_delivery_min
    FROM (
        SELECT epoch_ms(event_time) // 300000 AS w, zone_id, count(*) AS delivered_count,
               sum(delivery_duration_seconds) AS ds
        FROM order_events
        WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
          AND delivery_duration_seconds > 0 AND delivery_duration_seconds < 3600
        GROUP BY ALL)), with_prev AS (
    SELECT *, lag(avg_delivery_min) OVER (PARTITION BY zone_id ORDER BY window_start) AS prev
    FROM baseline
), spikes AS (
    SELECT window_start, window_end, zone_id, delivered_count, avg_delivery_min,
           coalesce(prev, 0.0) AS prev_avg,
           CASE WHEN prev IS NULL THEN 0.0 ELSE
             CASE WHEN (a - p) < 0 THEN -1 ELSE 1 END
             * ((abs(100 * (a - p)) * 20 + p) // (2 * p)) / 10.0 END AS pct_change,
           CASE WHEN prev IS NULL THEN false ELSE 2 * a > 3 * p END AS is_anomaly
    FROM (SELECT *, CAST(round(avg_delivery_min * 100) AS BIGINT) AS a,
                 CAST(round(prev * 100) AS BIGINT) AS p FROM with_prev))
SELECT * FROM spikes
