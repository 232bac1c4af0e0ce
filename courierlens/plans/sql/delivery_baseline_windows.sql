-- 5-minute delivery count and mean delivery minutes per zone.
WITH agg AS (
    SELECT epoch_ms(event_time) // 300000 AS w, zone_id,
           count(*) AS delivered_count, sum(delivery_duration_seconds) AS ds
    FROM order_events
    WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND event_type = 'ORDER_DELIVERED'
      AND delivery_duration_seconds > 0 AND delivery_duration_seconds < 3600
    GROUP BY ALL
)
SELECT to_timestamp(w * 300) AS window_start, to_timestamp(w * 300 + 300) AS window_end, zone_id,
       delivered_count,
       ((ds * 200 + 60 * delivered_count) // (120 * delivered_count)) / 100.0 AS avg_delivery_min
FROM agg
