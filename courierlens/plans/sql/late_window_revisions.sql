WITH o AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM order_events WHERE is_duplicate IS NOT TRUE
), f AS (
    SELECT *, ingestion_time >= window_start + INTERVAL 7 MINUTE AS late FROM o
)
SELECT window_start, zone_id, platform, count(*) FILTER (WHERE NOT late) AS published_count,
       count(*) AS final_count,
       coalesce(sum(order_value_cents) FILTER (WHERE NOT late), 0) / 100.0 AS published_revenue_eur,
       sum(order_value_cents) / 100.0 AS final_revenue_eur, max(ingestion_time) AS complete_at
FROM f GROUP BY ALL HAVING bool_or(late)
