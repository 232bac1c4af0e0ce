SELECT count(*) AS rows, count(*) FILTER (WHERE is_duplicate) AS duplicates,
       count(*) FILTER (WHERE epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000) AS late,
       count(*) FILTER (WHERE event_type = 'ORDER_CANCELLED') AS cancelled
FROM order_events
