SELECT 'orders' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000) AS late_rows,
       100.0 * count(*) FILTER (WHERE epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000)
         / greatest(count(*), 1) AS late_pct
FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate
UNION ALL
SELECT 'pings', count(*),
       count(*) FILTER (WHERE epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000),
       100.0 * count(*) FILTER (WHERE epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000)
         / greatest(count(*), 1)
FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
