WITH d AS (
    SELECT 'orders' AS feed, (epoch_ms(ingestion_time) - epoch_ms(event_time)) / 1000.0 AS delay_s
    FROM order_events
    UNION ALL
    SELECT 'pings', (epoch_ms(ingestion_time) - epoch_ms(event_time)) / 1000.0 FROM courier_pings
)
SELECT feed, count(*) AS rows, quantile_cont(delay_s, 0.5) AS p50_s,
       quantile_cont(delay_s, 0.9) AS p90_s, quantile_cont(delay_s, 0.99) AS p99_s,
       max(delay_s) AS max_s
FROM d GROUP BY 1
