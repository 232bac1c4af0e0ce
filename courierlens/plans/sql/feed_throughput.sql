-- Raw messages per 10-second arrival interval per feed, with online and total couriers for pings.
SELECT 'orders' AS feed, to_timestamp((epoch_ms(ingestion_time) // 10000) * 10) AS window_start,
       count(*) AS messages, CAST(NULL AS BIGINT) AS online_couriers,
       CAST(NULL AS BIGINT) AS total_couriers
FROM order_events GROUP BY ALL
UNION ALL
SELECT 'pings', to_timestamp((epoch_ms(ingestion_time) // 10000) * 10),
       count(*), count(DISTINCT courier_id) FILTER (WHERE courier_status <> 'OFFLINE'),
       count(DISTINCT courier_id)
FROM courier_pings GROUP BY ALL
