WITH a AS (
    SELECT 'orders' AS feed, count(*) AS rows, count(*) FILTER (WHERE is_duplicate) AS dups,
           count(*) FILTER (WHERE is_duplicate IS NULL OR NOT is_duplicate) AS kept,
           count(*) FILTER (WHERE (is_duplicate IS NULL OR NOT is_duplicate)
                            AND epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000) AS late
    FROM order_events
    UNION ALL
    SELECT 'pings', count(*), count(*) FILTER (WHERE is_duplicate),
           count(*) FILTER (WHERE is_duplicate IS NULL OR NOT is_duplicate),
           count(*) FILTER (WHERE (is_duplicate IS NULL OR NOT is_duplicate)
                            AND epoch_ms(ingestion_time) - epoch_ms(event_time) > 60000)
    FROM courier_pings
), p AS (
    SELECT feed, rows, 100.0 * dups / greatest(rows, 1) AS duplicate_pct,
           100.0 * late / greatest(kept, 1) AS late_pct
    FROM a
)
SELECT feed, rows, duplicate_pct, late_pct, duplicate_pct < 1 AS duplicates_ok, late_pct < 5 AS late_ok,
       duplicate_pct < 1 AND late_pct < 5 AS passed
FROM p
