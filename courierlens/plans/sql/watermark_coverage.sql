-- Share of unflagged events whose arrival delay is within 2, 3, 5 and 15 minutes, per feed.
WITH d AS (
    SELECT 'orders' AS feed, epoch_ms(ingestion_time) - epoch_ms(event_time) AS ms
    FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate
    UNION ALL
    SELECT 'pings', epoch_ms(ingestion_time) - epoch_ms(event_time)
    FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
), f AS (SELECT 'orders' AS feed UNION ALL SELECT 'pings'),
w AS (SELECT * FROM (VALUES (2), (3), (5), (15)) AS t(watermark_minutes)),
c AS (
    SELECT f.feed, w.watermark_minutes,
           (SELECT count(*) FROM d WHERE d.feed = f.feed) AS rows,
           (SELECT count(*) FROM d WHERE d.feed = f.feed AND d.ms <= w.watermark_minutes * 60000)
             AS within
    FROM f, w
)
SELECT feed, CAST(watermark_minutes AS INTEGER) AS watermark_minutes, rows, within,
       100.0 * within / greatest(rows, 1) AS within_pct
FROM c
