WITH s AS (
    SELECT topic, "partition", epoch_us("timestamp") // 1000000 AS sec, count(*) AS n,
           sum(coalesce(octet_length("key"), 0) + coalesce(octet_length("value"), 0)) AS b
    FROM feed_messages GROUP BY ALL
), p AS (
    SELECT topic, "partition", sum(n) AS messages, max(n) AS peak_messages, max(b) AS peak_bytes
    FROM s GROUP BY ALL
)
SELECT topic, "partition", messages::BIGINT AS messages,
       100.0 * messages / (SELECT count(*) FROM feed_messages f WHERE f.topic = p.topic) AS share_pct,
       peak_messages, peak_bytes::BIGINT AS peak_bytes,
       CASE WHEN peak_bytes = 0 OR 1000.0 / peak_messages < 1000000.0 / peak_bytes
            THEN 1000.0 / peak_messages ELSE 1000000.0 / peak_bytes END AS headroom
FROM p
