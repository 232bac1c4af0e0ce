WITH a AS (
    SELECT count(*) FILTER (WHERE speed_kmh > 150) AS anomalous_pings, count(*) AS total_pings
    FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
)
SELECT anomalous_pings, total_pings, 100.0 * anomalous_pings / greatest(total_pings, 1) AS anomalous_pct,
       CASE WHEN 100.0 * anomalous_pings / greatest(total_pings, 1) > 3 THEN 'red'
            WHEN 100.0 * anomalous_pings / greatest(total_pings, 1) > 1 THEN 'amber'
            ELSE 'neutral' END AS band
FROM a
