-- 15-minute delivering and idle ping counts per zone and their ratio.
WITH agg AS (
    SELECT epoch_ms(event_time) // 900000 AS w, zone_id,
           count(*) FILTER (WHERE courier_status = 'ONLINE_DELIVERING') AS delivering_pings,
           count(*) FILTER (WHERE courier_status = 'ONLINE_IDLE') AS idle_pings
    FROM courier_pings
    WHERE is_duplicate IS NULL OR NOT is_duplicate
    GROUP BY ALL
)
SELECT to_timestamp(w * 900) AS window_start, to_timestamp(w * 900 + 900) AS window_end, zone_id,
       delivering_pings, idle_pings,
       CASE WHEN idle_pings = 0 THEN NULL
            ELSE ((delivering_pings * 200 + idle_pings) // (2 * idle_pings)) / 100.0 END
         AS utilisation
FROM agg
