-- 5-minute exact counts of distinct idle couriers per zone.
SELECT to_timestamp((epoch_ms(event_time) // 300000) * 300) AS window_start, zone_id,
       count(DISTINCT courier_id) AS couriers_available
FROM courier_pings
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'ONLINE_IDLE'
GROUP BY ALL
