-- Distinct delivering couriers per 15-minute window over all zones.
SELECT to_timestamp((epoch_ms(event_time) // 900000) * 900) AS window_start,
       count(DISTINCT courier_id) AS delivering_couriers
FROM courier_pings
WHERE (is_duplicate IS NULL OR NOT is_duplicate) AND courier_status = 'ONLINE_DELIVERING'
GROUP BY ALL
