-- 15-minute fleet windows per zone and vehicle type over unflagged pings, exact courier counts.
-- Mean speed is exact over micro-km/h integers.
WITH agg AS (
    SELECT epoch_ms(event_time) // 900000 AS w, zone_id, vehicle_type,
           count(DISTINCT courier_id) AS unique_couriers,
           count(*) AS total_pings,
           count(*) FILTER (WHERE courier_status = 'ONLINE_IDLE') AS pings_idle,
           count(*) FILTER (WHERE courier_status = 'ONLINE_DELIVERING') AS pings_delivering,
           count(*) FILTER (WHERE courier_status = 'ONLINE_PICKUP') AS pings_on_pickup,
           count(*) FILTER (WHERE courier_status = 'OFFLINE') AS pings_offline,
           count(*) FILTER (WHERE battery_pct < 15) AS low_battery_pings,
           count(*) FILTER (WHERE network_type = 'NO_SIGNAL') AS no_signal_pings,
           sum(CAST(round(speed_kmh * 1000000) AS BIGINT)) AS sm,
           sum(battery_pct) AS bs
    FROM courier_pings
    WHERE is_duplicate IS NULL OR NOT is_duplicate
    GROUP BY ALL
)
SELECT to_timestamp(w * 900) AS window_start, to_timestamp(w * 900 + 900) AS window_end,
       zone_id, vehicle_type, unique_couriers, total_pings, pings_idle, pings_delivering,
       pings_on_pickup, pings_offline, low_battery_pings, no_signal_pings,
       ((sm * 200 + 1000000 * total_pings) // (2000000 * total_pings)) / 100.0 AS avg_speed_kmh,
       ((bs * 20 + total_pings) // (2 * total_pings)) / 10.0 AS avg_battery_pct
FROM agg
