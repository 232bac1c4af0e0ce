WITH fleet AS (
    SELECT zone_id, vehicle_type, unique_couriers, pings_idle, pings_delivering, pings_on_pickup,
           pings_offline, low_battery_pings, no_signal_pings,
           ((sm * 200 + 1000000 * total_pings) // (2000000 * total_pings)) / 100.0 AS avg_speed_kmh,
           ((bs * 20 + total_pings) // (2 * total_pings)) / 10.0 AS avg_battery_pct
    FROM (
        SELECT epoch_ms(event_time) // 900000 AS w, zone_id, vehicle_type,
               count(DISTINCT courier_id) AS unique_couriers, count(*) AS total_pings,
               count(*) FILTER (WHERE courier_status = 'ONLINE_IDLE') AS pings_idle,
               count(*) FILTER (WHERE courier_status = 'ONLINE_DELIVERING') AS pings_delivering,
               count(*) FILTER (WHERE courier_status = 'ONLINE_PICKUP') AS pings_on_pickup,
               count(*) FILTER (WHERE courier_status = 'OFFLINE') AS pings_offline,
               count(*) FILTER (WHERE battery_pct < 15) AS low_battery_pings,
               count(*) FILTER (WHERE network_type = 'NO_SIGNAL') AS no_signal_pings,
               sum(CAST(round(speed_kmh * 1000000) AS BIGINT)) AS sm, sum(battery_pct) AS bs
        FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate GROUP BY ALL)), fleet_totals AS (
    SELECT zone_id, vehicle_type, sum(unique_couriers) AS unique_couriers, sum(pings_idle) AS idle,
           sum(pings_delivering) AS delivering, sum(pings_on_pickup) AS on_pickup,
           sum(pings_offline) AS offline, sum(low_battery_pings) AS low_battery,
           sum(no_signal_pings) AS no_signal,
           ((sum(CAST(round(avg_speed_kmh * 100) AS BIGINT)) * 20 + 100 * count(*))
             // (200 * count(*))) / 10.0 AS avg_speed,
           ((sum(CAST(round(avg_battery_pct * 10) AS BIGINT)) * 20 + 10 * count(*))
             // (20 * count(*))) / 10.0 AS avg_battery
    FROM fleet GROUP BY 1, 2)
SELECT zone_id, sum(low_battery) AS low_battery, sum(no_signal) AS no_signal FROM fleet_totals GROUP BY 1
