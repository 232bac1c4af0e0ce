WITH events AS (
    SELECT * FROM order_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY CASE WHEN NOT is_duplicate THEN 0 WHEN is_duplicate IS NULL
                               THEN 1 ELSE 2 END, ingestion_time) = 1
), assigned AS (
    SELECT event_id, order_id, courier_id, event_time, r.lat, r.lon
    FROM events LEFT JOIN (SELECT restaurant_id, unnest(min({'lat': lat, 'lon': lon})) FROM restaurants GROUP BY 1) r
    USING (restaurant_id)
    WHERE event_type = 'COURIER_ASSIGNED' AND courier_id IS NOT NULL
), pings AS (
    SELECT event_id, courier_id, event_time, latitude, longitude, courier_status, is_duplicate FROM courier_pings
    UNION ALL
    SELECT event_id, courier_id, event_time, latitude, longitude, courier_status, is_duplicate FROM legacy_pings
), places AS (
    SELECT a.event_id, p.courier_id,
           arg_max({'lat': latitude, 'lon': longitude, 'status': courier_status}, (epoch_us(p.event_time), p.event_id)) AS at
    FROM assigned a JOIN pings p
      ON p.event_time BETWEEN a.event_time - INTERVAL 30 SECONDS AND a.event_time
    WHERE p.is_duplicate IS NOT TRUE AND NOT coalesce(latitude = 0 AND longitude = 0, false) AND p.courier_id IS NOT NULL
    GROUP BY 1, 2
), distances AS (
    SELECT a.event_id, p.courier_id, p.at.status, p.courier_id = a.courier_id AS own,
           111 * sqrt((p.at.lat - a.lat) ** 2 + ((p.at.lon - a.lon) * cos(radians(a.lat))) ** 2) AS km
    FROM assigned a JOIN places p USING (event_id)
), idle AS (
    SELECT event_id, arg_min(courier_id, (km, courier_id)) AS nearest_courier_id, min(km) AS nearest_km
    FROM distances WHERE NOT own AND status = 'ONLINE_IDLE' AND km IS NOT NULL GROUP BY 1
)
SELECT a.event_id, a.order_id, a.courier_id, d.km AS courier_km, nearest_courier_id, nearest_km
FROM assigned a LEFT JOIN distances d ON d.event_id = a.event_id AND d.own LEFT JOIN idle i ON i.event_id = a.event_id
