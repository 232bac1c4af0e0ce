-- Current and old-schema pings in one canonical table with hour bucket and source.
SELECT event_id, courier_id, order_id, zone_id, event_time, ingestion_time, latitude, longitude, speed_kmh, heading_degrees, courier_status, vehicle_type, battery_pct, network_type, is_duplicate, date_trunc('hour', event_time) AS event_hour, 'current' AS source
FROM courier_pings
UNION ALL
SELECT event_id, courier_id, order_id, zone_id, event_time, processing_time, latitude, longitude,
       speed_kmh, heading_degrees, courier_status, vehicle_type, battery_pct,
       CASE network_type WHEN 'FIVE_G' THEN '5G' WHEN 'FOUR_G' THEN '4G'
                         WHEN 'THREE_G' THEN '3G' ELSE network_type END,
       is_duplicate, date_trunc('hour', event_time), 'legacy'
FROM legacy_pings
