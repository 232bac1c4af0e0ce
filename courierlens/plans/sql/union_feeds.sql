-- Current and old-schema pings by column name; missing columns are null.
SELECT event_id, courier_id, order_id, zone_id, event_time, ingestion_time, latitude, longitude, speed_kmh, heading_degrees, courier_status, vehicle_type, battery_pct, network_type, is_duplicate, CAST(NULL AS VARCHAR) AS schema_version,
       CAST(NULL AS TIMESTAMPTZ) AS processing_time
FROM courier_pings
UNION ALL
SELECT event_id, courier_id, order_id, zone_id, event_time, CAST(NULL AS TIMESTAMPTZ),
       latitude, longitude, speed_kmh, heading_degrees, courier_status, vehicle_type, battery_pct,
       network_type, is_duplicate, schema_version, processing_time
FROM legacy_pings
