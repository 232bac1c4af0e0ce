-- Pings at or under 120 km/h.
SELECT event_id, courier_id, order_id, zone_id, event_time, ingestion_time, latitude, longitude, speed_kmh, heading_degrees, courier_status, vehicle_type, battery_pct, network_type, is_duplicate FROM courier_pings WHERE speed_kmh <= 120
