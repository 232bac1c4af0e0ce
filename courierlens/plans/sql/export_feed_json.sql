-- JSON Lines read back: the ping feed with both times as epoch milliseconds.
SELECT event_id, courier_id, order_id, zone_id, epoch_ms(event_time) AS event_time,
       epoch_ms(ingestion_time) AS ingestion_time, latitude, longitude, speed_kmh,
       heading_degrees, courier_status, vehicle_type, battery_pct, network_type, is_duplicate
FROM courier_pings
