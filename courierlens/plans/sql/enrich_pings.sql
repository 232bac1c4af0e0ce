-- Every ping with the courier's home zone and vehicle and the reported zone's centre.
SELECT p.event_id, p.courier_id, p.zone_id, p.event_time, p.courier_status, p.latitude,
       p.longitude, c.zone_id AS home_zone_id, c.vehicle_type AS home_vehicle_type,
       z.lat AS zone_lat, z.lon AS zone_lon
FROM courier_pings p
LEFT JOIN couriers c ON p.courier_id = c.courier_id
LEFT JOIN zones z ON p.zone_id = z.zone_id
