SELECT o.event_id, o.order_id, o.restaurant_id, o.courier_id, o.zone_id, o.event_type, o.event_time,
       o.order_value_cents, r.name AS restaurant_name, r.lat AS restaurant_lat, r.lon AS restaurant_lon,
       c.vehicle_type AS courier_vehicle_type, c.zone_id AS courier_home_zone_id,
       z.lat AS zone_lat, z.lon AS zone_lon
FROM order_events o
LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
LEFT JOIN couriers c ON o.courier_id = c.courier_id
LEFT JOIN zones z ON o.zone_id = z.zone_id
WHERE o.is_duplicate IS NULL OR NOT o.is_duplicate
