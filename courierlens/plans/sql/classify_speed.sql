-- Every ping labelled by speed at a 150 km/h limit.
SELECT event_id, courier_id, event_time, speed_kmh,
       CASE WHEN speed_kmh <= 150 THEN 'Normal' ELSE 'Anomalous' END AS speed_class
FROM courier_pings
