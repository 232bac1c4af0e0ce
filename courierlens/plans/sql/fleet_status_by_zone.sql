SELECT zone_id, courier_status, count(DISTINCT courier_id) AS couriers
FROM courier_pings
WHERE is_duplicate IS NULL OR NOT is_duplicate
GROUP BY 1, 2
