WITH p AS (SELECT *, row_number() OVER () AS rid FROM courier_pings
           WHERE is_duplicate IS NULL OR NOT is_duplicate),
d AS (
    SELECT p.event_id, p.courier_id, p.event_time, p.zone_id AS reported_zone_id,
           arg_min(z.zone_id, ((p.latitude - z.lat) * (p.latitude - z.lat)
                               + (p.longitude - z.lon) * (p.longitude - z.lon), z.zone_id))
             AS derived_zone_id
    FROM p, zones z
    GROUP BY p.rid, p.event_id, p.courier_id, p.event_time, p.zone_id
)
SELECT *, reported_zone_id = derived_zone_id AS matches FROM d
