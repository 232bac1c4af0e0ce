WITH p AS (
    SELECT CASE WHEN speed_kmh <= 150 THEN 'Normal' ELSE 'Anomalous' END AS speed_class,
           CASE WHEN speed_kmh <= 150 THEN 5.0 ELSE 10.0 END AS width, speed_kmh
    FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
)
SELECT speed_class, floor(speed_kmh / width) * width AS bin_start,
       floor(speed_kmh / width) * width + width AS bin_end, count(*) AS pings
FROM p GROUP BY speed_class, width, floor(speed_kmh / width)
