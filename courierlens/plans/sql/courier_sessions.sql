WITH p AS (
    SELECT courier_id, event_time, courier_status,
           lag(event_time) OVER (PARTITION BY courier_id ORDER BY event_time) AS prev
    FROM courier_pings WHERE is_duplicate IS NULL OR NOT is_duplicate
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 SECOND THEN 1 ELSE 0 END)
              OVER (PARTITION BY courier_id ORDER BY event_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM p
)
SELECT courier_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 SECOND AS session_end,
       count(*) AS pings, count(*) FILTER (WHERE courier_status = 'ONLINE_DELIVERING') AS delivering_pings
FROM s GROUP BY courier_id, sid
