-- Latest unflagged order event, its age in whole minutes at 2026-03-04 00:00 UTC and a label.
WITH m AS (
    SELECT max(event_time) AS latest_event_time FROM order_events
    WHERE is_duplicate IS NULL OR NOT is_duplicate
), a AS (
    SELECT latest_event_time,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-03-04 00:00:00+00')
                       - epoch_us(latest_event_time)) / 60000000.0) AS BIGINT) AS age_min
    FROM m
)
SELECT latest_event_time, age_min,
       CASE WHEN latest_event_time IS NULL THEN 'No data'
            WHEN age_min < 60 THEN 'Live' ELSE 'Stale' END AS status
FROM a
