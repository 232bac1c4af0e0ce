WITH waits AS (
    SELECT arg_min(zone_id, (epoch_us(event_time), zone_id)) FILTER (WHERE event_type = 'ORDER_PLACED') AS zone_id,
           min(epoch_us(event_time)) FILTER (WHERE event_type = 'ORDER_PLACED') AS low,
           coalesce(min(epoch_us(event_time)) FILTER (WHERE event_type IN (
                        'COURIER_ASSIGNED', 'COURIER_PICKED_UP', 'ORDER_DELIVERED', 'ORDER_CANCELLED')),
                    (SELECT max(epoch_us(event_time)) FROM order_events)) AS high
    FROM order_events GROUP BY order_id
), parts AS (
    SELECT zone_id, w, low, greatest(low, w * 300000000) AS a, least(high, (w + 1) * 300000000) AS b
    FROM (SELECT *, unnest(range(low // 300000000, (high - 1) // 300000000 + 1)) AS w FROM waits WHERE high > low)
), peaks AS (
    SELECT zone_id, w, max(n) AS peak
    FROM (SELECT x.zone_id, x.w, x.a, count(*) AS n
          FROM (SELECT DISTINCT zone_id, w, a FROM parts) x
          JOIN parts y ON y.zone_id = x.zone_id AND y.w = x.w AND y.a <= x.a AND y.b > x.a
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT make_timestamptz(w * 300000000) AS window_start, zone_id, sum(b - a) / 300e6 AS avg_waiting,
       any_value(peak) AS peak_waiting, max(b - low) / 60e6 AS longest_wait_min
FROM parts JOIN peaks USING (zone_id, w) GROUP BY w, zone_id
