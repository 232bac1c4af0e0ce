SELECT 'orders' AS feed, 'courier_id' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING') AND courier_id IS NOT NULL
UNION ALL
SELECT 'orders' AS feed, 'prep_duration_seconds' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type = 'COURIER_ASSIGNED' AND prep_duration_seconds IS NULL
UNION ALL
SELECT 'orders' AS feed, 'actual_delivery_time' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type = 'ORDER_DELIVERED' AND actual_delivery_time IS NULL
UNION ALL
SELECT 'orders' AS feed, 'delivery_duration_seconds' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type = 'ORDER_DELIVERED' AND delivery_duration_seconds IS NULL
UNION ALL
SELECT 'orders' AS feed, 'cancellation_reason' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type = 'ORDER_CANCELLED' AND cancellation_reason IS NULL
UNION ALL
SELECT 'orders' AS feed, 'customer_rating' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE customer_rating < 1 OR customer_rating > 5
UNION ALL
SELECT 'orders' AS feed, 'event_type' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE event_type IS NULL OR event_type NOT IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING', 'COURIER_ASSIGNED',
                                                      'COURIER_PICKED_UP', 'ORDER_DELIVERED', 'ORDER_CANCELLED')
UNION ALL
SELECT 'orders' AS feed, 'payment_method' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE payment_method IS NULL OR payment_method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'DIGITAL_WALLET', 'CASH')
UNION ALL
SELECT 'orders' AS feed, 'platform' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM order_events WHERE platform IS NULL OR platform NOT IN ('IOS', 'ANDROID', 'WEB')
UNION ALL
SELECT 'pings' AS feed, 'order_id' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE courier_status IN ('ONLINE_IDLE', 'OFFLINE') AND order_id IS NOT NULL
UNION ALL
SELECT 'pings' AS feed, 'heading_degrees' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE heading_degrees IS NULL OR heading_degrees < 0 OR heading_degrees > 360
UNION ALL
SELECT 'pings' AS feed, 'battery_pct' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE battery_pct IS NULL OR battery_pct < 5 OR battery_pct > 100
UNION ALL
SELECT 'pings' AS feed, 'speed_kmh' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE speed_kmh IS NULL OR speed_kmh > 200
UNION ALL
SELECT 'pings' AS feed, 'courier_status' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE courier_status IS NULL OR courier_status NOT IN ('ONLINE_IDLE', 'ONLINE_PICKUP', 'ONLINE_DELIVERING', 'OFFLINE')
UNION ALL
SELECT 'pings' AS feed, 'vehicle_type' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE vehicle_type IS NULL OR vehicle_type NOT IN ('BICYCLE', 'MOTORCYCLE', 'CAR', 'SCOOTER')
UNION ALL
SELECT 'pings' AS feed, 'network_type' AS column_name, count(*) AS violations, max(event_time) AS latest_at
FROM courier_pings WHERE network_type IS NULL OR network_type NOT IN ('5G', '4G', '3G', 'NO_SIGNAL')
