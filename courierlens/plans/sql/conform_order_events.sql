-- Order events with both delivery times as timestamps and the UTC hour bucket.
SELECT event_id, order_id, restaurant_id, courier_id, zone_id, event_type, event_time,
       ingestion_time, order_value_cents, delivery_fee_cents, item_count, payment_method, platform,
       is_duplicate, make_timestamptz(estimated_delivery_time * 1000) AS estimated_delivery_time,
       make_timestamptz(actual_delivery_time * 1000) AS actual_delivery_time,
       prep_duration_seconds, delivery_duration_seconds, customer_rating, cancellation_reason,
       date_trunc('hour', event_time) AS event_hour
FROM order_events
