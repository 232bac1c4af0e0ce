-- Order events whose retry flag is false or null.
SELECT event_id, order_id, restaurant_id, courier_id, zone_id, event_type, event_time, ingestion_time, order_value_cents, delivery_fee_cents, item_count, payment_method, platform, is_duplicate, estimated_delivery_time, actual_delivery_time, prep_duration_seconds, delivery_duration_seconds, customer_rating, cancellation_reason FROM order_events WHERE is_duplicate IS NULL OR NOT is_duplicate
