-- Order events of three zones at or after 24 hours before 2026-03-04 00:00 UTC.
SELECT event_id, order_id, restaurant_id, courier_id, zone_id, event_type, event_time, ingestion_time, order_value_cents, delivery_fee_cents, item_count, payment_method, platform, is_duplicate, estimated_delivery_time, actual_delivery_time, prep_duration_seconds, delivery_duration_seconds, customer_rating, cancellation_reason FROM order_events
WHERE zone_id IN ('old_town', 'harbor', 'riverside')
  AND event_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00'
