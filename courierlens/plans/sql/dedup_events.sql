-- One order event per event_id: unflagged, then null flag, then flagged; earliest arrival first.
SELECT event_id, order_id, restaurant_id, courier_id, zone_id, event_type, event_time, ingestion_time, order_value_cents, delivery_fee_cents, item_count, payment_method, platform, is_duplicate, estimated_delivery_time, actual_delivery_time, prep_duration_seconds, delivery_duration_seconds, customer_rating, cancellation_reason FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY CASE WHEN is_duplicate = false THEN 0 WHEN is_duplicate IS NULL THEN 1 ELSE 2 END,
                 ingestion_time) AS rn
    FROM order_events)
WHERE rn = 1
