-- Not stated: ingestion_timestamp, run_id
SELECT *, 'orders' AS source_system FROM order_events
