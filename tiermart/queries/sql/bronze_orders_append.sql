SELECT *, TIMESTAMP '2024-01-01' AS ingestion_timestamp, 'orders' AS source_system,
    'run-1' AS run_id
FROM order_events
