SELECT source_system, strftime(landed_at, 'run-%Y%m%d') AS run_id,
    source_system || strftime(landed_at, '/%Y/%m/%d') AS landing_folder,
    max(landed_at) AS ingestion_timestamp, count(*) AS records_written, 'SUCCESS' AS status
FROM (
    SELECT 'orders' AS source_system, landed_at FROM order_events
    UNION ALL SELECT 'inventory', landed_at FROM inventory_snapshots
    UNION ALL SELECT 'crm', landed_at FROM crm_customers
    UNION ALL SELECT 'product_catalogue', landed_at FROM product_catalogue
)
GROUP BY 1, 2, 3
