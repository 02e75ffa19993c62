WITH change_times AS (
    SELECT 'order_events' AS dataset, unnest(['order_updated_at', 'landed_at', NULL]) AS name,
        unnest([order_updated_at, landed_at, NULL]) AS changed_at FROM order_events
    UNION ALL
    SELECT 'crm_customers', unnest(['updated_at', 'landed_at', NULL]),
        unnest([updated_at, landed_at, NULL]) FROM crm_customers
    UNION ALL
    SELECT 'inventory_snapshots', unnest(['landed_at', NULL]), unnest([landed_at, NULL])
    FROM inventory_snapshots
    UNION ALL
    SELECT 'product_catalogue', unnest(['landed_at', NULL]), unnest([landed_at, NULL])
    FROM product_catalogue
    UNION ALL
    SELECT 'fx_rates', NULL, NULL FROM fx_rates
),
active AS (
    SELECT *, CASE WHEN watermark_column IS NOT NULL
        THEN CAST(last_watermark_value AS TIMESTAMP) END AS watermark
    FROM source_control WHERE is_active
)
SELECT control_id, source_system, if(count(dataset) > 0, 'SUCCESS', 'FAILED') AS status,
    count(dataset) FILTER (watermark IS NULL OR changed_at > watermark) AS records_written,
    if(count(dataset) > 0, greatest(max(changed_at), watermark), NULL) AS new_watermark
FROM active LEFT JOIN change_times
    ON dataset = source_dataset AND name IS NOT DISTINCT FROM watermark_column
GROUP BY control_id, source_system, watermark
