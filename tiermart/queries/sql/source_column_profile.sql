-- Estimated: distinct_estimate
WITH cells AS (
    FROM (
        SELECT 'order_events' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM order_events
        UNION ALL BY NAME
        SELECT 'inventory_snapshots' AS table_name, CAST(COLUMNS(*) AS VARCHAR)
        FROM inventory_snapshots
        UNION ALL BY NAME
        SELECT 'crm_customers' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM crm_customers
        UNION ALL BY NAME
        SELECT 'product_catalogue' AS table_name, CAST(COLUMNS(*) AS VARCHAR) FROM product_catalogue
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT c.table_name, column_name, count(name) AS row_count, count(name) - count(x) AS null_count,
    CAST(max(length(x)) FILTER (data_type = 'VARCHAR') AS INTEGER) AS max_length,
    count(DISTINCT x) AS distinct_estimate
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND name = column_name
WHERE c.table_name IN ('order_events', 'inventory_snapshots', 'crm_customers', 'product_catalogue')
GROUP BY ALL
