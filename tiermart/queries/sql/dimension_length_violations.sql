WITH texts AS (
    SELECT 'dim_customer' AS table_name, customer_id AS natural_id,
        unnest(['customer_id', 'customer_name', 'email', 'city', 'loyalty_tier']) AS column_name,
        unnest([50, 200, 200, 100, 50]) AS max_length,
        unnest([customer_id, customer_name, email, city, loyalty_tier]) AS x
    FROM customers
    UNION ALL
    SELECT 'dim_product', product_id,
        unnest(['product_id', 'product_name', 'category', 'sub_category']),
        unnest([50, 300, 100, 100]), unnest([product_id, product_name, category, sub_category])
    FROM products
    UNION ALL
    SELECT 'dim_warehouse', warehouse_id,
        unnest(['warehouse_id', 'warehouse_name', 'city', 'region', 'country']),
        unnest([50, 200, 100, 100, 100]),
        unnest([warehouse_id, warehouse_name, city, region, country])
    FROM warehouses
)
SELECT * EXCLUDE (x), CAST(length(x) AS INTEGER) AS actual_length
FROM texts WHERE length(x) > max_length
