WITH first_load AS (
    SELECT * FROM ranked_products WHERE landed_at < DATE '2023-07-01'
    QUALIFY age = min(age) OVER (PARTITION BY product_id)
)
SELECT row_number() OVER (ORDER BY o.record_id IS NULL, product_id) AS product_sk,
    product_id, n.product_name, n.category, n.sub_category, n.unit_price_standard,
    coalesce(n.is_active, true) AS is_active,
    CASE WHEN o.record_id IS NULL OR o.product_name IS DISTINCT FROM n.product_name
        OR o.category IS DISTINCT FROM n.category OR o.sub_category IS DISTINCT FROM n.sub_category
        OR o.unit_price_standard IS DISTINCT FROM n.unit_price_standard
        OR coalesce(o.is_active, true) <> coalesce(n.is_active, true)
        THEN DATE '2024-01-01' ELSE DATE '2023-07-01' END AS last_updated
FROM products n LEFT JOIN first_load o USING (product_id)
