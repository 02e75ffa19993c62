-- Not stated: product_sk
SELECT product_id, product_name, category, sub_category, unit_price_standard,
    coalesce(is_active, true) AS is_active, landed_at
FROM products
