SELECT * EXCLUDE (record_id, age, product_sk),
    landed_at = (SELECT max(landed_at) FROM product_catalogue) AS in_latest_extract
FROM products
