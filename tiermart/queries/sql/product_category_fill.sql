-- Not stated: predicted_category
SELECT product_id, category, category IS NOT NULL AND product_id[-1] IN ('0', '5') AS held_out
FROM products
