-- Not stated: p50, p90, p99
SELECT category, count(*) AS order_count
FROM current_orders LEFT JOIN products USING (product_id) GROUP BY category
