WITH extracts AS (
    SELECT landed_at, lag(landed_at) OVER (ORDER BY landed_at) AS previous
    FROM product_catalogue GROUP BY landed_at
),
listed AS (
    SELECT * FROM ranked_products QUALIFY age = min(age) OVER (PARTITION BY product_id, landed_at)
),
older AS (
    SELECT l.* REPLACE (e.landed_at AS landed_at)
    FROM listed l JOIN extracts e ON l.landed_at = e.previous
)
SELECT landed_at, product_id,
    CASE WHEN o.record_id IS NULL THEN 'added'
         WHEN n.record_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.category AS old_category, n.category AS new_category,
    o.unit_price_standard AS old_price, n.unit_price_standard AS new_price
FROM older o FULL JOIN listed n USING (landed_at, product_id)
WHERE o.record_id IS NULL OR n.record_id IS NULL
    OR o.product_name IS DISTINCT FROM n.product_name OR o.category IS DISTINCT FROM n.category
    OR o.sub_category IS DISTINCT FROM n.sub_category OR o.is_active IS DISTINCT FROM n.is_active
    OR o.unit_price_standard IS DISTINCT FROM n.unit_price_standard
