SELECT customer_id, count(is_current) AS current_rows,
    CASE WHEN count(is_current) = 0 THEN 'new'
         WHEN count(record_id) = 0 THEN 'absent'
         WHEN bool_or(d.city <> c.city OR d.loyalty_tier <> c.loyalty_tier) THEN 'changed'
         WHEN bool_or((d.city IS NULL) <> (c.city IS NULL)
             OR (d.loyalty_tier IS NULL) <> (c.loyalty_tier IS NULL)) THEN 'null_change'
         WHEN bool_or(d.customer_name IS DISTINCT FROM c.customer_name
             OR d.email IS DISTINCT FROM c.email) THEN 'untracked_change'
         ELSE 'unchanged' END AS change_type
FROM (SELECT * FROM customer_dim_stored WHERE is_current) d
FULL JOIN customers c USING (customer_id)
GROUP BY customer_id
