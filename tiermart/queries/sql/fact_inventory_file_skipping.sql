-- Not stated: files_before, files_after, total_files
SELECT 'product_id' AS filter_column, product_id AS filter_value, count(*) AS matching_rows
FROM stock GROUP BY product_id
UNION ALL
SELECT 'snapshot_date', CAST(snapshot_date AS VARCHAR), count(*) FROM stock GROUP BY snapshot_date
