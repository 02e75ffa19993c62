-- Not stated: committed_at
WITH loads AS (
    SELECT n, DATE '2023-12-30' + CAST(n AS INTEGER) AS load_date FROM range(3) t(n)
),
sizes AS (
    SELECT n, load_date, sum(count(DISTINCT order_id)) OVER (ORDER BY n) AS so_far
    FROM loads LEFT JOIN ranked_events ON landed_at < load_date GROUP BY n, load_date
)
SELECT version, if(version = 2 * n, 'WRITE', 'OPTIMIZE') AS operation, load_date,
    CAST(so_far AS BIGINT) AS table_rows
FROM range(1, 6) t(version) JOIN sizes ON n = version // 2
