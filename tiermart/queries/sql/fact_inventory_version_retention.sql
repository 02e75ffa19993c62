WITH versions AS (
    SELECT CAST(version AS BIGINT) AS version, committed_at, coalesce(
        lead(committed_at) OVER (ORDER BY version) >= TIMESTAMP '2024-01-01' - INTERVAL 168 HOURS,
        true) AS retained
    FROM (VALUES (0, TIMESTAMP '2023-12-10'), (1, TIMESTAMP '2023-12-20'),
                 (2, TIMESTAMP '2023-12-28'), (3, TIMESTAMP '2024-01-01')) t(version, committed_at)
),
held AS (
    SELECT version, units_dispatched AS units
    FROM versions JOIN ranked_stock ON landed_at < committed_at
    QUALIFY age = min(age) OVER (PARTITION BY version, product_id, warehouse_id, snapshot_date)
)
SELECT version, committed_at, retained, if(retained, count(units), NULL) AS row_count,
    if(retained, CAST(coalesce(sum(units), 0) AS BIGINT), NULL) AS units_dispatched
FROM versions LEFT JOIN held USING (version) GROUP BY version, committed_at, retained
