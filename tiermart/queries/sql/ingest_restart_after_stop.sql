WITH marks AS (
    SELECT run_id, cut_off, greatest(TIMESTAMP '2020-01-01', (
        SELECT max(order_updated_at) FROM order_events WHERE landed_at < cut_off)) AS mark
    FROM (VALUES ('run-1', DATE '2023-04-01'), ('run-2', DATE '2023-07-01'),
                 ('run-3', DATE '2023-10-01'), ('run-4', DATE '2024-01-01')) t(run_id, cut_off)
),
runs AS (
    SELECT *, lag(mark, 1, TIMESTAMP '2020-01-01') OVER (ORDER BY run_id) AS old_mark FROM marks
)
SELECT run_id, count(event_id) AS bronze_rows, count(DISTINCT event_id) AS distinct_events,
    CAST(1 AS BIGINT) AS success_entries, mark AS watermark_after
FROM runs LEFT JOIN order_events ON landed_at < cut_off AND order_updated_at > old_mark
GROUP BY run_id, mark
