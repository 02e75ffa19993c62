WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, coalesce(end_date, DATE 'infinity') AS stop,
        count(*) OVER (PARTITION BY customer_sk) AS key_uses
    FROM customer_dim_stored
),
covering AS (SELECT * FROM versions WHERE stop > start_date),
counts AS (
    SELECT customer_id, count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS historical_rows
    FROM versions GROUP BY customer_id
),
found AS (
    SELECT customer_id, 'no_current' AS violation FROM counts WHERE current_rows = 0
    UNION SELECT customer_id, 'many_current' FROM counts WHERE current_rows > 1
    UNION SELECT customer_id, 'flag_mismatch' FROM versions WHERE is_current <> (end_date IS NULL)
    UNION SELECT customer_id, 'negative_span' FROM versions WHERE end_date < start_date
    UNION SELECT customer_id, 'shared_key' FROM versions WHERE key_uses > 1
    UNION
    SELECT customer_id, 'overlap' FROM covering a JOIN covering b USING (customer_id)
    WHERE a.id <> b.id AND a.start_date < b.stop AND b.start_date < a.stop
    UNION
    SELECT customer_id, 'gap' FROM covering a JOIN covering b USING (customer_id)
    GROUP BY customer_id, a.id
    HAVING bool_or(b.start_date > a.stop)
        AND NOT bool_or(b.start_date <= a.stop AND a.stop < b.stop)
)
SELECT * FROM found JOIN counts USING (customer_id)
