WITH data_lines AS (
    SELECT dropped_at, header, expected, string_split(unnest(lines[2:]), ',') AS f FROM file_lines
),
attempts AS (
    SELECT CAST(dropped_at AS DATE) AS drop_date, column_name,
        trim(f[list_position(header, column_name)], ' ') AS x,
        coalesce(if(column_name = 'snapshot_date',
            CAST(TRY_CAST(x AS DATE) AS VARCHAR) = x AND length(x) = 10,
            regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS INTEGER) IS NOT NULL), false) AS ok
    FROM (SELECT *, unnest(expected[3:]) AS column_name FROM data_lines)
    WHERE len(f) = len(header) AND list_contains(header, column_name)
)
SELECT drop_date, column_name, count(*) FILTER (x = '') AS empty_values,
    count(*) FILTER (ok) AS converted_values,
    count(*) FILTER (x <> '' AND NOT ok) AS failed_values,
    min(x) FILTER (x <> '' AND NOT ok) AS smallest_failure
FROM attempts GROUP BY ALL
