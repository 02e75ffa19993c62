WITH places AS (
    SELECT DISTINCT file_id, column_name,
        list_position(expected, column_name) AS expected_position,
        list_position(header, column_name) AS actual_position
    FROM (SELECT *, unnest(expected || header) AS column_name FROM file_lines)
)
SELECT file_id, column_name,
    CASE WHEN actual_position IS NULL THEN 'missing'
         WHEN expected_position IS NULL THEN 'unexpected' ELSE 'moved' END AS drift,
    expected_position, actual_position
FROM places WHERE expected_position IS DISTINCT FROM actual_position
