SELECT control_id, source_system, source_dataset, watermark_column, last_watermark_value,
    load_frequency, is_active, CAST(NULL AS BIGINT) AS bronze_rows
FROM source_control
UNION ALL
SELECT (SELECT coalesce(max(control_id), 0) + 1 FROM source_control),
    'order_pages', 'order_api_pages', 'fetched_at',
    coalesce(strftime(max(fetched_at), '%Y-%m-%dT%H:%M:%S.%fZ'), '2020-01-01T00:00:00Z'),
    'daily', true, count(*)
FROM order_api_pages WHERE fetched_at > TIMESTAMP '2020-01-01'
