SELECT control_id, source_system, load_frequency, last_watermark_value,
    CAST(row_number() OVER (ORDER BY execution_order, control_id) AS INTEGER) AS run_position,
    if(watermark_column IS NULL, 'full', 'incremental') AS load_mode,
    updated_at + to_hours(CASE load_frequency
        WHEN 'every_4_hours' THEN 4 WHEN 'daily' THEN 24 WHEN 'weekly' THEN 168 END) AS next_run_at,
    coalesce(next_run_at <= TIMESTAMP '2024-01-01', false) AS is_due
FROM source_control WHERE is_active
