SELECT *, 'run-1' AS run_id, max(updated_at) OVER () AS new_watermark
FROM crm_customers WHERE updated_at > TIMESTAMP '2023-07-01'
