WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(landed_at)), max(landed_at), INTERVAL 1 MONTH))) AS month_end
    FROM crm_customers
),
states AS (
    SELECT * FROM month_ends JOIN ranked_crm ON landed_date <= month_end
    QUALIFY age = min(age) OVER (PARTITION BY month_end, customer_id)
)
SELECT month_end, city, loyalty_tier, count(*) AS customers FROM states GROUP BY ALL
