WITH cohorts AS (
    SELECT customer_id, min(month_start) AS cohort_month,
        count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM dated_orders GROUP BY customer_id
)
SELECT cohort_month,
    CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    CAST(sum(net) AS DOUBLE) AS net_revenue
FROM dated_orders JOIN cohorts USING (customer_id) GROUP BY cohort_month, month_start, cohort_size
