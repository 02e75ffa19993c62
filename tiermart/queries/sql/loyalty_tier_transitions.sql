SELECT CAST(date_trunc('month', landed_date) AS DATE) AS month_start, from_tier,
    loyalty_tier AS to_tier, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, lag(loyalty_tier) OVER (PARTITION BY customer_id ORDER BY landed_date) AS from_tier
    FROM customer_days WHERE loyalty_tier IS NOT NULL
)
WHERE from_tier <> loyalty_tier GROUP BY ALL
