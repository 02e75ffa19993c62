WITH ranked AS (
    SELECT product_id, sum(net) AS revenue, row_number() OVER best_first AS revenue_rank,
        sum(sum(net)) OVER best_first AS so_far, sum(sum(net)) OVER () AS total
    FROM current_orders GROUP BY product_id HAVING sum(net) > 0
    WINDOW best_first AS (ORDER BY sum(net) DESC, product_id)
)
SELECT product_id, CAST(revenue AS DOUBLE) AS net_revenue, revenue_rank,
    CAST(so_far AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
    CASE WHEN (so_far - revenue) * 100 < total * 80 THEN 'A'
         WHEN (so_far - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
