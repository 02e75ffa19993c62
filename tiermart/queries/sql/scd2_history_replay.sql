SELECT row_number() OVER (ORDER BY customer_id, version_no) AS customer_sk, * FROM customer_versions
