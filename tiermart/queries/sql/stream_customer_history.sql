-- Not stated: customer_sk
SELECT * FROM customer_versions
