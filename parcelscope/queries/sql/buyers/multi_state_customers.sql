-- uses: fact_order
SELECT customer_unique_id, count(*) AS orders, count(DISTINCT customer_state) AS state_cnt,
       state_cnt - 1 AS excess,
       string_agg(DISTINCT customer_state, ',' ORDER BY customer_state) AS states
FROM fact_order
WHERE customer_state IS NOT NULL
GROUP BY customer_unique_id
HAVING state_cnt > 1
