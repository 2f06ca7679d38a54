-- uses: agg_state, fact_order
SELECT CASE WHEN EXISTS (FROM agg_state) THEN count(customer_state) END AS state_sum,
       count(DISTINCT customer_unique_id) AS fact_cust
FROM (SELECT DISTINCT customer_state, customer_unique_id FROM fact_order)
