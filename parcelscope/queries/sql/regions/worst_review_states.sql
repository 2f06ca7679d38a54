-- uses: order_wide
SELECT customer_state,
       row_number() OVER (ORDER BY avg(review_score) NULLS LAST, customer_state)::INT AS state_rank,
       count(*) AS orders, count(review_score) AS reviewed, avg(review_score) AS avg_review
FROM order_wide
WHERE customer_state IS NOT NULL
GROUP BY customer_state
QUALIFY state_rank <= 10
