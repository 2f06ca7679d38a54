-- uses: clean_delivered
SELECT customer_state, category, count(*) AS orders, count(*) FILTER (deliver <= 10) AS fast_orders,
       avg(deliver) AS avg_deliver, avg(review_score) AS avg_review,
       row_number() OVER (PARTITION BY customer_state
                          ORDER BY avg(round(deliver * 86400)), category)::INT AS speed_rank
FROM (
    SELECT DISTINCT customer_state, product_category_name_english AS category, order_id, deliver,
           review_score
    FROM clean_delivered WHERE customer_state IS NOT NULL
)
GROUP BY customer_state, category
