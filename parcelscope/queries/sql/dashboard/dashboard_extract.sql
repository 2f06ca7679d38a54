-- uses: kept_orders
WITH labelled AS (
    SELECT *, coalesce(customer_state, '(none)') AS state,
           coalesce(review_score::VARCHAR, '(none)') AS score, order_ym AS month
    FROM kept_orders
)
SELECT coalesce(month, '(all)') AS order_ym, coalesce(state, '(all)') AS customer_state,
       coalesce(score, '(all)') AS review_score, count(*) AS orders,
       count(DISTINCT customer_unique_id) AS people, sum(is_canceled)::BIGINT AS canceled_orders,
       sum(order_value)::DECIMAL(22, 2) AS total_revenue,
       sum(lost_value)::DECIMAL(22, 2) AS canceled_value,
       avg(kept_review) AS avg_review, avg(kept_delivery) AS avg_delivery
FROM labelled
GROUP BY CUBE (month, state, score)
HAVING count(*) > 0
