-- uses: fact_order
SELECT customer_state, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (payment_value IS NOT NULL) AS paid_orders,
       sum(payment_value)::DECIMAL(22, 2) AS total_paid,
       total_paid::DOUBLE / paid_orders AS avg_paid
FROM fact_order
LEFT JOIN order_payments USING (order_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
