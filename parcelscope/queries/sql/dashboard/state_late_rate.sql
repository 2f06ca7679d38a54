-- uses: fact_order
SELECT customer_state, count(*) AS orders, count(order_delivered_customer_date) AS arrived,
       sum(is_late)::BIGINT AS late_orders, sum(is_prolonged)::BIGINT AS prolonged_orders,
       100 * late_orders / nullif(arrived, 0) AS late_pct,
       100 * prolonged_orders / nullif(arrived, 0) AS prolonged_pct
FROM fact_order
JOIN market_orders USING (order_id)
WHERE customer_state IS NOT NULL
GROUP BY customer_state
