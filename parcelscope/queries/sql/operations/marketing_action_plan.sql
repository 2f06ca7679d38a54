-- uses: fact_order, route_delivery_estimates, dim_customer_rfm
WITH calls AS (
    SELECT fact_order.*, unnest([
        CASE WHEN distance_km < 300 THEN 'fast_delivery' END,
        CASE WHEN distance_km BETWEEN 300 AND 900
              AND order_delivered_customer_date >= order_purchase_ts + INTERVAL 30 DAY
             THEN 'investigate' END,
        CASE WHEN distance_km >= 2000
               OR order_estimated_delivery_date::DATE - order_purchase_ts::DATE > 30
             THEN 'manage_expectations' END]) AS action
    FROM fact_order JOIN market_orders USING (order_id)
),
audiences AS (
    SELECT customer_unique_id, action, count(*) OVER own AS orders,
           (sum(order_value) OVER own)::DECIMAL(22, 2) AS total_value,
           min(review_score) OVER own AS worst_review, order_id AS last_order_id,
           customer_state, seller_state
    FROM calls WHERE action IS NOT NULL
    WINDOW own AS (PARTITION BY customer_unique_id, action)
    QUALIFY row_number() OVER (own ORDER BY order_purchase_ts DESC, order_id) = 1
)
SELECT audiences.* EXCLUDE (seller_state), suggested_days, r_score, f_score, m_score
FROM audiences
LEFT JOIN route_delivery_estimates USING (seller_state, customer_state)
LEFT JOIN dim_customer_rfm USING (customer_unique_id)
