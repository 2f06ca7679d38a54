-- uses: fact_order
SELECT seller_state, customer_state, count(*) AS orders, sum(is_late)::BIGINT AS late_orders,
       avg(order_estimated_delivery_date::DATE - order_purchase_ts::DATE) AS avg_promised_days,
       list_sort(list(order_delivered_customer_date::DATE - order_purchase_ts::DATE))
           [(9 * count(*) + 9) // 10]::INT AS suggested_days
FROM fact_order
JOIN market_orders USING (order_id, order_status)
WHERE order_status = 'delivered' AND order_delivered_customer_date > order_delivered_carrier_date
  AND seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state
