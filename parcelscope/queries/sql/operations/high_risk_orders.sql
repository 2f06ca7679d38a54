SELECT order_id, customer_unique_id, customer_state,
       (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS promised_days
FROM market_orders
LEFT JOIN customers USING (customer_id)
WHERE promised_days > 30
