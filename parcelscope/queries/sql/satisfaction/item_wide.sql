-- uses: review_mean
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       product_category_name, product_category_name_english,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       seller_zip_code_prefix, seller_city, seller_state, review_score,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay,
       epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS deliver,
       epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400 AS transit,
       epoch(order_delivered_carrier_date - order_approved_at) / 86400 AS preprocessing,
       (price + freight_value)::DECIMAL(22, 2) AS item_value
FROM order_items
JOIN market_orders USING (order_id)
JOIN customers USING (customer_id)
JOIN sellers USING (seller_id)
JOIN products USING (product_id)
JOIN category_translation USING (product_category_name)
LEFT JOIN review_mean USING (order_id)
