-- uses: zip_routes
SELECT order_id, order_item_id, seller_id, seller_state, price, freight_value, distance_km
FROM market_orders
JOIN customers USING (customer_id)
JOIN order_items USING (order_id)
JOIN sellers USING (seller_id)
LEFT JOIN zip_routes USING (seller_zip_code_prefix, customer_zip_code_prefix)
