-- uses: order_items_geo
SELECT order_id, sum(price + freight_value)::DECIMAL(22, 2) AS order_value,
       first(seller_state ORDER BY seller_state IS NULL, price DESC, order_item_id) AS seller_state,
       max(distance_km) AS distance_km
FROM order_items_geo
GROUP BY ALL
