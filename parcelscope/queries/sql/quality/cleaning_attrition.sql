SELECT CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN p.product_category_name IS NULL THEN 'no_category'
            WHEN t.product_category_name IS NULL THEN 'no_translation'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN s.seller_id IS NULL THEN 'no_seller'
            WHEN order_status <> 'delivered' THEN 'not_delivered'
            WHEN order_purchase_timestamp::DATE NOT BETWEEN '2017-01-01' AND '2018-06-30'
                THEN 'outside_window'
            WHEN order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
                OR order_delivered_customer_date IS NULL THEN 'missing_time'
            WHEN order_delivered_carrier_date
                NOT BETWEEN order_approved_at AND order_delivered_customer_date THEN 'reversed_time'
            ELSE 'kept' END AS reason,
       count(*) AS item_cnt, count(DISTINCT i.order_id) AS orders,
       sum(price + freight_value)::DECIMAL(22, 2) AS total_value
FROM order_items AS i
LEFT JOIN market_orders AS o ON o.order_id = i.order_id
LEFT JOIN products AS p ON p.product_id = i.product_id
LEFT JOIN category_translation AS t ON t.product_category_name = p.product_category_name
LEFT JOIN customers AS c ON c.customer_id = o.customer_id
LEFT JOIN sellers AS s ON s.seller_id = i.seller_id
GROUP BY ALL
