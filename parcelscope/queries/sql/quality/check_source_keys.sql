WITH counts (position, n) AS (
    SELECT 1, count(*) FROM market_orders GROUP BY order_id
    UNION ALL SELECT 2, count(*) FROM order_items GROUP BY order_id
    UNION ALL SELECT 3, count(*) FROM order_items GROUP BY order_id, order_item_id
    UNION ALL SELECT 4, count(*) FROM customers GROUP BY customer_id
    UNION ALL SELECT 5, count(*) FROM customers GROUP BY customer_unique_id
    UNION ALL SELECT 6, count(*) FROM sellers GROUP BY seller_id
    UNION ALL SELECT 7, count(*) FROM products GROUP BY product_id
    UNION ALL SELECT 8, count(*) FROM order_reviews GROUP BY review_id
    UNION ALL SELECT 9, count(*) FROM order_reviews GROUP BY order_id
    UNION ALL SELECT 10, count(*) FROM order_payments GROUP BY order_id
    UNION ALL SELECT 11, count(*) FROM geolocation GROUP BY geolocation_zip_code_prefix
),
candidates (position, table_name, key_name) AS (
    VALUES (1, 'market_orders', 'order_id'), (2, 'order_items', 'order_id'),
           (3, 'order_items', 'order_id,order_item_id'), (4, 'customers', 'customer_id'),
           (5, 'customers', 'customer_unique_id'), (6, 'sellers', 'seller_id'),
           (7, 'products', 'product_id'), (8, 'order_reviews', 'review_id'),
           (9, 'order_reviews', 'order_id'), (10, 'order_payments', 'order_id'),
           (11, 'geolocation', 'geolocation_zip_code_prefix')
)
SELECT table_name, key_name, coalesce(sum(n), 0)::BIGINT AS rows_cnt, count(n) AS pk_cnt,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows,
       rows_cnt = pk_cnt AS is_unique
FROM candidates
LEFT JOIN counts USING (position)
GROUP BY table_name, key_name
