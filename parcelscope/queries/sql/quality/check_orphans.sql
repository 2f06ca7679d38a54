WITH refs (position, ref, found) AS (
    SELECT 1, customer_id, customer_id IN (SELECT customer_id FROM customers) FROM market_orders
    UNION ALL
    SELECT 2, order_id, order_id IN (SELECT order_id FROM market_orders) FROM order_items
    UNION ALL
    SELECT 3, order_id, order_id IN (SELECT order_id FROM market_orders) FROM order_reviews
    UNION ALL
    SELECT 4, order_id, order_id IN (SELECT order_id FROM market_orders) FROM order_payments
    UNION ALL
    SELECT 5, seller_id, seller_id IN (SELECT seller_id FROM sellers) FROM order_items
    UNION ALL
    SELECT 6, product_id, product_id IN (SELECT product_id FROM products) FROM order_items
    UNION ALL
    SELECT 7, product_category_name,
           product_category_name IN (SELECT product_category_name FROM category_translation)
    FROM products
    UNION ALL
    SELECT 8, customer_zip_code_prefix,
           customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM customers
    UNION ALL
    SELECT 9, seller_zip_code_prefix,
           seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
    FROM sellers
),
links (position, child_table, parent_table) AS (
    VALUES (1, 'market_orders', 'customers'), (2, 'order_items', 'market_orders'),
           (3, 'order_reviews', 'market_orders'), (4, 'order_payments', 'market_orders'),
           (5, 'order_items', 'sellers'), (6, 'order_items', 'products'),
           (7, 'products', 'category_translation'), (8, 'customers', 'geolocation'),
           (9, 'sellers', 'geolocation')
)
SELECT child_table, parent_table, count(refs.position) AS child_rows,
       child_rows - count(ref) AS null_refs,
       count(ref) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT ref) FILTER (NOT found) AS orphan_keys
FROM links
LEFT JOIN refs ON refs.position = links.position
GROUP BY child_table, parent_table
