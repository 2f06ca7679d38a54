WITH counts AS (
    SELECT order_id,
           (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS order_items,
           (SELECT count(*) FROM order_reviews WHERE order_id = o.order_id) AS order_reviews,
           (SELECT count(*) FROM order_payments WHERE order_id = o.order_id) AS order_payments
    FROM market_orders AS o
)
SELECT child_table, rows_per_order, count(*) AS orders, min(order_id) AS example_order_id
FROM counts UNPIVOT (rows_per_order FOR child_table IN (order_items, order_reviews, order_payments))
GROUP BY ALL
