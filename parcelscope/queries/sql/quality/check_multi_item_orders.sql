SELECT DISTINCT order_id, count(*) OVER (PARTITION BY order_id) AS item_cnt
FROM order_items
QUALIFY item_cnt > 1
