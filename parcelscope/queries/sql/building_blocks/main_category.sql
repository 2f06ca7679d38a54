-- uses: clean_delivered
SELECT order_id, first(category ORDER BY units DESC, amount DESC, category) AS main_category
FROM (
    SELECT order_id, product_category_name_english AS category, count(*) AS units,
           sum(item_value) AS amount
    FROM clean_delivered GROUP BY ALL
)
GROUP BY order_id
