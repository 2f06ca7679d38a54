-- uses: item_wide
SELECT product_category_name_english AS category, count(DISTINCT order_id) AS orders,
       count(*) AS item_cnt, sum(item_value)::DECIMAL(22, 2) AS total_value
FROM item_wide
GROUP BY ALL
