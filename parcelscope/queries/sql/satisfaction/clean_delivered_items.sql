-- uses: clean_delivered
SELECT order_id, order_item_id, seller_id, customer_unique_id, customer_state, seller_state,
       product_category_name_english, review_score, delay, deliver, transit, preprocessing,
       item_value, is_slow
FROM clean_delivered
