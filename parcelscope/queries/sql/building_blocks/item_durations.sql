-- uses: item_wide
SELECT order_id, order_item_id, delay, deliver, transit, preprocessing, item_value FROM item_wide
