-- uses: order_wide
SELECT order_id, order_item_id, seller_id FROM order_wide
