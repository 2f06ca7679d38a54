-- uses: order_wide
SELECT order_id, delay, is_late FROM order_wide
