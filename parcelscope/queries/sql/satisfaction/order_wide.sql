-- uses: clean_delivered, main_category
SELECT order_id, customer_unique_id, customer_state, order_item_id, seller_id, m.main_category,
       (sum(item_value) OVER (PARTITION BY order_id))::DECIMAL(22, 2) AS order_value,
       review_score, delay, deliver, transit, preprocessing, (delay > 0)::INT AS is_late,
       CASE WHEN deliver > 0 AND deliver <= 100 THEN least(ceil(deliver / 10), 6)::INT END
           AS deliver_bin
FROM clean_delivered
JOIN main_category AS m USING (order_id)
QUALIFY order_item_id = min(order_item_id) OVER (PARTITION BY order_id)
