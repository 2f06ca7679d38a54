SELECT order_id, customer_unique_id, changed_at AS flagged_at,
       (order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE)::INT AS promised_days
FROM order_updates
LEFT JOIN customers USING (customer_id)
WHERE promised_days > 30
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) = 1
