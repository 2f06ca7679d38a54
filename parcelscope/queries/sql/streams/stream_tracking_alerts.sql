SELECT order_id, stage, update_id, reached_at,
       (order_estimated_delivery_date::DATE - reached_at::DATE)::INT AS days_left
FROM (
    SELECT *, unnest(['approved', 'shipped', 'arrived', 'canceled']) AS stage,
           unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
                   CASE WHEN order_status = 'canceled' THEN changed_at END]) AS reached_at
    FROM order_updates
)
WHERE reached_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, stage ORDER BY changed_at, update_id) = 1
