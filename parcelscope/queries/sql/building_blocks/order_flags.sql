SELECT order_id, customer_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS order_ym,
       (order_status = 'canceled')::INT AS is_canceled,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT
           AS estimate_diff,
       coalesce(estimate_diff > 0, false)::INT AS is_late,
       coalesce(order_delivered_customer_date >= order_approved_at + INTERVAL 30 DAY, false)::INT
           AS is_prolonged
FROM market_orders
