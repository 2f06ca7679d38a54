-- uses: observation_window
SELECT backlog_date, coalesce(customer_state, '(none)') AS customer_state,
       CASE WHEN order_delivered_carrier_date::DATE <= backlog_date THEN 'transit'
            WHEN order_approved_at::DATE <= backlog_date THEN 'preprocessing'
            ELSE 'approval' END AS stage,
       count(*) AS orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < backlog_date) AS overdue_orders,
       avg(backlog_date - order_purchase_timestamp::DATE) AS avg_age_days,
       max(backlog_date - order_purchase_timestamp::DATE)::INT AS max_age_days
FROM observation_window
JOIN customers USING (customer_id)
JOIN (SELECT range::DATE AS backlog_date
      FROM range(DATE '2017-01-01', DATE '2018-07-01', INTERVAL 1 DAY))
  ON backlog_date >= order_purchase_timestamp::DATE
 AND backlog_date < coalesce(order_delivered_customer_date::DATE, 'infinity')
WHERE order_status NOT IN ('canceled', 'unavailable')
  AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
GROUP BY ALL
