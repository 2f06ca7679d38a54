WITH span AS (
    SELECT date_trunc('month', min(order_purchase_timestamp)) AS first_month,
           date_trunc('month', max(order_purchase_timestamp)) AS last_month
    FROM market_orders
),
calendar AS (
    SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS month FROM span
)
SELECT strftime(month, '%Y-%m') AS order_ym, order_ym BETWEEN '2017-01' AND '2018-06' AS in_window,
       count(order_id) AS orders, count(order_delivered_customer_date) AS arrived,
       count(*) FILTER (order_id IN (SELECT order_id FROM order_reviews)) AS reviewed,
       (day(last_day(month)) - count(DISTINCT order_purchase_timestamp::DATE))::INT AS empty_days
FROM calendar
LEFT JOIN market_orders ON date_trunc('month', order_purchase_timestamp) = month
GROUP BY month
