-- A ten-thousandth of a day is 216/25 seconds.
SELECT order_id, customer_id, order_status,
       date_sub('hour', order_purchase_timestamp, order_approved_at) AS approving_time_h,
       round(epoch(order_delivered_carrier_date - order_approved_at) * 25 / 216) / 10000
           AS preprocessing_day,
       round(epoch(order_delivered_customer_date - order_delivered_carrier_date) * 25 / 216) / 10000
           AS transit_day,
       round(epoch(order_delivered_customer_date - order_approved_at) * 25 / 216) / 10000
           AS delivery_days
FROM market_orders
